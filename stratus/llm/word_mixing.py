"""A compression model of running text: the bits of each word predicted from the words before it, and mixed.

Frequent words, the end of a text and "any other word" are symbols with a
prefix code.  For every bit of a symbol there are three predictions: by the
word counts of the class that the text so far fits best, and by what followed
the word before and the two words before.  They are combined in the logistic
domain by weights that a gate selects: how often each context has been seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from .arrays import summed
from .words import ragged

SLOT_BITS = 22
LEVELS = 8
GATES = LEVELS**2
SYMBOL_BITS = 20
# So few symbols that the arrays of their bits stay in a core's cache.
AT_ONCE = 1_000
SLOTS_AT_ONCE = 1 << 16
SYMBOLS_IN_MEMORY = 1 << 18
# Two predictions whose weights are learned together, each pair once.
PAIRS = [(j, k) for j in range(3) for k in range(j, 3)]
SLOPES = 3 + len(PAIRS)
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """The code (``starts`` of each symbol in ``nodes`` and ``bits``), log odds by class and node, counts by slot, and weights."""

    starts: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    expected: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    def slots(self, symbols: np.ndarray, contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """For all bits of the symbols: the symbol's place, the node, the bit, and its slot in each context."""
        lengths = self.starts[symbols + 1] - self.starts[symbols]
        step, owner = ragged(self.starts[symbols], lengths), np.repeat(np.arange(len(symbols)), lengths)
        node = self.nodes[step]
        salt = node.astype(np.uint64) * np.uint64(0xFF51AFD7ED558CCD)
        slots = []
        for context in contexts:
            slot = np.repeat(context, lengths)
            slot ^= salt
            slot *= MIX
            slot >>= np.uint64(64 - SLOT_BITS)
            slots.append(slot.view(np.int64))
        return owner, node, self.bits[step], slots

    def seen(self, without: int) -> np.ndarray:
        """What each slot predicts as log odds, whose last three bits tell how often it has been seen, in ``LEVELS`` steps.

        With ``without`` there are two predictions for each slot: the one that leaves out
        a sighting of zero, and the one that leaves out a sighting of one.
        """
        odds = np.empty((len(self.counts), 1 + without), np.float32)
        for a in range(0, len(odds), SLOTS_AT_ONCE):
            own = slice(a, a + SLOTS_AT_ONCE)
            zeros, ones = self.counts[own].T
            # The exponent of a float is the whole part of its binary logarithm.
            exponent = (np.maximum(zeros + ones + np.float32(1 - without), 1).view(np.int32) >> 23) - 127
            level = np.minimum(exponent >> 1, LEVELS - 1)
            for bit in range(1 + without):
                less = np.maximum(zeros - without * (bit == 0), 0), np.maximum(ones - without * (bit == 1), 0)
                exact = np.log((less[1] + np.float32(0.4)) / (less[0] + np.float32(0.4)))
                odds[own, bit] = (exact.view(np.int32) & -LEVELS | level).view(np.float32)
        return odds.ravel()

    def inputs(self, kind: np.ndarray, node: np.ndarray, places: list[np.ndarray], odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The predictions as log odds, and the gate; ``places`` are those of the bits' slots in ``odds`` (see ``seen``)."""
        x, gate = np.empty((3, len(node)), np.float32), 0
        np.take(self.expected, kind * self.expected.shape[1] + node, out=x[0], mode="clip")
        for k, place in enumerate(places):
            np.take(odds, place, out=x[k + 1], mode="clip")
            gate = gate * LEVELS + (x[k + 1].view(np.int32) & (LEVELS - 1))
        return x, gate.astype(np.int64)

    def mixed(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        weights = self.weights.astype(np.float32)
        return np.clip(sum(weights[k][gate] * x[k] for k in range(3)), -16, 16)

    def slopes(self, symbols: np.ndarray, kind: np.ndarray, contexts: list[np.ndarray], odds: np.ndarray) -> np.ndarray:
        """First and second derivatives of the log likelihood of training text by the weights of each gate.

        Each bit is predicted from the other sightings only: ``odds`` are those of ``seen(1)``.
        """
        owner, node, bits, slots = self.slots(symbols, contexts)
        x, gate = self.inputs(kind[owner], node, [2 * slot + bits for slot in slots], odds)
        chance = 1 / (1 + np.exp(-self.mixed(x, gate)))
        error, spread = bits - chance, chance * (1 - chance)
        spreads = [spread * x[j] for j in range(3)]
        sums = [error * x[k] for k in range(3)] + [spreads[j] * x[k] for j, k in PAIRS]
        return np.stack([np.bincount(gate, v, GATES) for v in sums])

    def refine(self, slopes: np.ndarray) -> None:
        """Move the weights of each gate to where the derivatives of all training text point."""
        slopes = slopes.reshape(SLOPES, GATES).T
        second = np.empty((GATES, 3, 3))
        for at, (j, k) in enumerate(PAIRS, 3):
            second[:, j, k] = second[:, k, j] = slopes[:, at]
        second += 100 * np.eye(3)
        self.weights = self.weights + np.linalg.solve(second, slopes[:, :3, None])[..., 0].T

    def score(self, symbols: np.ndarray, kind: np.ndarray, contexts: list[np.ndarray], odds: np.ndarray | None = None) -> np.ndarray:
        """log10 probability of each symbol; give the ``odds`` of ``seen(0)`` to work them out only once."""
        owner, node, bits, slots = self.slots(symbols, contexts)
        mixed = self.mixed(*self.inputs(kind[owner], node, slots, self.seen(0) if odds is None else odds))
        return np.bincount(owner, -np.log(1 + np.exp(mixed * (1 - 2 * bits))), len(symbols)) / np.log(10)


def untrained(shares: np.ndarray) -> Model:
    """A model without sightings; ``shares`` has each symbol's probability by class, and in the last row in all texts."""
    part = np.maximum(shares[-1] / shares[-1].sum(), 2.0**-48)
    lengths = np.ceil(-np.log2(part / part.sum())).astype(np.int64) + (len(part) == 1)
    order = np.argsort(lengths, kind="stable")
    before = np.cumsum(0.5 ** lengths[order]) - 0.5 ** lengths[order]
    codes = np.empty(len(part), np.int64)
    codes[order] = before * 2.0 ** lengths[order]
    starts = np.append(0, np.cumsum(lengths))
    nodes, bits, ones, zeros = np.empty(starts[-1], np.int32), np.empty(starts[-1], np.int8), [], []
    numbered = 0
    for depth in range(lengths.max(initial=0)):
        # One level of the code tree at a time, so that the driver never holds all ways through it in full.
        symbol = np.flatnonzero(lengths > depth)
        left = lengths[symbol] - depth
        bit = (codes[symbol] >> (left - 1)) & 1
        names, place = np.unique(codes[symbol] >> left, return_inverse=True)
        nodes[starts[symbol] + depth], bits[starts[symbol] + depth] = numbered + place, bit
        for sums, side in ((ones, 1), (zeros, 0)):
            sums.append(np.stack([np.bincount(place, s[symbol] * (bit == side), len(names)) for s in shares]))
        numbered += len(names)
    expected = np.log((np.hstack(ones) + 1e-12) / (np.hstack(zeros) + 1e-12)).astype(np.float32)
    weights = np.repeat(np.array([[0.8], [0.2], [0.2]]), GATES, axis=1)
    return Model(starts, nodes, bits, expected, np.zeros((0, 2), np.float32), weights)


def pieces(texts: pa.Array, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Runs of symbols from lists of ``class << SYMBOL_BITS | symbol``: text, symbol, class, and hashes of one and two words before.

    A few texts are taken apart at a time, so memory depends on the longest text and not on how many come at once.
    """
    part = texts.offsets.to_numpy()[:-1] // SYMBOLS_IN_MEMORY
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for first, after in zip(edges, edges[1:]):
        some = texts.slice(first, after - first)
        flat, sizes = some.flatten().to_numpy(), np.diff(some.offsets.to_numpy())
        symbols, text = (flat & ((1 << SYMBOL_BITS) - 1)).astype(np.int64), np.repeat(np.arange(first, after), sizes)
        last = np.append(end, symbols[:-1])[: len(symbols)].astype(np.uint64)
        earlier = np.where(last == end, np.uint64(end), np.append(np.uint64(end), last[:-1])[: len(symbols)])
        one = (last + np.uint64(1)) * MIX
        two = (one ^ (earlier + np.uint64(1))) * np.uint64(0xC2B2AE3D27D4EB4F)
        for a in range(0, len(flat), AT_ONCE):
            own = slice(a, a + AT_ONCE)
            yield text[own], symbols[own], flat[own] >> SYMBOL_BITS, [one[own], two[own]]


def fit(texts: DataFrame, model: Model) -> tuple[Callable[[], Model], list[Broadcast]]:
    """Count what follows each context in the running texts (column ``symbols``), then learn the weights on them.

    The weights depend on all training text at once, not on how it is divided among tasks.
    Returns a function that gives tasks the model, and its large parts, which are sent to the executors once; destroy them after use.
    """
    context, end = texts.sparkSession.sparkContext, len(model.starts) - 2
    code = context.broadcast(model)

    def sightings(batches):
        total = np.zeros(2 << SLOT_BITS, np.int32)
        for batch in batches:
            for _, symbols, _, contexts in pieces(batch.column("symbols"), end):
                _, _, bits, slots = code.value.slots(symbols, contexts)
                for slot in slots:
                    np.add.at(total, 2 * slot + bits, np.int32(1))
        return total

    counts = context.broadcast(summed(texts, sightings, 2 << SLOT_BITS, kind="f4").reshape(-1, 2))

    def learn(batches):
        own, total = replace(code.value, counts=counts.value), np.zeros((SLOPES, GATES))
        odds = own.seen(1)
        for batch in batches:
            for _, symbols, kind, contexts in pieces(batch.column("symbols"), end):
                total += own.slopes(symbols, kind, contexts, odds)
        return total.ravel()

    model.refine(summed(texts, learn, SLOPES * GATES))
    weights = model.weights
    return lambda: replace(code.value, counts=counts.value, weights=weights), [code, counts]
