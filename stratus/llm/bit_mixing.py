"""A compression model of words: bits predicted in hashed contexts and mixed by logistic regression.

A word is spelled in bytes with a space at its end, each byte in the bits of a
Huffman code.  For every bit, the counts seen in several contexts (the one to
five bytes before it in the word) each give a prediction.  The predictions are combined in the logistic domain by
weights that a gate selects: how long a context has been seen, and how often.
A last table corrects the result by how such predictions turned out.
"""

from __future__ import annotations

import heapq
import itertools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from .words import ragged

SLOT_BITS = 22
ORDERS = (1, 2, 3, 5)
GATES = (len(ORDERS) + 1) * 4
STEPS = 33
MIX = np.uint64(0x9E3779B97F4A7C15)


def huffman(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code lengths of the 256 bytes, and for each byte the inner nodes and bits on its way, padded."""
    heap = [(int(c) + 1, b, b) for b, c in enumerate(counts)]
    heapq.heapify(heap)
    names, parents = itertools.count(256), {}
    while len(heap) > 1:
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        node = next(names)
        parents[left], parents[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node, node))
    ways = []
    for byte in range(256):
        way, at = [], byte
        while at in parents:
            at, bit = parents[at]
            way.append((at, bit))
        ways.append(way[::-1])
    lengths = np.array([len(w) for w in ways])
    nodes, bits = np.zeros((2, 256, lengths.max()), np.int64)
    for byte, way in enumerate(ways):
        nodes[byte, : len(way)], bits[byte, : len(way)] = zip(*way, strict=True)
    return lengths, nodes, bits


def stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Model:
    """Counts of both bits by slot, the mixing weights and the corrections; arrays of fixed size."""

    code: tuple[np.ndarray, np.ndarray, np.ndarray]
    counts: np.ndarray = field(default_factory=lambda: np.zeros(2 << SLOT_BITS, np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, len(ORDERS)), 0.3, np.float32))
    corrections: np.ndarray = field(default_factory=lambda: np.tile(np.linspace(-12, 12, STEPS, dtype=np.float32), (GATES, 1)))

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All bits of the words: the number of the word, the bit, and its slot in each order."""
        words = words.cast(pa.binary())
        sizes = pa.compute.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        text = np.frombuffer(b" ".join([*words.to_pylist(), b""]), np.uint8)
        starts = np.cumsum(sizes) - sizes
        inside = np.arange(len(text)) - np.repeat(starts, sizes)
        wide = text.astype(np.uint64) + np.uint64(1)
        contexts, known = [], np.zeros(len(text), np.uint64)
        for k in range(1, max(ORDERS) + 1):
            before = np.zeros(len(text), np.uint64)
            before[k:] = wide[:-k]
            known = (known * np.uint64(257)) + np.where(inside >= k, before, np.uint64(0))
            if k in ORDERS:
                contexts.append(known * MIX + np.uint64(k))
        lengths, nodes, bits = self.code
        n = lengths[text]
        step = ragged(np.zeros(len(text), np.int64), n)
        byte = np.repeat(np.arange(len(text)), n)
        letter = text[byte]
        node = nodes[letter, step].astype(np.uint64) * np.uint64(0xFF51AFD7ED558CCD)
        slots = np.empty((len(ORDERS), len(byte)), np.int32)
        for k, context in enumerate(contexts):
            mixed = context[byte] ^ node
            slots[k] = ((mixed ^ (mixed >> np.uint64(29))) * MIX) >> np.uint64(64 - SLOT_BITS)
        return np.repeat(np.arange(len(words)), sizes)[byte], bits[letter, step], slots

    def inputs(self, bits: np.ndarray, slots: np.ndarray, without: int) -> tuple[np.ndarray, np.ndarray]:
        """The contexts' predictions in the logistic domain, and the gate; ``without`` leaves out that many sightings of the bit itself."""
        x, longest, often = np.empty(slots.shape, np.float32), np.zeros(slots.shape[1], np.int64), None
        for k, slot in enumerate(slots):
            # Both counts of a slot are fetched as one number of 8 bytes.
            both = self.counts.view(np.uint64)[slot].view(np.float32)
            zeros, ones = both[::2], both[1::2]
            if without:
                zeros, ones = np.maximum(zeros - (bits == 0), 0), np.maximum(ones - (bits == 1), 0)
            often = zeros + ones
            x[k] = np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)))
            np.copyto(longest, k + 1, where=often > 0)
        return x, longest * 4 + (often >= 1) + (often >= 4) + (often >= 30)

    def mixed(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(w[gate] * v for w, v in zip(self.weights.T.copy(), x, strict=True)), -12, 12)

    def corrected(self, mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Half the mixed prediction, half what such predictions were worth."""
        place = (mixed + 12) * (STEPS - 1) / 24
        low = np.minimum(place.astype(np.int64), STEPS - 2)
        part = place - low
        return (mixed + self.corrections[gate, low] * (1 - part) + self.corrections[gate, low + 1] * part) / 2

    def learn(self, words: pa.Array, rate: float = 0.1) -> None:
        """Refine the weights on a batch of training words, each predicted from the other words only."""
        _, bits, slots = self.spell(words)
        x, gate = self.inputs(bits, slots, 1)
        seen = np.bincount(gate, minlength=GATES) + 100
        error = bits - squash(self.mixed(x, gate))
        for k in range(len(ORDERS)):
            self.weights[:, k] += rate * np.bincount(gate, error * x[k], GATES) / seen

    def outcomes(self, words: pa.Array) -> np.ndarray:
        """Zeros and ones of training words by gate and mixed prediction."""
        _, bits, slots = self.spell(words)
        x, gate = self.inputs(bits, slots, 1)
        place = np.rint((self.mixed(x, gate) + 12) * (STEPS - 1) / 24).astype(np.int64)
        return np.bincount((gate * STEPS + place) * 2 + bits, minlength=GATES * STEPS * 2)

    def add_sightings(self, words: pa.Array, total: np.ndarray) -> None:
        """Add to ``total`` how often the words show a zero and a one in each slot."""
        _, bits, slots = self.spell(words)
        for slot in slots:
            np.add.at(total, 2 * slot + bits, total.dtype.type(1))

    def correct(self, outcomes: np.ndarray) -> None:
        zeros, ones = outcomes.reshape(GATES, STEPS, 2).transpose(2, 0, 1)
        prior = squash(np.linspace(-12, 12, STEPS))
        self.corrections = np.log((ones + 20 * prior) / (zeros + 20 * (1 - prior))).astype(np.float32)

    def score(self, words: pa.Array) -> np.ndarray:
        """log10 probability of each word."""
        word, bits, slots = self.spell(words)
        x, gate = self.inputs(bits, slots, 0)
        final = self.corrected(self.mixed(x, gate), gate)
        return np.bincount(word, -np.log(1 + np.exp(final * (1 - 2 * bits))), len(words)) / np.log(10)
