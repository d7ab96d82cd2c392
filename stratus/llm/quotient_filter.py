"""Counting quotient filters for sequences of numbers: compact, exact counters that can be merged.

A key is a sequence of ids below ``2 ** bits``, packed two to a number.  Its
first number is mixed with the others by a permutation that can be undone.
The top bits of the result, the quotient, say to which filter and slot a key
belongs, and only the bits below it, the remainder, are stored.  A filter lists
its remainders in order of their slots, with the number of keys in each slot
and a counter for each key.  Nothing is lost: slot, remainder and the other
numbers give the key back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from .blocks import pack, unpack

FACTOR = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(FACTOR, -1, 1 << 64))


def packed(ids: list[np.ndarray], bits: int) -> list[np.ndarray]:
    """Sequences, given as one array for each place in them, with two ids in each number."""
    wide = [i.astype(np.uint64) for i in ids]
    return [wide[k] << np.uint64(bits) | wide[k + 1] if k + 1 < len(wide) else wide[k] for k in range(0, len(wide), 2)]


def unpacked(parts: list[np.ndarray], length: int, bits: int) -> list[np.ndarray]:
    """Undo ``packed`` for sequences of ``length`` ids."""
    low = np.uint64((1 << bits) - 1)
    both = [i for p in parts for i in (p >> np.uint64(bits), p & low)]
    return both if length % 2 == 0 else [*both[:-2], both[-1]]


def _others(parts: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(parts[0]), np.uint64)
    for p in parts[1:]:
        total = (total ^ p) * np.uint64(FACTOR)
        total ^= total >> np.uint64(32)
    return total


def permuted(parts: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Mix the first number, which has ``width`` bits, with the others."""
    half, mask = np.uint64((width + 1) // 2), np.uint64((1 << width) - 1)
    mixed = parts[0] ^ (_others(parts) & mask)
    for _ in range(2):
        mixed = ((mixed ^ (mixed >> half)) * np.uint64(FACTOR)) & mask
    return [mixed ^ (mixed >> half), *parts[1:]]


def restored(parts: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Undo ``permuted``."""
    half, mask = np.uint64((width + 1) // 2), np.uint64((1 << width) - 1)
    plain = parts[0] ^ (parts[0] >> half)
    for _ in range(2):
        plain = (plain * INVERSE) & mask
        plain ^= plain >> half
    return [plain ^ (_others(parts) & mask), *parts[1:]]


def _added(parts: list[np.ndarray], times: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order, with the sum of their counters."""
    order = np.lexsort(parts[::-1]) if len(parts) > 1 else np.argsort(parts[0], kind="stable")
    parts = [p[order] for p in parts]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([p[1:] != p[:-1] for p in parts])
    first = np.flatnonzero(new)
    return [p[first] for p in parts], np.add.reduceat(times[order], first) if len(first) else times


def build(parts: list[np.ndarray], width: int, range_bits: int) -> Iterator[dict]:
    """Count permuted keys; one filter for each value of the top ``range_bits`` bits."""
    parts, times = _added(parts, np.ones(len(parts[0]), np.int64))
    ranges = parts[0] >> np.uint64(width - range_bits)
    edges = np.flatnonzero(np.diff(ranges)) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(ranges)], strict=True):
        if a == b:
            continue
        slot_bits = min(int(b - a).bit_length(), width - range_bits)
        below = width - range_bits - slot_bits
        slots = (parts[0][a:b] >> np.uint64(below)) & np.uint64((1 << slot_bits) - 1)
        rest = [parts[0][a:b] & np.uint64((1 << below) - 1), *[p[a:b] for p in parts[1:]]]
        halves = [pack(h) for p in rest for h in (p >> np.uint64(32), p & np.uint64(0xFFFFFFFF))]
        yield {"range": int(ranges[a]), "slot_bits": slot_bits, "loads": pack(np.bincount(slots.astype(np.int64), minlength=1 << slot_bits)), "remainders": halves, "counters": pack(times[a:b])}


def merge(filters: list[dict], width: int, range_bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Permuted keys and summed counters of filters that have the same range."""
    keys, times = [], []
    for f in filters:
        halves = [unpack(h).astype(np.uint64) for h in f["remainders"]]
        parts = [high << np.uint64(32) | low for high, low in zip(halves[::2], halves[1::2], strict=True)]
        below = np.uint64(width - range_bits - f["slot_bits"])
        slots = np.repeat(np.arange(1 << f["slot_bits"], dtype=np.uint64), unpack(f["loads"]))
        top = np.uint64(f["range"] << f["slot_bits"]) | slots
        keys.append([top << below | parts[0], *parts[1:]])
        times.append(unpack(f["counters"]))
    return _added([np.concatenate(p) for p in zip(*keys, strict=True)], np.concatenate(times))
