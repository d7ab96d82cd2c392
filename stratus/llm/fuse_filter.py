"""Binary fuse filters: static sets of 64-bit keys in about 18 bits a key.

Every key has three slots in neighbouring segments, and the exclusive-or of
their fingerprints equals the key's own.  A key of the set is always found; any
other key is found with a chance of 1 in 65,536.
"""

from __future__ import annotations

import math
import struct

import numpy as np

HEAD = struct.Struct("<QQQ")


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    first = ((mixed >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((mixed >> np.uint64(18)) & inside)
    third = (first + np.uint64(2 * segment)) ^ (mixed & inside)
    return np.stack([first, second, third]).astype(np.int64), (mixed ^ (mixed >> np.uint64(32))).astype(np.uint16)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of unsigned 64-bit keys."""
    keys = np.unique(keys)
    n = max(2, len(keys))
    segment = 1 << max(2, min(18, math.floor(math.log(n) / math.log(3.33) + 2.25)))
    segments = max(1, math.ceil(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) / segment) - 1)
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, segment, segments)
        order = _peel(slots, segment * (segments + 2))
        if order is not None:
            break
    else:
        raise RuntimeError("no seed gives a filter for these keys")
    table = np.zeros(segment * (segments + 2), np.uint16)
    for which, slot in reversed(order):
        table[slot] = prints[which] ^ table[slots[0, which]] ^ table[slots[1, which]] ^ table[slots[2, which]]
    return HEAD.pack(seed, segment, segments) + table.astype("<u2").tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys that are alone in a slot once the keys of earlier rounds are gone, with those slots."""
    load = np.bincount(slots.ravel(), minlength=size)
    names = np.zeros(size, np.int64)
    for row in slots:
        np.add.at(names, row, np.arange(slots.shape[1]))
    order, left = [], slots.shape[1]
    alone = np.flatnonzero(load == 1)
    while len(alone):
        which, one = np.unique(names[alone], return_index=True)
        order.append((which, alone[one]))
        left -= len(which)
        touched = slots[:, which]
        for row in touched:
            np.subtract.at(load, row, 1)
            np.subtract.at(names, row, which)
        alone = np.unique(touched)
        alone = alone[load[alone] == 1]
    return None if left else order


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether it may be in the set of a filter."""
    seed, segment, segments = HEAD.unpack_from(data)
    table = np.frombuffer(data, "<u2", offset=HEAD.size)
    slots, prints = _slots(keys, seed, segment, segments)
    return (table[slots[0]] ^ table[slots[1]] ^ table[slots[2]]) == prints
