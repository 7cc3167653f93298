"""A static binary fuse filter: set membership in about nine bits a key.

Three slots of a fingerprint array combine to a key's fingerprint for every
key of the set, and for 1 in 256 others (Graf and Lemire, "Binary Fuse
Filters", 2022). The filter is built once for a fixed set and never changed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_U = np.uint64


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.astype(_U) + _U(seed * 0x9E3779B97F4A7C15 % 2**64)
    h ^= h >> _U(33)
    h *= _U(0xFF51AFD7ED558CCD)
    h ^= h >> _U(33)
    h *= _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment: int  # slots of a segment, a power of two
    span: int  # slots in which a key's first slot may lie
    fingerprints: bytes

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = _mixed(keys, self.seed)
        first = ((h >> _U(32)) * _U(self.span)) >> _U(32)
        mask = _U(self.segment - 1)
        second = (first + _U(self.segment)) ^ ((h >> _U(18)) & mask)
        third = (first + _U(2 * self.segment)) ^ (h & mask)
        return np.stack([first, second, third]).astype(np.int64), ((h ^ (h >> _U(32))) & _U(255)).astype(np.uint8)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the set, and for few others."""
        if not self.fingerprints:
            return np.zeros(len(keys), dtype=bool)
        slots = np.frombuffer(self.fingerprints, dtype=np.uint8)
        at, mark = self._places(keys)
        return slots[at[0]] ^ slots[at[1]] ^ slots[at[2]] == mark


def build(keys: np.ndarray) -> FuseFilter:
    """The filter of the distinct 64-bit ``keys``.

    Slots that one key alone uses are peeled off round by round; fingerprints
    are then set in the opposite order, so that each key has a free slot.
    """
    keys = np.unique(keys.astype(np.int64))
    n = len(keys)
    if n == 0:
        return FuseFilter(0, 4, 1, b"")
    segment = 1 << min(18, max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    room = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2))) * n
    span = max(1, math.ceil(room / segment) - 2) * segment
    for seed in range(1, 1000):
        filt = FuseFilter(seed, segment, span, b"-")
        at, mark = filt._places(keys)
        size = span + 2 * segment
        uses = np.bincount(at.ravel(), minlength=size)
        owner = np.zeros(size, dtype=np.int64)  # exclusive or of the keys that use a slot
        number = np.arange(n)
        for row in at:
            np.bitwise_xor.at(owner, row, number)
        rounds, left, free = [], n, np.flatnonzero(uses == 1)
        while len(free):
            key, first = np.unique(owner[free], return_index=True)
            rounds.append((key, free[first]))
            left -= len(key)
            touched = at[:, key]
            for row in touched:
                np.subtract.at(uses, row, 1)
                np.bitwise_xor.at(owner, row, key)
            free = np.unique(touched[uses[touched] == 1])
        if left:
            continue
        slots = np.zeros(size, dtype=np.uint8)
        for key, slot in reversed(rounds):
            a, b, c = at[:, key]
            slots[slot] = 0
            slots[slot] = mark[key] ^ slots[a] ^ slots[b] ^ slots[c]
        return FuseFilter(seed, segment, span, slots.tobytes())
    raise RuntimeError("no filter found for these keys")
