"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import hashlib

import numpy as np

_U = np.uint64
_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=_U) * _U(2) + _U(1)
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every text's runs of ``words`` words.

    Words are what white space (space, tab to carriage return) separates, with
    A-Z in lower case. A text with fewer words has its whole sequence as its
    one shingle; one without words has none. A word's hash is a polynomial of
    its bytes, read off running sums, so no loop runs over words.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), dtype=np.uint8)
    starts = np.cumsum([1, *[len(t) + 1 for t in texts]])
    blank = _SPACE[data]
    begin = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    end = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    sums = np.concatenate([np.zeros(1, dtype=_U), np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), dtype=_U)])
    word = _mix((sums[end] - sums[begin]) * _powers(_INVERSE, len(data))[begin]) if len(begin) else np.zeros(0, dtype=_U)
    run = word
    for k in range(1, words):
        run = _mix(run[:-1] * _U(0xD6E8FEB86659FD93) + word[k:]) if len(run) > 1 else run[:0]
    bounds = np.searchsorted(begin, starts)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(run[a : b - words + 1]))
        else:
            short = hashlib.blake2b(word[a:b].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(short, dtype=_U) if b > a else np.zeros(0, dtype=_U))
    return out


def set_name(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a shingle set: equal sets have equal names."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
