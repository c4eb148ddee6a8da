"""Words of many texts at once, as positions and 64-bit hashes.

Works on UTF-8 bytes with NumPy, so a task handles millions of words a second
without a Python step for each."""

from __future__ import annotations

import numpy as np

SPACES = frozenset(b" \t\n\v\f\r")
#: Maps A-Z to a-z and leaves all other bytes.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IS_WORD = np.array([c not in SPACES for c in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit name for each ordered pair of names."""
    return mix(mix(first + np.uint64(_BASE)) + second)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.cumprod(np.full(_BLOCK + 1, _BASE, dtype=np.uint64))
_INVERSE = np.cumprod(np.full(_BLOCK + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64))


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word (split at ASCII white space), text after
    text, and the number of words of each text."""
    data = np.frombuffer(b" ".join([*texts, b""]).translate(LOWER), dtype=np.uint8)
    inside = np.concatenate(([False], _IS_WORD[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    return _hashes(data, starts, ends), counts


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + _BLOCK, side="right")))
        if ends[at] - first > _BLOCK:  # a single word longer than a block
            out[at] = _long_word(data[first:ends[at]])
        else:
            block = data[first:ends[upto - 1]]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[block] * _POWERS[:len(block)], dtype=np.uint64)))
            s, e = starts[at:upto] - first, ends[at:upto] - first
            out[at:upto] = mix((sums[e] - sums[s]) * _INVERSE[s] + (e - s).astype(np.uint64))
        at = upto
    return out


def _long_word(data: np.ndarray) -> np.uint64:
    name = np.zeros(1, np.uint64)
    for i in range(0, len(data), _BLOCK):
        part = data[i:i + _BLOCK]
        name = pair(name, np.sum(_BYTE[part] * _POWERS[:len(part)], dtype=np.uint64, keepdims=True))
    return name[0]
