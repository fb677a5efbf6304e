"""Hashes of words and word sequences of a text, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
#: Bytes hashed at a time, so that long texts need no more memory than short ones.
_BLOCK = 1 << 16
_POWERS, _INVERSES = (np.cumprod(np.append(np.ones(1, np.uint64), np.full(_BLOCK - 1, base, np.uint64)))
                      for base in (_ODD, pow(_ODD, -1, 1 << 64)))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word between ASCII white space, A-Z taken as a-z."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(starts), np.uint64)
    for at in range(0, len(data), _BLOCK):
        block = data[at:at + _BLOCK]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(block.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(block)])])
        low, high = np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(block))
        first, last = np.maximum(starts[low:high] - at, 0), np.minimum(ends[low:high] - at, len(block))
        found = (sums[last] - sums[first]) * _INVERSES[first]
        if len(found) and starts[low] < at:  # a word that began in an earlier block
            found[:1] *= np.uint64(pow(_ODD, int(at - starts[low]), 1 << 64))
        total[low:high] += found
    return mix(total)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle."""
    own = word_hashes(text)
    if not len(own):
        return own
    size = min(size, len(own))
    total = np.zeros(len(own) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total + own[k:len(own) - size + 1 + k] + np.uint64(k + 1))
    return np.unique(total)
