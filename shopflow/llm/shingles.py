"""Word shingles of a text as 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_KEEP_POWERS = 1 << 22


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: Code of each byte; A-Z have the codes of a-z.
_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_CODES[65:91] = _CODES[97:123]
#: The white space that parts words: blank and the control characters tab to carriage return.
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    table = _powers[base]
    if len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= _KEEP_POWERS:
            _powers[base] = table
    return table[:n]


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order; A-Z count as a-z.

    A word's hash is a polynomial in its bytes, taken as the difference of two
    prefix sums, so the cost is a few array operations however many words there are.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _power_table(_BASE, len(data)))))
    return mixed((prefix[end] - prefix[start]) * _power_table(_INVERSE, len(data))[start])


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; one without
    words (null, empty, only white space) has none.
    """
    words = word_hashes(text)
    size = min(width, len(words))
    if not size:
        return np.empty(0, np.uint64)
    n = len(words) - size + 1
    found = np.full(n, size, np.uint64)
    for i in range(size):
        found = found * np.uint64(_BASE) + words[i:i + n]
        found = found ^ (found >> np.uint64(29))
    return np.unique(mixed(found))
