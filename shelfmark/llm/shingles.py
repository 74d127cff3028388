"""Hashed word shingles of whole texts, computed with numpy over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words per shingle.
WIDTH = 5
#: Texts are handled in groups of about this many bytes, which bounds the working memory.
GROUP_BYTES = 1 << 20

_random = np.random.default_rng(20)
#: A random number per byte; A-Z count as a-z.
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_PLACE = _random.integers(1, 1 << 63, WIDTH, dtype=np.uint64) | np.uint64(1)
_BASE = int(_random.integers(1, 1 << 63)) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_BASE, 2 * GROUP_BYTES), _powers(_INVERSE, 2 * GROUP_BYTES)


def _spread(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``data``, and each text's first word."""
    n = len(data)
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_INVERSE, n))
    inside = _IS_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[:n])])
    return _spread((sums[last] - sums[first]) * down[first]), np.searchsorted(first, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text of fewer than ``WIDTH`` words is one shingle; null and blank texts have none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = np.asarray(pc.binary_length(texts))
    start = 0
    while start < len(texts):
        total = np.cumsum(sizes[start:])
        stop = start + max(1, int(np.searchsorted(total, GROUP_BYTES, "right")))
        part = texts.slice(start, stop - start)
        ends = np.frombuffer(part.buffers()[1], np.int64, len(part) + 1 + part.offset)[part.offset :]
        raw = part.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[ends[0] : ends[-1]] if raw is not None else np.empty(0, np.uint8)
        words, at = _word_hashes(data, ends - ends[0])
        runs = sum((words[i : len(words) - WIDTH + 1 + i] * _PLACE[i] for i in range(WIDTH)), np.zeros(max(0, len(words) - WIDTH + 1), np.uint64))
        runs = _spread(runs)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= WIDTH:
                yield np.unique(runs[a : b - WIDTH + 1])
            elif b > a:
                yield _spread(np.sum(words[a:b] * _PLACE[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
        start = stop
