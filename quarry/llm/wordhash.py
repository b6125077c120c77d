"""Vectorized word and shingle hashing of Arrow text batches, used inside tasks.

Words are runs of bytes other than space and the controls 0x09-0x0D, with A-Z lower-cased.
A word's hash is a polynomial over its bytes modulo 2^64, read off one running sum over the
whole batch, then mixed; shingles hash their words' hashes. Everything is NumPy, so cost
per byte is a few array passes and memory is bounded by the block size (or one document).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits, for words without attached signs.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective avalanche, so that any bits of the result can be used."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into them) for runs of rows of about ``block_bytes``; null is empty."""
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE,
                beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and each row's offsets into them; ``gaps`` marks the bytes between words.

    With ``beginnings`` the hashes are a table whose further rows are those of each word's first bytes.
    """
    n = len(data)
    if n == 0:
        return np.zeros((1 + len(beginnings), 0)[not beginnings:], np.uint64), np.zeros(len(offsets), np.int64)
    gap = np.empty(n + 1, dtype=bool)
    np.take(gaps, data, out=gap[:n])
    gap[n] = True
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    inside = ~gap[:n]
    starts = np.flatnonzero(inside & np.concatenate(([True], gap[:n - 1] | edge[1:n])))
    ends = np.flatnonzero(inside & (gap[1:] | edge[1:])) + 1
    sums = np.empty(n + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_LOWER[data] * _power_table(_BASE, n), out=sums[1:])
    scale = _power_table(_INVERSE, n)[starts]
    hashes = mix((sums[ends] - sums[starts]) * scale)
    if beginnings:
        hashes = np.stack([hashes, *[mix((sums[np.minimum(starts + k, ends)] - sums[starts]) * scale + np.uint64(k)) for k in beginnings]])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    for _, data, offsets in text_blocks(texts):
        hashes, rows = word_hashes(data, offsets)
        runs = max(len(hashes) - words + 1, 0)
        grams = np.zeros(runs, dtype=np.uint64)
        for i in range(words):
            grams = grams * np.uint64(_BASE) + hashes[i:i + runs]
        grams = mix(grams)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= words:
                found = np.sort(grams[a:b - words + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                short = np.uint64(b - a)
                for h in hashes[a:b]:
                    short = np.uint64((int(short) * _BASE + int(h)) & 0xFFFFFFFFFFFFFFFF)
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.zeros(0, np.uint64)
