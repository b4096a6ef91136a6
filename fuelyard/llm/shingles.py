"""Hashed word shingles of whole texts, computed over Arrow buffers without a Python loop over words.

A text is lower-cased (A-Z only) and split into words at blanks and control white space. Its shingle
set holds the distinct runs of ``width`` consecutive words; a text with fewer words has one shingle,
the whole sequence; a null, empty or blank text has none. Every shingle is a 64-bit hash, so two
sets are compared by comparing sorted integer arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit integer over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix((folded + np.uint64(1)) * np.uint64(_BASE))


_VALUES = _byte_values()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _POWERS[key] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of consecutive texts, and the text each word belongs to.

    ``data`` holds the UTF-8 bytes of the texts one after the other, ``starts`` their first bytes.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    up, down = _powers(len(data) + 1)
    inside = _IS_WORD[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = starts[starts < len(data)]
    opens[firsts] |= inside[firsts]
    begin = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    end = np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(starts, begin, side="right") - 1


def _text_sets(data: np.ndarray, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    words, owner = word_hashes(data, starts)
    bounds = np.searchsorted(owner, np.arange(len(starts) + 1))
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for j in range(width if len(rolled) else 0):
        factor = np.uint64((_BASE * (2 * j + 3)) & _MASK)
        rolled += mix(words[j : j + len(rolled)] ^ factor) * factor
    rolled = mix(rolled)
    for i in range(len(starts)):
        a, b = bounds[i], bounds[i + 1]
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = mix((np.atleast_1d(short) ^ w) * np.uint64(_BASE))[0]
            yield np.array([short], dtype=np.uint64)
        else:
            yield np.empty(0, dtype=np.uint64)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order (empty for null or blank texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, side="right")) - 1)
        j = min(j, len(texts))
        yield from _text_sets(data[offsets[i] : offsets[j]], offsets[i:j] - offsets[i], width)
        i = j
