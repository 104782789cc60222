"""Hash the words of whole Arrow batches at once with numpy.

A word is a maximal run of bytes other than the six ASCII white-space characters, unchanged. Its 64-bit hash depends
on its bytes alone, so every task and every run gives the same word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False
_powers = np.ones((2, 1), np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    global _powers
    if _powers.shape[1] < n:
        grown = np.empty((2, max(n, SLICE_BYTES + 1)), np.uint64)
        grown[:, 0] = 1
        grown[0, 1:], grown[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(grown, axis=1, dtype=np.uint64)
    return _powers


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``most`` bytes together; a longer text stands alone."""
    offsets = text_offsets(texts)
    start, n = 0, len(texts)
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        end = min(n, max(end, start + 1))
        yield start, end
        start = end


def text_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, kind)


def plain_texts(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of texts; null becomes the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    return column.fill_null("") if column.null_count else column


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where each word starts and ends, and how many words each text has."""
    inside = _IN_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(first, offsets))


class Words(NamedTuple):
    """The words of some texts: ``counts`` has how many each text holds, the others a value for each word in order."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def hashed_words(texts: pa.Array, fold: np.ndarray | None = None) -> Words:
    """All words of these texts; ``starts`` and ``offsets`` are positions in ``data``, the texts' own bytes.

    ``fold`` gives a byte to take for each byte first, such as a space for punctuation.
    """
    offsets = text_offsets(texts).astype(np.int64)
    buffer = texts.buffers()[2] if len(texts) else None
    if buffer is None or offsets[0] == offsets[-1]:
        none = np.zeros(0, np.uint64)
        return Words(none, np.zeros(len(texts), np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8), offsets - offsets[0])
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]]
    data = data if fold is None else fold[data]
    offsets = offsets - offsets[0]
    starts, ends, counts = word_spans(data, offsets)
    powers = _powers_up_to(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0, :len(data)], out=sums[1:])
    return Words(mixed((sums[ends] - sums[starts]) * powers[1, starts]), counts, starts, data, offsets)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words, texts not regarded."""
    m = len(words) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    total = words[:m].copy()
    for k in range(1, n):
        total *= _BASE
        total += words[k:k + m]
    return mixed(total)


def run_starts(counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in the words of all texts) where a run of ``n`` words of one text starts, and the text of each."""
    runs = np.maximum(counts - n + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    before = np.cumsum(counts) - counts
    return np.arange(len(text)) - (np.cumsum(runs) - runs)[text] + before[text], text
