"""Words of Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than ASCII white space. Every function works on
the raw UTF-8 buffer of a batch, so the cost per word is a few nanoseconds.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; the byte-wide arrays take about 40 times as much memory.
PIECE_BYTES = 1 << 19
#: Bytes of text whose words are worked on together.
GROUP_BYTES = 1 << 21

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = [32, 9, 10, 11, 12, 13]
_BYTE[_SPACES] = 0
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[_SPACES] = True
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(bounds):
        return raw[:0], np.zeros(1, np.int64)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_groups(bounds: np.ndarray, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes; a longer row stands alone."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = min(end, rows)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair."""
    out = (left ^ (left >> np.uint64(32))) * _K1 + right
    out = (out ^ (out >> np.uint64(29))) * _K2
    return out ^ (out >> np.uint64(32))


def _hash_piece(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of one piece of text; ``first`` holds where rows begin in it."""
    solid = ~_IS_SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = first[(first > 0) & (first < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    terms = _BYTE[data[starts[0] :]] * _PLACE[place & 0xFFFF]
    sums = np.add.reduceat(terms, starts - starts[0])
    return starts, ends, mix(sums, (ends - starts).astype(np.uint64))


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte and 64-bit hash of every word, and each row's first word.

    ``bounds`` holds the byte offset of each row in ``data``; the last array has
    one entry more than there are rows.
    """
    found, at = [], 0
    while at < len(data):
        size = PIECE_BYTES
        while True:  # cut after white space, so that no word is split
            end = min(at + size, len(data))
            blanks = np.flatnonzero(_IS_SPACE[data[at:end]]) if end < len(data) else None
            if blanks is None or len(blanks):
                break
            size *= 2
        end = end if blanks is None else at + int(blanks[-1]) + 1
        lo, hi = np.searchsorted(bounds, [at, end])
        starts, ends, hashes = _hash_piece(data[at:end], bounds[lo:hi] - at)
        found.append((starts + at, ends + at, hashes))
        at = end
    if not found:
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return starts, ends, hashes, np.searchsorted(starts, bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, by doubling."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, done, block, size = None, 0, hashes, 1
    while True:
        if width & size:
            part = block[done : done + count]
            out = part if out is None else mix(out, part)
            done += size
        if size * 2 > width:
            return out
        block = mix(block[:-size], block[size:])
        size *= 2


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost smallest value in every ``width`` consecutive ones."""
    best, at, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        later = best[step:] < best[:-step]
        best, at = np.where(later, best[step:], best[:-step]), np.where(later, at[step:], at[:-step])
        size += step
    return at


def row_of_word(first_word: np.ndarray) -> np.ndarray:
    """The row that each word belongs to."""
    return np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))


def inside_rows(first_word: np.ndarray, width: int) -> np.ndarray:
    """Start of every ``width`` consecutive words that lie in one row."""
    starts = np.arange(max(0, int(first_word[-1]) - width + 1))
    return starts[starts + width <= np.repeat(first_word[1:], np.diff(first_word))[: len(starts)]]
