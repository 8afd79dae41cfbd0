"""Vectorised word and shingle hashing over Arrow string columns.

Text stays in Arrow's UTF-8 buffers: words are found and hashed for a slice
of rows at a time with numpy, without a Python object per word. Words are
runs of bytes that are not ASCII white space, so any UTF-8 text works.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
WHITE_SPACE = bytes(range(0x09, 0x0E)) + b" "
# Bytes hashed in one numpy call, and text bytes handled as one slice of rows:
# small enough that temporary arrays stay in the CPU cache.
HASH_BYTES = 1 << 18
SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def byte_table(fold_case: bool = False, separators: bytes = WHITE_SPACE) -> np.ndarray:
    """A random 64-bit value per byte; separators are 0, and with
    ``fold_case`` the letters A-Z share the values of a-z."""
    table = mix(np.arange(1, 257, dtype=U64) * U64(_STEP))
    if fold_case:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[list(separators)] = 0
    return table


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, U64), np.ones(1, U64))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        inverse = pow(_STEP, -1, 1 << 64)
        _powers = tuple(np.multiply.accumulate(np.concatenate([np.ones(1, U64), np.full(size - 1, base, U64)]))
                        for base in (_STEP, inverse))
    return _powers


@dataclass
class Words:
    """The words of a slice of rows. Row ``i`` has the words
    ``first[i]:first[i + 1]``; ``start`` and ``end`` are byte positions in
    ``data``."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes (one row
    at least): (first row, row after the last, bytes, row offsets). Null
    counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Split each row of a slice into words and hash every word."""
    inside = (table != 0)[data]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[row_starts] = inside[row_starts]
    ends[:-1] &= ~inside[1:]
    last = row_starts[row_starts > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), U64)
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + HASH_BYTES, "right")))
        a, b, at = start[lo], end[hi - 1], start[lo:hi] - start[lo]
        up, down = power_tables(int(b - a))
        hashes[lo:hi] = np.add.reduceat(table[data[a:b]] * up[:b - a], at) * down[at]
        lo = hi
    return Words(data, np.searchsorted(start, offsets), start, end, mix(hashes))


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values."""
    n = max(0, len(hashes) - length + 1)
    out = hashes[:n].copy()
    for j in range(1, length):
        out *= U64(_STEP)
        out += hashes[j:n + j]
    return mix(out + U64(length))


def starts_within(first: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a run of ``length`` words lies inside one row."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - counts), counts)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every row, sorted within the row: (hashes, row
    pointers). A row with fewer words than ``length`` has its whole word
    sequence as its only shingle; a row without words has none."""
    runs = chain(words.hash, length)
    counts = words.counts
    short = {n: chain(words.hash, n) for n in set(counts[(counts > 0) & (counts < length)].tolist())}
    sets = []
    for begin, n in zip(words.first[:-1].tolist(), counts.tolist()):
        if n >= length:
            own = np.sort(runs[begin:begin + n - length + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(short[n][begin:begin + 1] if n else runs[:0])
    pointers = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return np.concatenate(sets) if sets else runs[:0], pointers


def joined_words(words: Words, keep: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of the kept words, joined by single spaces."""
    start, length = words.start[keep], (words.end - words.start)[keep]
    last = np.cumsum(kept)[kept > 0] - 1
    spaces = np.ones(len(start), np.int64)
    spaces[last] = 0
    ends = np.cumsum(length + spaces)
    text = np.full(ends[-1] if len(ends) else 0, ord(" "), np.uint8)
    begins = ends - length - spaces
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    text[np.repeat(begins, length) + within] = words.data[np.repeat(start, length) + within]
    row_ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(kept)])]
    return text, row_ends
