"""Finding stretches of text that repeat themselves, and cutting them to one period.

In a run of period q, each word equals the one q places on. For every q, places
on a grid finer than the shortest run are tested for three words that recur q
places on. Each hit is then extended exactly, in both directions, by comparing
the text with itself on a grammar made by recompression: runs of one symbol are
replaced by a new symbol, then pairs of neighbours, until little is left. Equal
stretches get equal symbols, so a comparison takes a few steps per level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import U64, byte_table, chain, find_words, joined_words, mix, text_slices

SHORTEST = 12
TESTED_WORDS = 3
# Grid places tested in one numpy call.
GRID_PLACES = 1 << 21
SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """All periodic runs of every text, and the text with each cut to one period.

    A run is a stretch of words with smallest period q, at least 12 words and
    2 q long, that no neighbouring word extends. Words end at ASCII white space
    and are compared by 64-bit hashes. A word goes if it lies in any run after
    that run's first q words.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``
    from 0, ``length`` and ``period`` in words, by start and then period) and
    ``text``, the kept words joined by single spaces. A null or empty text has
    no words and no runs. Rows are judged apart, also if they share an id. The
    time for a text of n words grows like n log n.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapsed, SCHEMA)


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = byte_table()
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets, table)
            row, start, length, period = find_runs(words.hash, words.first)
            begin = words.first[row] + start
            covers = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(covers, begin + period, 1)
            np.subtract.at(covers, begin + length, 1)
            keep = np.cumsum(covers)[:-1] == 0
            kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
            text, ends = joined_words(words, keep, kept)
            runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[lo:hi], pa.array(words.counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(hi - lo + 1)).astype(np.int32)), runs),
                pa.StringArray.from_buffers(hi - lo, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)),
            ], ["doc_id", "n_words", "runs", "text"])


def find_runs(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of rows ``first[i]:first[i + 1]`` of ``symbols``: row, start in
    the row, length and smallest period, in this order."""
    recurring = chain(symbols, TESTED_WORDS)
    rows, places, periods = [], [], []
    for row, (begin, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        for place, period in _grid(end - begin):
            hit = recurring[begin + place] == recurring[begin + place + period]
            if hit.any():
                places.append(place[hit])
                periods.append(period[hit])
                rows.append(np.full(len(places[-1]), row))
    if not rows:
        return (np.zeros(0, np.int64),) * 4
    row, place, period = map(np.concatenate, (rows, places, periods))

    # The rows with hits, one after another, with a symbol of its own before, between and after them.
    own, number = np.unique(row, return_inverse=True)
    sizes = np.diff(first)[own]
    base = np.cumsum(sizes + 1) - sizes
    text = np.zeros(sizes.sum() + len(own) + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[np.append(base - 1, len(text) - 1)] = False
    codes = np.unique(np.concatenate([symbols[first[r]:first[r + 1]] for r in own]), return_inverse=True)[1]
    text[inside] = codes
    text[~inside] = codes.max() + 1 + np.arange(len(own) + 1)
    at = base[number] + place
    ahead = Grammar(text).common(at, at + period)
    behind = Grammar(text[::-1]).common(len(text) - at, len(text) - at - period)
    start, length = place - behind, behind + period + ahead
    long = length >= np.maximum(SHORTEST, 2 * period)
    row, start, length, period = row[long], start[long], length[long], period[long]
    # A run is also found by the multiples of its period.
    order = np.lexsort((period, length, start, row))
    row, start, length, period = row[order], start[order], length[order], period[order]
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    row, start, length, period = row[new], start[new], length[new], period[new]
    order = np.lexsort((period, start, row))
    return row[order], start[order], length[order], period[order]


def _grid(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) pairs such that every run of a text of ``size`` words has
    one with the tested words and their recurrence inside it."""
    if size < SHORTEST:
        return
    periods = np.arange(1, size // 2 + 1)
    steps = np.maximum(periods, SHORTEST - periods) - TESTED_WORDS + 1
    counts = (size - periods - TESTED_WORDS) // steps + 1
    ends = np.cumsum(counts)
    lo = 0
    while lo < len(periods):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] - counts[lo] + GRID_PLACES, "right")))
        own = counts[lo:hi]
        nth = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        yield nth * np.repeat(steps[lo:hi], own), np.repeat(periods[lo:hi], own)
        lo = hi


class Grammar:
    """A text in ever shorter forms. ``levels[k]`` has the symbols of one form;
    ``steps[k]`` tells how the next one covers it: the place of each next symbol's
    first child (and the end), the next symbol over each place, and whether
    next symbols stand for runs or for pairs."""

    def __init__(self, text: np.ndarray):
        self.levels, self.steps = [text], []
        while len(self.levels[-1]) > 8:
            self._compress(runs=True)
            self._compress(runs=False)

    def _compress(self, runs: bool) -> None:
        symbols = self.levels[-1]
        n = len(symbols)
        starts = np.ones(n, bool)
        if runs:
            starts[1:] = symbols[1:] != symbols[:-1]
            if starts.all():
                return
        else:
            left = mix(symbols.astype(U64) + U64(len(self.steps) << 40)) >> U64(63) == 1
            starts[1:] = ~(left[:-1] & ~left[1:])
        first = np.flatnonzero(starts)
        sizes = np.diff(first, append=n)
        # A run is told by its symbol and size, a pair by both symbols.
        second = sizes if runs else np.where(sizes == 2, symbols[np.minimum(first + 1, n - 1)] + 1, 0)
        keys = symbols[first] * (int(second.max()) + 1) + second
        self.steps.append((np.append(first, n), np.cumsum(starts) - 1, runs))
        self.levels.append(np.unique(keys, return_inverse=True)[1])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, pair by
        pair. The places of a pair differ, and the text's last symbol is unique."""
        origin, a, b = a, a.copy(), b.copy()
        top = np.full(len(a), len(self.steps))
        live = np.arange(len(a))
        for k, (first, over, runs) in enumerate(self.steps):
            symbols, x, y = self.levels[k], a[live], b[live]
            within = (first[over[x]] != x) | (first[over[y]] != y)
            same = symbols[x] == symbols[y]
            rest_x, rest_y = first[over[x] + 1] - x, first[over[y] + 1] - y
            move = np.where(within & same, np.minimum(rest_x, rest_y) if runs else 1, 0)
            a[live], b[live] = x + move, y + move
            differ = within & (~same | (rest_x != rest_y if runs else False))
            top[live[differ]] = k
            live = live[~differ]
            a[live], b[live] = over[a[live]], over[b[live]]
        last = self.levels[-1]
        while len(live := live[last[a[live]] == last[b[live]]]):
            a[live] += 1
            b[live] += 1
        for k in range(len(self.steps) - 1, -1, -1):
            first, _, runs = self.steps[k]
            live = np.flatnonzero(top > k)
            x, y = a[live], b[live]
            move = np.minimum(first[x + 1] - first[x], first[y + 1] - first[y]) if runs else 1
            x, y = first[x], first[y]
            move = np.where(self.levels[k][x] == self.levels[k][y], move, 0)
            a[live], b[live] = x + move, y + move
        return a - origin
