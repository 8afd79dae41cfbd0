"""Removing word passages that already appear in an earlier document.

A window is a run of consecutive words. Nearly all windows of a corpus are
unique, so a count-min sketch finds the few that can be repeated before
anything is grouped: tasks send the sketch cells that their documents touch,
cells are merged stripe by stripe, and one bit per cell tells whether two
documents or more touched it. The sketch counts not the window but the
smallest hash among its short runs of words; equal windows share it and
neighbouring windows mostly do too, so a fifth of the cells suffice. Counts
are never too low, so no repeated window is lost. The second pass groups the
remaining windows exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import U64, Words, byte_table, chain, find_words, joined_words, mix, starts_within, text_slices

WINDOW_WORDS, RUN_WORDS = 13, 5
SKETCH_ROWS = 2
STRIPE_BITS = 19


def remove_repeated_passages(documents: DataFrame, cell_bits: int = 27) -> DataFrame:
    """Every document without the words that an earlier document already has.

    A word goes when a window of 13 words covers it whose word sequence also
    starts in a document with a smaller ``doc_id``; windows are judged on the
    input. Words end at ASCII white space and are compared by 64-bit hashes of
    whole windows.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by single spaces. A null text has no
    words. A row without ``doc_id`` is kept whole and removes nothing.

    The sketch has two rows of ``2**cell_bits`` cells; every task holds a bit
    per cell (32 MB by default) whatever the size of the corpus. When the
    corpus outgrows it, more windows reach the exact pass, and the result
    stays the same.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    repeated = spark.sparkContext.broadcast(_repeated_cells(rows, cell_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for lo, words in _word_slices(batch):
                at, row, least = _windows(words)
                changed = np.flatnonzero(np.diff(least, prepend=~least[:1]))
                hit = np.logical_and.reduce([_bit(repeated.value[k], cells) for k, cells in
                                             enumerate(_cells(least[changed], cell_bits))])
                hit = np.repeat(hit, np.diff(changed, append=len(least)))
                row, window = _distinct(row[hit], chain(words.hash, WINDOW_WORDS)[at[hit]])
                yield pa.RecordBatch.from_arrays([pa.array(ids[lo + row]), pa.array(window.view(np.int64))],
                                                 ["doc_id", "window"])

    windows = rows.where("doc_id is not null").mapInArrow(candidates, "doc_id long, window long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = windows.join(first.where("first < last").drop("last"), "window").where("doc_id > first")
    removed = later.groupBy("doc_id").agg(F.collect_list("window").alias("removed"))
    return rows.join(removed, "doc_id", "left").mapInArrow(_without, "doc_id long, n_words long, n_removed long, text string")


def _word_slices(batch: pa.RecordBatch) -> Iterator[tuple[int, Words]]:
    table = byte_table()
    for lo, _, data, offsets in text_slices(batch.column("text")):
        yield lo, find_words(data, offsets, table)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window: its first word, its row in the slice, and the
    smallest hash among the short runs inside it."""
    at = starts_within(words.first, WINDOW_WORDS)
    row = np.repeat(np.arange(len(words.counts)), np.maximum(words.counts - WINDOW_WORDS + 1, 0))
    runs = chain(words.hash, RUN_WORDS)
    width = WINDOW_WORDS - RUN_WORDS + 1
    least = runs[:max(0, len(runs) - width + 1)].copy()
    for j in range(1, width):
        np.minimum(least, runs[j:len(least) + j], out=least)
    return at, row, least[at]


def _distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (row, value) pair once."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _cells(values: np.ndarray, cell_bits: int) -> Iterator[np.ndarray]:
    """The cell of each value in each row of the sketch."""
    for k in range(SKETCH_ROWS):
        yield mix(values + U64(k + 1)) >> U64(64 - cell_bits)


def _bit(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> U64(3)] << (cells & U64(7)).astype(np.uint8) & np.uint8(128)) != 0


def _repeated_cells(rows: DataFrame, cell_bits: int) -> np.ndarray:
    """A bitmap per sketch row of the cells that two documents or more touch."""
    stripe_bits = min(STRIPE_BITS, cell_bits)

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, U64)]
            for _, words in _word_slices(batch):
                _, row, least = _windows(words)
                # Equal neighbours are one touch only within a row: a copy that follows its original counts too.
                new = np.flatnonzero((np.diff(least, prepend=~least[:1]) != 0) | (np.diff(row, prepend=-1) != 0))
                _, least = _distinct(row[new], least[new])
                found += [cells + U64(k << cell_bits) for k, cells in enumerate(_cells(least, cell_bits))]
            cells = np.sort(np.concatenate(found))
            stripes = (cells >> U64(stripe_bits)).astype(np.int32)
            starts = np.flatnonzero(np.diff(stripes, prepend=-1))
            parts = np.split((cells & U64((1 << stripe_bits) - 1)).astype(np.uint32), starts[1:])
            yield pa.RecordBatch.from_arrays([pa.array(stripes[starts]), pa.array(
                [p.tobytes() for p in parts[:len(starts)]], pa.binary())], ["stripe", "cells"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([stripe], pa.int32()), pa.array(
                [np.packbits(counts > 1).tobytes()], pa.binary())], ["stripe", "bits"])

        stripe, counts = None, None
        for batch in batches:
            for number, cells in zip(batch.column("stripe").to_pylist(), batch.column("cells")):
                if number != stripe:
                    if stripe is not None:
                        yield result()
                    stripe, counts = number, np.zeros(1 << stripe_bits, np.uint8)
                touches = np.bincount(np.frombuffer(cells.as_buffer(), np.uint32), minlength=len(counts))
                counts = np.minimum(counts + np.minimum(touches, 2), 2).astype(np.uint8)
        if stripe is not None:
            yield result()

    bits = np.zeros(SKETCH_ROWS << cell_bits >> 3, np.uint8)
    width = (1 << stripe_bits) >> 3
    stripes = (rows.mapInArrow(touched, "stripe int, cells binary").repartition("stripe").sortWithinPartitions("stripe")
               .mapInArrow(merged, "stripe int, bits binary"))
    for stripe, part in stripes.collect():
        bits[stripe * width:(stripe + 1) * width] = np.frombuffer(part, np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed = batch.column("removed")
        for lo, words in _word_slices(batch):
            n_rows, counts = len(words.counts), words.counts
            windows = chain(words.hash, WINDOW_WORDS)
            covers = np.zeros(len(words.hash) + 1, np.int64)
            for row in np.flatnonzero(removed[lo:lo + n_rows].is_valid().to_numpy(zero_copy_only=False)):
                begin, own = words.first[row], max(0, counts[row] - WINDOW_WORDS + 1)
                gone = removed[lo + int(row)].values.to_numpy().view(U64)
                hits = begin + np.flatnonzero(np.isin(windows[begin:begin + own], gone))
                covers[hits] += 1
                np.subtract.at(covers, hits + WINDOW_WORDS, 1)
            keep = np.cumsum(covers)[:-1] == 0
            kept = np.add.reduceat(np.append(keep, False), words.first[:-1], dtype=np.int64) * (counts > 0)
            text, ends = joined_words(words, keep, kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[lo:lo + n_rows], pa.array(counts, pa.int64()), pa.array(counts - kept, pa.int64()),
                pa.StringArray.from_buffers(n_rows, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)),
            ], ["doc_id", "n_words", "n_removed", "text"])
