"""Finding benchmark items inside documents by greedy string tiling.

Documents and items are linked by shared seeds (runs of five words). An item is
looked up by its rarer seeds only: what covers most of an item cannot consist of
its commonest phrases alone. For each linked pair the longest common runs of words are marked again and again, never
overlapping, until none of seed length is left. An item is leaked if the marked
runs cover most of it, in whatever order they appear in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import U64, byte_table, chain, find_words, mix, power_tables, starts_within, text_slices
from .storage import staged

SEED_WORDS = 5
FILTER_BITS = 24
# Words are runs of letters and digits; bytes above ASCII count as letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.75) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Case and punctuation do not count.
    Returns ``doc_id``, ``item_id``, ``item_words``, ``covered_words`` (words of
    the item in common runs of at least five words), ``n_tiles``, ``coverage``
    and ``document`` (``xxhash64`` of ``doc_id`` and ``text``, which tells
    documents apart that share an id), for pairs that reach ``coverage``; a pair
    comes once even if rows repeat. Null or empty texts match nothing, nor do items of fewer than
    five words. A null id stays null in the result.
    """
    items = staged(benchmark.select(F.col("item_id").cast("long"), F.xxhash64("item_id", "text").alias("item"), "text")
                   .mapInArrow(_item_words, "item_id long, item long, words array<long>, seeds array<long>").distinct(), "items")
    seeds = items.select("item", F.size("words").alias("n"), F.explode("seeds").alias("seed")).groupBy(
        "seed", "item", "n").agg(F.count("*").alias("places"))
    passages = staged(_passages(documents, _seed_filter(seeds)), "passages")
    held = passages.select("document", F.explode(F.array_distinct("seeds")).alias("seed"))
    rare = staged(_rare_seeds(seeds, held, coverage), "rare-seeds")
    pairs = held.join(rare, "seed").groupBy("document", "item", "least").agg(F.sum("places").alias("places")).where(
        "places >= least").select("document", "item")
    both = (pairs.join(passages.select("document", "doc_id", F.col("words").alias("doc_words")), "document")
            .join(items.select("item", "item_id", F.col("words").alias("item_words")), "item"))
    tiles = both.select("document", "doc_id", "item_id", "doc_words", "item_words").mapInArrow(
        _tiles, "document long, doc_id long, item_id long, item_words long, covered_words long, n_tiles long")
    share = F.col("covered_words") / F.col("item_words")
    return (tiles.where(share >= coverage).groupBy("document", "doc_id", "item_id")
            .agg(*[F.max(c).alias(c) for c in ("item_words", "covered_words", "n_tiles")])
            .select("doc_id", "item_id", "item_words", "covered_words", "n_tiles", share.alias("coverage"), "document"))


def _rare_seeds(seeds: DataFrame, held: DataFrame, coverage: float) -> DataFrame:
    """The seeds by which items are looked up, and the ``least`` number of places
    in the item that a document must share with them.

    A run of w words has w - 4 seeds, so n covered words have seeds at n / 5
    places or more. As long as fewer places are left out, every document that
    covers the item still shares one of the others; the seeds that most
    documents have are left out.
    """
    common = seeds.join(held.groupBy("seed").agg(F.count("*").alias("documents")), "seed")
    so_far = F.sum("places").over(Window.partitionBy("item").orderBy(F.desc("documents"), "seed"))
    needed = F.ceil(F.col("n") * coverage / SEED_WORDS - 1e-9)
    ranked = common.withColumns({"so_far": so_far, "needed": needed})
    kept = ranked.where("so_far >= needed")
    left_out = F.min(F.col("so_far") - F.col("places")).over(Window.partitionBy("item"))
    return kept.select("seed", "item", "places", (F.col("needed") - left_out).alias("least"))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = byte_table(True, SEPARATORS)
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets, table)
            rows = np.split(words.hash.view(np.int64), words.first[1:-1])
            seeds = [chain(row.view(U64), SEED_WORDS).view(np.int64) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("item_id")[lo:hi], batch.column("item")[lo:hi],
                                              pa.array(rows, pa.list_(pa.int64())), pa.array(seeds, pa.list_(pa.int64()))],
                                             ["item_id", "item", "words", "seeds"])


def _cell(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> U64(64 - FILTER_BITS)).astype(np.int64)


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (2 MB) in which every seed's cell is set."""
    cell = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    words = seeds.groupBy(F.shiftright(cell, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    out = np.zeros(1 << FILTER_BITS >> 6, np.int64)
    rows = words.toPandas()
    out[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def _passages(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """For documents that may share seeds with an item: those seeds, and the
    words that they cover. A gap in the words holds a value that matches none."""
    packed = documents.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = byte_table(True, SEPARATORS), np.unpackbits(packed.value).view(bool)
        for batch in batches:
            for lo, _, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, table)
                runs = chain(words.hash, SEED_WORDS)
                at = starts_within(words.first, SEED_WORDS)
                at = at[known[_cell(runs[at])]]
                rows = np.searchsorted(words.first, at, "right") - 1
                found, splits = np.unique(rows, return_index=True)
                pieces = np.split(at, splits[1:]) if len(found) else []
                covered = [_covered(words.hash, own) for own in pieces]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(lo + found)), batch.column("document").take(pa.array(lo + found)),
                    pa.array([runs[own].view(np.int64) for own in pieces], pa.list_(pa.int64())),
                    pa.array(covered, pa.list_(pa.int64()))], ["doc_id", "document", "seeds", "words"])

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("document"), "text").mapInArrow(
        find, "doc_id long, document long, seeds array<long>, words array<long>").dropDuplicates(["document"])


def _covered(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    at = np.unique((seeds[:, None] + np.arange(SEED_WORDS)).ravel())
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    return np.insert(words[at], gaps, mix(at[gaps].astype(U64))).view(np.int64)


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [greedy_tiles(a.values.to_numpy().view(U64), b.values.to_numpy().view(U64), SEED_WORDS)
                 for a, b in zip(batch.column("item_words"), batch.column("doc_words"))]
        yield pa.RecordBatch.from_arrays([
            batch.column("document"), batch.column("doc_id"), batch.column("item_id"), pa.array([len(x) for x in batch.column("item_words")], pa.int64()),
            pa.array([sum(t[2] for t in tiles) for tiles in found], pa.int64()), pa.array([len(t) for t in found], pa.int64()),
        ], ["document", "doc_id", "item_id", "item_words", "covered_words", "n_tiles"])


def greedy_tiles(a: np.ndarray, b: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Common runs (start in ``a``, start in ``b``, length), longest first, none
    overlapping another in ``a`` or in ``b``, down to length ``least``.

    Whether a common run of some length exists is seen from the hashes of all
    unmarked windows of that length. A run of length n holds one of length
    n - 1, so the longest is found by bisection.
    """
    free_a, free_b = np.ones(len(a), bool), np.ones(len(b), bool)
    tiles, longest = [], min(len(a), len(b))

    def common(length: int) -> tuple[np.ndarray, np.ndarray]:
        sides = []
        for words, free in ((a, free_a), (b, free_b)):
            taken = np.concatenate([[0], np.cumsum(~free)])
            at = np.flatnonzero(taken[length:] == taken[:-length])
            sides.append((at, _window_hashes(words, length)[at]))
        (at_a, hash_a), (at_b, hash_b) = sides
        return at_a[np.isin(hash_a, hash_b)], at_b[np.isin(hash_b, hash_a)]

    while longest >= least:
        low, high = least - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        longest = low
        if longest < least:
            break
        at_a, at_b = common(longest)
        places: dict[int, list[int]] = {}
        for j, h in zip(at_b.tolist(), _window_hashes(b, longest)[at_b].tolist()):
            places.setdefault(h, []).append(j)
        for i, h in zip(at_a.tolist(), _window_hashes(a, longest)[at_a].tolist()):
            if free_a[i:i + longest].all():
                j = next((j for j in places[h] if free_b[j:j + longest].all()), None)
                if j is not None:
                    free_a[i:i + longest] = free_b[j:j + longest] = False
                    tiles.append((i, j, longest))
    return tiles


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows: each follows from the sums before it."""
    up, down = power_tables(len(words))
    sums = np.concatenate([[U64(0)], np.cumsum(words * up[:len(words)], dtype=U64)])
    return (sums[length:] - sums[:-length]) * down[:len(words) - length + 1]
