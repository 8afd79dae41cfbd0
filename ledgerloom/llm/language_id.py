"""Language identification with one Bloom filter per language, sliced by bit.

Cell ``c`` of the filter is a bitmask: bit ``l`` says that language ``l``
claims the cell. One look-up of a byte n-gram thus answers for all languages
at once; further languages have planes of cells of their own. A text's language is the one that contains most of its n-grams after
the share of chance hits is taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import text_slices

GRAM_BYTES = 4
CELL_BITS = 21
PLANE_LANGUAGES = 64
PROBES = (0x9E3779B1, 0x85EBCA77)
# ASCII letters in lower case; every other ASCII byte counts as a space.
_FOLDED = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint8)


@dataclass
class LanguageFilter:
    """Languages by bit, most frequent in training first; the cells' masks,
    a row per 64 languages; and each language's share of look-ups that hit by chance."""

    languages: list[str]
    cells: np.ndarray
    by_chance: np.ndarray


def fit_languages(labelled: DataFrame, texts_per_language: int = 2000) -> LanguageFilter:
    """Learn which n-grams each language of ``labelled`` (``text``, ``lang``) has.

    About ``texts_per_language`` different texts of each language are read (all,
    if it has fewer), picked by a hash of the text. An n-gram is a language's own
    if it makes up at least half as large a share of its n-grams as in any other
    language; that keeps foreign words and names from counting for all. Rows with
    a null text or label teach nothing.
    """
    rows = labelled.where("text is not null and lang is not null").withColumn("_pick", F.xxhash64("text"))
    sizes = rows.select("lang", "_pick").distinct().groupBy("lang").agg(F.count("*").alias("_of")).collect()
    per_language = labelled.sparkSession.createDataFrame(sizes, "lang string, _of long")
    place = F.col("_pick") / 2.0 ** 64 + 0.5
    picked = (rows.select("lang", "text", "_pick").join(F.broadcast(per_language), "lang")
              .where(place * F.col("_of") <= texts_per_language).groupBy("lang", "_pick").agg(F.min("text").alias("text")))
    counts = (picked.select("lang", "text").mapInArrow(_gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    table = counts.toPandas()
    totals = table.groupby("lang")["n"].sum().sort_values(ascending=False)
    languages = list(totals.index)
    share = table["n"] / table["lang"].map(totals)
    own = table[share >= share.groupby(table["gram"]).transform("max") / 2]
    planes = max(1, -(-len(languages) // PLANE_LANGUAGES))
    cells = np.zeros((planes, 1 << CELL_BITS), np.uint8 if len(languages) <= 8 else np.uint64)
    plane, bit = np.divmod(own["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64), PLANE_LANGUAGES)
    bits = np.left_shift(np.ones(len(own), cells.dtype), bit.astype(cells.dtype))
    for cell in _probe(own["gram"].to_numpy(np.uint32)):
        np.bitwise_or.at(cells.reshape(-1), (plane << CELL_BITS) + cell, bits)
    filled = np.array([np.mean(_claims(cells[i // PLANE_LANGUAGES], i)) for i in range(len(languages))])
    return LanguageFilter(languages, cells, filled ** len(PROBES))


def language_of(spark: SparkSession, model: LanguageFilter, text: str = "text") -> Column:
    """The language of a text column: a struct of ``lang`` and ``score``.

    The score is the language's part of all languages' corrected hits (0 to
    1). A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned. Ties, and texts without any known
    n-gram, go to the language with more training text.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        languages, by_chance = shared.value.languages, shared.value.by_chance[:, None]
        names, best, score = np.array([*languages, "und"], object), np.full(len(texts), -1), np.zeros(len(texts))
        for lo, hi, data, offsets in text_slices(texts) if languages else ():
            hits, n = _hits(data, offsets, shared.value.cells, len(languages))
            real = np.clip((hits / np.maximum(n, 1) - by_chance) / (1 - by_chance), 0, 1)
            best[lo:hi], score[lo:hi] = real.argmax(0), real.max(0) / np.maximum(real.sum(0), 1e-9)
        silent = ~lettered.to_numpy(zero_copy_only=False).astype(bool)
        best[silent], score[silent] = -1, 0
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return predict(F.col(text), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))


def _grams(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte, as one number."""
    folded = _FOLDED[data].astype(np.uint32)
    n = max(0, len(folded) - GRAM_BYTES + 1)
    out = folded[:n].copy()
    for j in range(1, GRAM_BYTES):
        out |= folded[j:n + j] << np.uint32(8 * j)
    return out


def _probe(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams ^ grams >> np.uint32(15)) * np.uint32(p) >> np.uint32(32 - CELL_BITS) for p in PROBES]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for language in sorted(set(languages)):
            own = batch.column("text").filter(pa.array(languages == language))
            grams = [_grams(data) for _, _, data, _ in text_slices(own)]
            gram, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(gram), pa.string()), pa.array(gram.astype(np.int64)),
                                              pa.array(n.astype(np.int64))], ["lang", "gram", "n"])


def _hits(data: np.ndarray, offsets: np.ndarray, cells: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Per language and row, the n-grams found; and the n-grams of each row."""
    first, second = _probe(_grams(data))
    n = np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 0)
    full = np.diff(offsets) > 0
    hits = np.zeros((languages, len(n)), np.int64)
    for plane, masks in enumerate(cells if full.any() else ()):
        found = np.zeros(len(data) + 1, cells.dtype)
        found[:len(first)] = masks[first] & masks[second]
        for j in range(1, GRAM_BYTES):
            found[np.maximum(offsets[1:] - j, 0)] = 0
        for i in range(plane * PLANE_LANGUAGES, min(languages, (plane + 1) * PLANE_LANGUAGES)):
            hits[i, full] = np.add.reduceat(_claims(found, i), offsets[:-1][full], dtype=np.int64)
    return hits, n


def _claims(masks: np.ndarray, language: int) -> np.ndarray:
    """1 where a mask of the language's plane has its bit, else 0."""
    return masks >> masks.dtype.type(language % PLANE_LANGUAGES) & masks.dtype.type(1)
