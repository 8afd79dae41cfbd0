"""Removing runs of lines that other documents have too.

Fixed-size groups of lines would shift when one line is added. So a hash rolls
over the hashes of the lines, two at a time, and a group ends where it is smaller
than at both neighbours: the same lines are grouped the same way wherever they
stand. Two neighbours are never both the smaller one, so every group has two
lines or more, three on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import staged


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every document without the multi-line chunks of an earlier one.

    A chunk goes if a document with a smaller ``doc_id`` has a chunk of exactly
    the same bytes. Chunks have two lines or more, so that no line inside a
    repeated passage is left over; only a text of a single line is a chunk of
    one, and stays. Chunk hashes only select what is compared.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id``, ``n_lines``, ``n_removed`` and
    ``text``. A null text has no lines and stays null. A row without ``doc_id``
    is kept whole and removes nothing. Rows that share a ``doc_id`` are judged
    each by its own text, and remove nothing from each other.
    """
    # Rows that share an id are told apart by a hash of their text.
    row = ["doc_id", "own_text"]
    rows = documents.select(F.col("doc_id").cast("long"), F.hash("text").alias("own_text"), "text")
    chunks = staged(_with_chunks(rows.where("doc_id is not null")).select(*row, F.explode(F.filter(F.transform(
        "ends", lambda end, i: F.struct(i.alias("chunk"), F.xxhash64(_chunk(i, end)).alias("hash"), (end > _start(i)).alias("long"))),
        lambda chunk: chunk["long"])).alias("own")).select(*row, "own.chunk", "own.hash"), "line-chunks")
    shared = chunks.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    places = chunks.join(shared.select("hash"), "hash").groupBy(*row).agg(F.collect_set("chunk").alias("places"))
    contents = _with_chunks(rows.join(places, row)).select(*row, F.explode(F.transform(
        "places", lambda i: F.struct(i.alias("chunk"), F.array_join(_chunk(i, F.get("ends", i)), "\n").alias("content")))).alias("own"))
    repeated = staged(contents.select(*row, "own.chunk", "own.content"), "repeated-chunks")
    first = repeated.groupBy("content").agg(F.min("doc_id").alias("first"))
    removed = repeated.join(first, "content").where("doc_id > first").groupBy(*row).agg(F.collect_set("chunk").alias("removed"))
    kept = F.flatten(F.transform("ends", lambda end, i: F.when(
        F.array_contains("removed", i), F.array().cast("array<string>")).otherwise(_chunk(i, end))))
    judged = rows.join(removed, row, "left")
    cut = _with_chunks(judged.where("removed is not null")).select("doc_id", F.size("lines").alias("all"), kept.alias("kept")).select(
        "doc_id", F.col("all").cast("long").alias("n_lines"), (F.col("all") - F.size("kept")).cast("long").alias("n_removed"),
        F.array_join("kept", "\n").alias("text"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    whole = judged.where("removed is null").select(
        "doc_id", F.coalesce(n_lines, F.lit(0)).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed"), "text")
    return cut.unionByName(whole)


def _with_chunks(rows: DataFrame) -> DataFrame:
    """Add the ``lines`` of each text and ``ends``, the indexes of those that
    end a chunk. The last line always does, and the one before it never."""
    hashed = rows.withColumn("lines", F.split("text", "\n", -1)).withColumn(
        "single", F.transform("lines", lambda line: F.xxhash64(line))).withColumn("hashes", F.transform(
            "single", lambda line, i: line.bitwiseXOR(F.shiftleft(F.coalesce(F.get("single", i - 1), F.lit(0)), 1))))
    last = F.size("hashes") - 1
    ends = F.transform("hashes", lambda line, i: F.when((i == last) | (
        (i < last - 1) & (line < F.get("hashes", i - 1)) & (line <= F.get("hashes", i + 1))), i))
    return hashed.withColumn("ends", F.array_compact(ends))


def _start(number: Column) -> Column:
    return F.coalesce(F.get("ends", number - 1), F.lit(-1)) + 1


def _chunk(number: Column, end: Column) -> Column:
    return F.slice("lines", _start(number) + 1, end - _start(number) + 1)
