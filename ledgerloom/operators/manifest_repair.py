"""Finding the listed table that a misspelt manifest entry most likely means.

If two names are at most k edits apart and one is cut into k + 1 pieces, at
least one piece stands unchanged in the other, moved by k characters at most.
Listed names are therefore joined to entries by their pieces, which loses no
match, and only names that share a piece are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import folded
from .inventory import distinct_entries

NAMES = ["source_catalog", "source_schema", "table_name"]


def _full_name(schema: str) -> Column:
    return F.concat(folded(F.col(schema)), F.lit("."), folded(F.col("table_name")))


def _piece_start(number: Column, length: Column, edits: int) -> Column:
    """Where piece ``number`` (from 0) of a name of ``length`` characters starts, from 0."""
    return F.floor(number * length / (edits + 1)).cast("int")


def repair_manifest(manifest: DataFrame, tables: DataFrame, most_edits: int = 3) -> DataFrame:
    """A suggestion for every broken manifest entry.

    An entry is broken if no listed table has exactly its catalog, schema and
    table name. Names compare as schema, dot and table, trimmed and
    lower-cased, within the entry's catalog. The suggestion is the listed
    table with the fewest inserted, deleted and replaced characters, of equal
    ones that with the smallest ``table_id``; beyond ``most_edits`` there is
    none, and ``table_id``, ``new_schema``, ``new_table`` and ``distance`` are
    null. Returns a row per distinct broken ``entry_id``.
    """
    exact = tables.select(F.col("table_catalog").alias("source_catalog"), F.col("table_schema").alias("source_schema"), "table_name").distinct()
    broken = distinct_entries(manifest).join(exact, NAMES, "left_anti").select("entry_id", *NAMES, _full_name("source_schema").alias("meant"))
    asked = broken.select("source_catalog", "meant").distinct()
    listed = tables.select(F.col("table_catalog").alias("source_catalog"), _full_name("table_schema").alias("name"),
                           F.struct("table_id", "table_schema", "table_name").alias("table")).groupBy(
        "source_catalog", "name").agg(F.min("table").alias("table"))

    numbers, size = F.sequence(F.lit(0), F.lit(most_edits)), F.length("name")
    starts = lambda i, length: _piece_start(i, length, most_edits)
    pieces = listed.select("*", size.alias("size"), F.explode(numbers).alias("piece")).withColumn(
        "text", F.substring("name", starts(F.col("piece"), size) + 1, starts(F.col("piece") + 1, size) - starts(F.col("piece"), size)))
    length, piece, shift = F.col("size"), F.col("piece"), F.col("shift")
    shifts = F.sequence(F.lit(-most_edits), F.lit(most_edits))
    places = asked.withColumn("size", F.explode(F.transform(shifts, lambda d: F.length("meant") + d))).where("size > 0").withColumn(
        "piece", F.explode(numbers)).withColumn("shift", F.explode(shifts)).withColumn("at", starts(piece, length) + shift).where("at >= 0")
    texts = places.select("source_catalog", "meant", "size", "piece", F.substring(
        "meant", F.col("at") + 1, starts(piece + 1, length) - starts(piece, length)).alias("text")).distinct()

    near = texts.join(pieces, ["source_catalog", "size", "piece", "text"]).withColumn(
        "distance", F.levenshtein("meant", "name", most_edits)).where("distance >= 0")
    best = near.groupBy("source_catalog", "meant").agg(F.min(F.struct("distance", "table")).alias("best"))
    return broken.join(best, ["source_catalog", "meant"], "left").select(
        "entry_id", *NAMES, "best.table.table_id", F.col("best.table.table_schema").alias("new_schema"),
        F.col("best.table.table_name").alias("new_table"), F.col("best.distance").cast("int").alias("distance"))


def corrected_manifest(manifest: DataFrame, repairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct entries of ``manifest`` with the suggestions of
    ``repair_manifest`` put in, and apart from them the entries that have none."""
    new = repairs.select("entry_id", "new_schema", "new_table")
    entries = distinct_entries(manifest).join(new.withColumn("broken", F.lit(True)), "entry_id", "left")
    lost = F.col("broken").isNotNull() & F.col("new_table").isNull()
    repaired = entries.where(~lost).withColumn("source_schema", F.coalesce("new_schema", "source_schema")).withColumn(
        "table_name", F.coalesce("new_table", "table_name"))
    return repaired.select(manifest.columns), entries.where(lost).select(manifest.columns)
