"""Merging the many small files of an incrementally loaded table.

Only partitions with too many small or with oversized files are written again, into
a new folder below the table's own. One catalog statement per partition then
points it there, so readers see either its old files or its new ones, and a stop
midway leaves every partition whole. Old files are listed, not deleted: readers
that started before may still need them.
"""

from __future__ import annotations

import math
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.catalog import qualified
from ..sources.sinks import TableName, table_location, table_metadata

MIB = 1 << 20


def compact_table(spark: SparkSession, target: TableName, smallest: int = 64 * MIB, largest: int = 256 * MIB) -> DataFrame:
    """Leave each partition of ``target`` with at most one file below
    ``smallest`` and none above ``largest`` bytes. Partitions that comply are
    not touched, so a second run writes nothing.

    ``target`` is a table of the session catalog with partition columns.
    Returns a row per partition: its values, ``row_count``, ``files_before``,
    ``files_after`` and ``replaced``, the folder of the files no longer used
    (null if none). ``largest`` must be at least four times ``smallest``.
    """
    if largest < 4 * smallest:
        raise ValueError("largest must be at least four times smallest")
    keys = table_metadata(spark, target.ident)["partition_by"]
    if not keys:
        raise ValueError(f"{target.ident} has no partitions")
    before = {_values(p, keys): p for p in _partitions(spark.read.table(target.ident), keys, smallest, largest)}
    aim = (smallest + largest) // 2
    pending = {v: math.ceil(p["bytes"] / aim) for v, p in before.items() if not p["fits"]}
    moved = {}
    while pending:
        folder = f"{table_location(spark, target.ident)}/_compacted-{uuid.uuid4().hex[:12]}"
        _write(spark, target, keys, pending, folder)
        again = {}
        for p in _partitions(spark.read.schema(spark.read.table(target.ident).schema).parquet(folder), keys, smallest, largest):
            values = _values(p, keys)
            # Merged files can compress better than the small ones; then fewer are enough.
            files = math.ceil(p["bytes"] / aim)
            if p["fits"] or files == pending[values]:
                spark.sql(f"ALTER TABLE {target.ident} PARTITION ({_partition(keys, p)}) SET LOCATION '{_quoted(unquote(p['folder']))}'")
                moved[values] = p
            else:
                again[values] = files
        pending = again
    spark.sql(f"REFRESH TABLE {target.ident}")
    report = [(*v, p["rows"], p["files"], moved.get(v, p)["files"], unquote(p["folder"]) if v in moved else None) for v, p in before.items()]
    types = spark.read.table(target.ident).select(*keys).schema.fields
    return spark.createDataFrame(report, T.StructType([*types, *T._parse_datatype_string(
        "row_count long, files_before long, files_after long, replaced string")]))


def _partitions(df: DataFrame, keys: list[str], smallest: int, largest: int) -> list:
    """Per partition: rows, files, bytes, folder, and whether its files comply.
    Partitions are listed by the catalog as well, so their number is bounded."""
    files = df.groupBy(*keys, F.col("_metadata.file_path").alias("path")).agg(F.count("*").alias("n"), F.max("_metadata.file_size").alias("size"))
    small, large = F.count(F.when(F.col("size") < smallest, 1)), F.count(F.when(F.col("size") > largest, 1))
    text = [F.col(k).cast("string").alias(f"_{i}") for i, k in enumerate(keys)]
    return files.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"),
        F.regexp_replace(F.min("path"), "/[^/]*$", "").alias("folder"), ((small <= 1) & (large == 0)).alias("fits")).select("*", *text).collect()


def _values(row, keys: list[str]) -> tuple:
    return tuple(row[k] for k in keys)


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _partition(keys: list[str], row) -> str:
    values = [row[f"_{i}"] for i in range(len(keys))]
    return ", ".join(f"{qualified(k)} = " + ("NULL" if v is None else f"'{_quoted(v)}'") for k, v in zip(keys, values))


def _write(spark: SparkSession, target: TableName, keys: list[str], pending: dict[tuple, int], folder: str) -> None:
    """Write the pending partitions below ``folder``, each as so many files of about equal size."""
    table = spark.read.table(target.ident)
    ends, total = [], 0
    for values, files in pending.items():
        ends.append((*values, total, files))
        total += files
    fields = [T.StructField(f"_key{i}", table.schema[k].dataType) for i, k in enumerate(keys)]
    slots = spark.createDataFrame(ends, T.StructType([*fields, T.StructField("_first", T.IntegerType()), T.StructField("_files", T.IntegerType())]))
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    # A row's place in its old file, not its content: copies of a row spread too, and a repeated task deals alike.
    place = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col("_files"))
    dealt = table.select("*", "_metadata").join(F.broadcast(slots), same).withColumn("_slot", (F.col("_first") + place).cast("int"))
    dealt.repartitionById(total, F.col("_slot")).select(*table.columns).write.partitionBy(*keys).parquet(folder)
