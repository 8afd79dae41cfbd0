"""Bringing an earlier copy of a schema up to date by moving only what changed.

Both sides of a table are first reduced to a row count and two sums of row
hashes per partition, without a shuffle of rows. Only partitions whose
sums differ are compared row by row, and only they are written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.maps import without_maps
from ..session import materialize
from ..sources.catalog import CatalogBinding, qualified
from ..sources.sinks import TableName, clone_table, table_metadata
from .replicate import compare_tables

REPORT = "table_name string, change string, rows_added long, rows_removed long, partitions_changed long"


def sync_schema(spark: SparkSession, source: CatalogBinding, target: CatalogBinding, schema: str) -> DataFrame:
    """Make every table of ``schema`` in ``target`` equal to the one in ``source``.

    Missing tables and those with other columns are cloned whole. Of the others,
    a partitioned table has its changed partitions replaced, and another one is
    cloned if any row differs. Rows compare as multisets over all columns, nulls
    equal. Tables that only the target has are left alone. A failed write leaves
    the old rows of its table readable, and the next run does what is missing.

    Returns a row per table of either side: ``change`` (``created``,
    ``updated``, ``unchanged`` or ``target_only``), ``rows_added`` and
    ``rows_removed`` (rows that one side lacks; all rows of both if the columns
    differ) and ``partitions_changed`` (null for tables without partitions).
    """
    target.create_schema(spark, schema)
    listed = target.list_tables(spark, schema)
    report = []
    for table in source.list_tables(spark, schema):
        ident = source.table_ident(schema, table)
        goal = TableName(target.spark_catalog, target.namespace(schema), target.stored_name(table))
        report.append((table, *_sync_table(spark, ident, goal, table in listed)))
    known = {row[0] for row in report}
    report += [(table, "target_only", 0, 0, None) for table in listed if table not in known]
    return spark.createDataFrame(report, REPORT)


def _sync_table(spark: SparkSession, ident: str, target: TableName, exists: bool) -> tuple[str, int, int, int | None]:
    source = spark.read.table(ident)
    keys = table_metadata(spark, ident)["partition_by"]
    if not exists:
        rows = clone_table(spark, ident, target)
        return "created", rows, 0, source.select(*keys).distinct().count() if keys else None
    old = spark.read.table(target.ident)
    same_layout = table_metadata(spark, target.ident)["partition_by"] == keys
    if {f.name: f.dataType for f in source.schema} != {f.name: f.dataType for f in old.schema}:
        removed = old.count()
        rows = clone_table(spark, ident, target)
        return "updated", rows, removed, source.select(*keys).distinct().count() if keys else None
    changed = materialize(changed_partitions(source, old, keys))
    count = changed.count()
    if not count:
        return "unchanged", 0, 0, 0 if keys else None
    new_rows = _in_partitions(source, changed, keys)
    difference = compare_tables(new_rows, _in_partitions(old, changed, keys))
    if keys and same_layout:
        _replace_partitions(spark, new_rows, old.columns, target, changed, keys)
    else:
        clone_table(spark, ident, target)
    return "updated", difference["missing_rows"], difference["extra_rows"], count if keys else None


def changed_partitions(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """The values of ``keys`` for which the rows of two tables with the same
    columns differ, and ``gone``: whether the source has no such rows. Without
    keys the whole table is one partition."""
    columns = [without_maps(F.col(f"`{f.name}`"), f.dataType) for f in sorted(source.schema, key=lambda f: f.name)]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    state = F.struct(F.count("*").alias("n"), sums[0].alias("a"), sums[1].alias("b"))

    def states(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(state.alias(name)).where(F.col(f"{name}.n") > 0)

    both = states(source, "_new").withColumn("_old", F.lit(None).cast(_STATE)).unionByName(
        states(target, "_old").withColumn("_new", F.lit(None).cast(_STATE)))
    per_key = both.groupBy(*keys).agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    return per_key.where(~F.col("_new").eqNullSafe(F.col("_old"))).select(*keys, F.col("_new").isNull().alias("gone"))


_STATE = "struct<n:long,a:decimal(30,0),b:decimal(30,0)>"


def _in_partitions(df: DataFrame, partitions: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        return df
    # Values of partition columns, which the catalog lists anyway: as literals they prune the scan.
    values = [r[0] for r in partitions.select(keys[0]).distinct().collect()]
    first = F.col(keys[0])
    pruned = df.where(first.isin([v for v in values if v is not None]) | (first.isNull() if None in values else F.lit(False)))
    wanted = partitions.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return pruned.join(wanted, _all(F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys), "left_semi")


def _all(conditions) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def _replace_partitions(spark: SparkSession, rows: DataFrame, columns: list[str], target: TableName,
                        changed: DataFrame, keys: list[str]) -> None:
    """Write ``rows`` over the partitions they belong to and drop those without rows."""
    # Inserting into a table heeds this setting of the session only, not the writer's option.
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rows.select(*columns).write.mode("overwrite").insertInto(target.ident)
    finally:
        spark.conf.set(setting, before)
    for row in changed.where("gone").select(*[F.col(k).cast("string") for k in keys]).collect():
        parts = ", ".join(f"{qualified(k)} = " + ("NULL" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'")
                          for k, v in zip(keys, row))
        spark.sql(f"ALTER TABLE {target.ident} DROP IF EXISTS PARTITION ({parts})")
    spark.sql(f"REFRESH TABLE {target.ident}")
