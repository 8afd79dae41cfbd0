"""Bringing a copy that its users edited up to date with its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.catalog import table_exists
from ..sources.sinks import TableName, overwrite_table

SIDES = ("base", "source", "edited")


def three_way_merge(base: DataFrame, source: DataFrame, edited: DataFrame, key: str) -> DataFrame:
    """What each row should become, given its state at the last merge.

    All three have the same columns, and ``key`` is unique in each. Per column, a value
    that one side changed is taken; if both changed it differently, the edit
    wins and the row is in conflict. A row that one side deleted goes, unless
    the other side changed it: then it stays as that side has it, in conflict.
    Returns a row per key of any side: ``key``, ``merged`` (a struct of the other
    columns, null where the row goes), ``conflict`` and the three states.
    """
    columns = [c for c in source.columns if c != key]
    rows = reduce(DataFrame.unionAll, [df.select(key, F.lit(side).alias("side"), F.struct(*columns).alias("row"))
                                       for side, df in zip(SIDES, (base, source, edited))])
    states = rows.groupBy(key).agg(*[F.max(F.when(F.col("side") == side, F.struct("row")))["row"].alias(side) for side in SIDES])

    def changed(side: str, column: str):
        return ~F.col(f"{side}.{column}").eqNullSafe(F.col(f"base.{column}"))

    taken = F.struct(*[F.when(changed("edited", c), F.col(f"edited.{c}")).otherwise(F.col(f"source.{c}")).alias(c) for c in columns])
    differ = reduce(lambda a, b: a | b, [changed("edited", c) & changed("source", c) & ~F.col(f"edited.{c}").eqNullSafe(F.col(f"source.{c}"))
                                         for c in columns], F.lit(False))
    both = F.col("source").isNotNull() & F.col("edited").isNotNull()
    left = F.coalesce("source", "edited")
    # One side lacks the row: it goes if the other left it as it was.
    merged = F.when(both, taken).when(~left.eqNullSafe(F.col("base")), left)
    conflict = F.when(both, differ).otherwise(F.col("base").isNotNull() & left.isNotNull() & ~left.eqNullSafe(F.col("base")))
    return states.select(key, merged.alias("merged"), conflict.alias("conflict"), *SIDES)


def merge_replica(spark: SparkSession, source: DataFrame, copy: TableName, base: TableName, conflicts: TableName, key: str) -> DataFrame:
    """Merge what changed in ``source`` into the edited table ``copy``.

    ``base`` holds the source as the last merge saw it, and is replaced by its
    present state after the copy; stopped between the two, a repeated merge gives
    the same copy. ``conflicts`` gets the three states of each row in conflict.
    Returns the merged rows with ``conflict``. A missing ``base`` means that
    nothing was merged before: then all rows count as new on both sides.
    """
    before = spark.read.table(base.ident) if table_exists(spark, base.ident) else source.where("false")
    plan = three_way_merge(before, source, spark.read.table(copy.ident), key)
    # Written first, since it reads the tables that are replaced next.
    outcome = copy.sibling(f"{copy.table}__merge")
    overwrite_table(plan, outcome)
    done = spark.read.table(outcome.ident)
    overwrite_table(done.where("conflict").select(key, *SIDES), conflicts)
    overwrite_table(done.where("merged is not null").select(key, "merged.*").select(source.columns), copy)
    overwrite_table(source, base)
    return done.where("merged is not null").select(key, "merged.*", "conflict")
