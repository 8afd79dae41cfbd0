"""Window helpers that stay distributed.

A running total over a global order (a window with no partition key) would
run in a single task. The helpers here compute the same prefix aggregates in
two levels instead: the rows are range-partitioned by the order, each
partition computes its local running values, and the (tiny) per-partition
totals are combined and added back as an offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_COMBINE = {"sum": (F.sum, lambda a, b: a + b), "max": (F.max, F.greatest)}


def _in_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """Range-partition by ``order`` and number the ranges in ``_part``.

    The numbers are stored with the rows. Left to each use they could differ:
    ranges are drawn from a sample, and adaptive execution merges partitions
    differently from one branch of a plan to the next.
    """
    return materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))


def global_running(df: DataFrame, value: str, order: list[Column], out: str, agg: str = "sum",
                   inclusive: bool = True) -> DataFrame:
    """Add ``out`` = ``agg`` (sum or max) of ``value`` over all rows before
    each row in ``order`` (and the row itself when ``inclusive``).

    ``order`` must be a total order (break ties explicitly). Work per task is
    bounded by the range partition size; only one row per partition is
    combined globally, and that small table is broadcast back.
    """
    fn, combine = _COMBINE[agg]
    sorted_df = _in_ranges(df, order)
    upto = 0 if inclusive else -1
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    local = sorted_df.withColumn("_local", fn(value).over(within))
    totals = local.groupBy("_part").agg(fn(value).alias("_part_total"))
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", fn("_part_total").over(prior))
    joined = local.join(F.broadcast(offsets.select("_part", "_offset")), on="_part")
    if agg == "sum":
        result = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0))
        if not inclusive:
            result = F.when(F.col("_local").isNull() & F.col("_offset").isNull(), None) \
                .otherwise(result)
    else:
        result = F.when(F.col("_local").isNull(), F.col("_offset")) \
            .when(F.col("_offset").isNull(), F.col("_local")) \
            .otherwise(combine(F.col("_local"), F.col("_offset")))
    return joined.withColumn(out, result).drop("_part", "_local", "_offset")


def global_running_sum(df: DataFrame, value: str, order: list[Column], out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows at or before each row."""
    return global_running(df, value, order, out, "sum", inclusive=True)


def grouped_row_number(df: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its ``group`` by
    ``order`` (which, with ``group``, must be a total order).

    Equivalent to ``row_number()`` over a window partitioned by ``group``,
    but a large group is spread over many tasks: rows are range-partitioned
    by (group, order), numbered inside each partition, and shifted by the
    number of rows of the same group in earlier partitions. The offsets
    table holds one row per (partition, group) present in it.
    """
    keys = [F.col(group), *[F.col(c) for c in order]]
    parted = _in_ranges(df, keys)
    local = parted.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(*order)))
    counts = local.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (local.join(offsets.select("_part", group, "_offset"), on=["_part", group])
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_part", "_local", "_offset"))
