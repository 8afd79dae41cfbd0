"""Running totals and row numbers over a whole table without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def with_start(rows: DataFrame, value: str, order: list[str], within: str | None = None, out: str = "start") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before each row of its
    ``within`` group, so that rows lie end to end from 0.

    Rows are dealt to a fixed number of buckets by a hash of the ``order``
    columns, laid out bucket after bucket and, in a bucket, by ``order``. The
    layout depends on the rows alone, not on partitions, so a repeated or
    resumed run gives the same numbers; only rows equal in all ``order``
    columns can swap places. A hot group is spread over all buckets.
    """
    group = [F.col(within)] if within else []
    placed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int"))
    sizes = placed.groupBy(*group, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(*([F.col(within).alias("_within")] if within else []), F.col("_bucket").alias("_of"),
                         F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    before = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum(value).over(before), F.lit(0)))
    match = F.col("_bucket") == F.col("_of")
    if within:
        match &= F.col(within).eqNullSafe(F.col("_within"))
    return local.join(bases, match).withColumn(out, F.col("_base") + F.col("_local")).drop(
        "_bucket", "_of", "_within", "_base", "_local")
