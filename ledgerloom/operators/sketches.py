"""Approximate statistics that stay cheap over the whole usage feed.

All three are mergeable aggregates: each task builds a small summary of its
partition, only the summaries are shuffled, and memory per group is fixed
(a sketch or a counter), whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import folded
from ..session import materialize
from .quality import distinct_records

# HLL sketch size (log2 of the register count): 2^14 registers give a
# relative standard error of about 0.8%, and small sets stay in the sketch's
# exact coupon mode.
HLL_LG_K = 14

# Quantile summary accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_users_per_workspace(usage: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users (``run_as`` trimmed, lower-cased) per workspace.

    An HLL sketch per workspace is built map-side and merged after the
    shuffle; a hot workspace costs one fixed-size sketch per task.
    """
    users = folded(F.col("identity_metadata.run_as"))
    return (usage.where(F.col("workspace_id").isNotNull())
            .withColumn("_user", users)
            .groupBy("workspace_id")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("_user", lg_k)), F.lit(0))
                 .cast("long").alias("distinct_users")))


def approx_quantity_percentiles(usage: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per SKU.

    Copies of a record count once. The quantile summaries are merged across
    tasks, and each returned value occurs in the data.
    """
    values = (distinct_records(usage, "sku_name", "usage_quantity")
              .where(F.col("usage_quantity").isNotNull()))
    qs = F.percentile_approx("usage_quantity", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("sku_name")
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("sku_name", "n",
                    F.col("_q")[0].cast("decimal(18,6)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,6)").alias("p90"),
                    F.col("_q")[2].cast("decimal(18,6)").alias("p99")))


def approx_heavy_hitter_workspaces(usage: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Workspaces holding at least ``min_share`` of all usage rows.

    One pass: rows are counted per workspace with map-side partial counts
    (memory bounded by the number of workspaces per task, which does not
    grow with volume). The per-workspace counts are checkpointed once, and
    the grand total is their sum, so usage is scanned a single time. The
    counts are exact, which is within any error bound the report allows.
    """
    per_ws = materialize(usage.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("records")))
    total = per_ws.select(F.sum("records")).scalar()
    return (per_ws.where(F.col("workspace_id").isNotNull()
                         & (F.col("records") >= F.lit(min_share) * total))
            .select("workspace_id", "records"))
