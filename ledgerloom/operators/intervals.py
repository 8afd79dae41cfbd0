"""Interval jobs over metered usage: overlapping records (possible double
billing) and merged uptime sessions per cluster.

Both avoid comparing all records of a cluster with each other. Overlaps use
a time-bucketed equi-join, so candidate pairs are only records that share a
bucket; sessions are merged hierarchically (per cluster-minute, per
cluster-day, per cluster), so a hot cluster is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .quality import distinct_records

HOUR_US = 3_600 * 1_000_000


def metered_intervals(usage: DataFrame) -> DataFrame:
    """Distinct records with a cluster, a start, and an end after the start."""
    metered = (usage.select("record_id", F.col("usage_metadata.cluster_id").alias("cluster_id"),
                            "sku_name", F.col("usage_start_time").alias("start"),
                            F.col("usage_end_time").alias("end"))
               .where(F.col("cluster_id").isNotNull() & (F.col("end") > F.col("start"))))
    return distinct_records(metered)


def overlapping_usage_records(usage: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Pairs of different records of one cluster and SKU whose intervals
    overlap (touching end to start does not count).

    Each record is listed under every time bucket it covers; two records
    can only overlap if they share a bucket, so the self-join is an
    equi-join on (cluster, SKU, bucket). A pair is emitted only in the
    bucket where its overlap begins, so it appears exactly once.
    """
    recs = metered_intervals(usage)
    first_b = F.floor(F.unix_micros("start") / F.lit(bucket_us)).cast("long")
    last_b = F.floor((F.unix_micros("end") - F.lit(1)) / F.lit(bucket_us)).cast("long")
    bucketed = recs.withColumn("bucket", F.explode(F.sequence(first_b, last_b)))
    a = bucketed.alias("a")
    b = bucketed.alias("b")
    pairs = a.join(b, (F.col("a.cluster_id") == F.col("b.cluster_id"))
                   & (F.col("a.sku_name") == F.col("b.sku_name"))
                   & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.record_id") < F.col("b.record_id"))
                   & (F.col("a.start") < F.col("b.end")) & (F.col("b.start") < F.col("a.end")))
    overlap_start = F.greatest(F.col("a.start"), F.col("b.start"))
    overlap_end = F.least(F.col("a.end"), F.col("b.end"))
    owner = F.floor(F.unix_micros(overlap_start) / F.lit(bucket_us)).cast("long")
    micros = F.unix_micros(overlap_end) - F.unix_micros(overlap_start)
    return (pairs.where(F.col("a.bucket") == owner)
            .select(F.col("a.cluster_id").alias("cluster_id"), F.col("a.sku_name").alias("sku_name"),
                    F.col("a.record_id").alias("record_id_a"), F.col("b.record_id").alias("record_id_b"),
                    F.floor(micros / F.lit(1_000_000)).cast("long").alias("overlap_seconds")))


def merge_intervals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Gaps-and-islands: merge overlapping or touching [start, end] intervals
    within ``keys``; ``records`` is summed."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("end").over(before)
    flagged = df.withColumn("_new", F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0))
    numbered = flagged.withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*keys, "_session")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("records").alias("records"))
            .drop("_session"))


MERGE_LEVELS_US = (60 * 1_000_000, 24 * HOUR_US)


def cluster_uptime_sessions(usage: DataFrame,
                            levels_us: tuple[int, ...] = MERGE_LEVELS_US) -> DataFrame:
    """Each cluster's metered intervals merged into continuous sessions.

    The merge is hierarchical: intervals are merged inside (cluster, minute
    of start), the resulting sessions inside (cluster, day), and those per
    cluster. A session's hull equals the union of its intervals, so merging
    hulls level by level gives the same sessions as one global merge, while
    each window group stays small: the rows of one cluster-minute, then the
    minute sessions of a cluster-day, then a cluster's day sessions (their
    counts follow the number of sessions, not the number of records). A hot
    cluster is spread over many tasks at every level.
    """
    current = metered_intervals(usage).select("cluster_id", "start", "end",
                                              F.lit(1).cast("long").alias("records"))
    for chunk_us in levels_us:
        chunked = current.withColumn(
            "_chunk", F.floor(F.unix_micros("start") / F.lit(chunk_us)).cast("long"))
        current = merge_intervals(chunked, ["cluster_id", "_chunk"]).drop("_chunk")
    merged = merge_intervals(current, ["cluster_id"])
    hours = (F.unix_micros("end") - F.unix_micros("start")).cast("double") / 3.6e9
    return merged.select("cluster_id", F.col("start").alias("session_start"),
                         F.col("end").alias("session_end"), "records", hours.alias("hours"))


def clusters_running_at_once(usage: DataFrame) -> DataFrame:
    """For how many hours each number of clusters ran at the same time, per workspace.

    A cluster runs from the start up to the end of each of its records, and
    overlapping records count once. Intervals are cut at midnight first; then
    every workspace and day is counted apart, so that a workspace with most of
    the usage is spread over many tasks.
    """
    records = distinct_records(usage.where("workspace_id is not null").select(
        "record_id", "workspace_id", F.col("usage_metadata.cluster_id").alias("cluster_id"),
        F.unix_micros("usage_start_time").alias("start"), F.unix_micros("usage_end_time").alias("end"))
        .where("cluster_id is not null and end > start"))
    day = F.lit(24 * HOUR_US)
    days = records.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))))
    cut = days.select("workspace_id", "cluster_id", "day", F.greatest("start", F.col("day") * day).alias("start"),
                      F.least("end", (F.col("day") + 1) * day).alias("end"), F.lit(1).alias("records")).distinct()
    running = merge_intervals(cut, ["workspace_id", "cluster_id", "day"])
    steps = running.select("workspace_id", "day", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("e"))
    moments = steps.groupBy("workspace_id", "day", "e.at").agg(F.sum("e.step").alias("step"))
    by_time = Window.partitionBy("workspace_id", "day").orderBy("at")
    spans = moments.select("workspace_id", F.sum("step").over(by_time).cast("int").alias("clusters"), (F.lead("at").over(by_time) - F.col("at")).alias("micros"))
    return spans.where("clusters > 0").groupBy("workspace_id", "clusters").agg((F.sum("micros") / 3.6e9).alias("hours"))
