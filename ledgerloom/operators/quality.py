"""Usage data quality: duplicates, gaps in the price table, invalid rows,
late arrivals, and what the weekly schedule double counts or misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import TOTAL_QUANTITY
from ..functions.schedule import as_timestamp, report_runs, window_start

USAGE_UNITS = ("DBU", "GB", "GB_MONTH")


def distinct_records(usage: DataFrame, *columns: str) -> DataFrame:
    """One row per ``record_id``; re-delivered copies are identical.

    Grouping by all columns is planned as a hash aggregate with a map-side
    partial step, which keeping the first of each column would not be.
    """
    selected = usage.select("record_id", *[c for c in columns if c != "record_id"]) \
        if columns else usage
    return selected.distinct()


def dedup_usage_records(usage: DataFrame) -> DataFrame:
    """Each record once, with the number of delivered copies."""
    cols = ["workspace_id", "sku_name", "usage_start_time", "usage_end_time", "usage_quantity",
            "ingestion_time"]
    return usage.groupBy("record_id", *cols).agg(F.count(F.lit(1)).alias("copies"))


def unpriced_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """SKUs billed in usage with no list price at all, with their volume."""
    priced_skus = prices.select("sku_name").distinct()
    return (usage.join(priced_skus, on="sku_name", how="left_anti")
            .groupBy("sku_name")
            .agg(F.count(F.lit(1)).alias("usage_rows"),
                 F.count_distinct("workspace_id").alias("workspaces"),
                 F.sum("usage_quantity").cast(TOTAL_QUANTITY).alias("total_quantity"),
                 F.min("usage_start_time").alias("first_start"),
                 F.max("usage_end_time").alias("last_end")))


def unused_prices(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Priced SKUs that never appear in usage.

    The usage side is reduced to its distinct SKUs (partial aggregation per
    partition) before the anti join, so only a handful of names move.
    """
    used = usage.select("sku_name").distinct()
    return (prices.join(used, on="sku_name", how="left_anti")
            .groupBy("sku_name")
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.count_distinct("currency_code").alias("currencies"),
                 F.max("price_start_time").alias("newest_start")))


def usage_quality_report(usage: DataFrame, prices: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Rows failing each of ten checks, over all rows including copies.

    One scan computes every flag; a single global aggregation counts them
    (partial sums per task, one row at the end), then the counts are turned
    into one row per check.
    """
    known = workspaces.select("workspace_id").distinct().withColumn("_known", F.lit(True))
    priced = prices.select("sku_name").distinct().withColumn("_priced", F.lit(True))
    rows = usage.join(known, on="workspace_id", how="left").join(priced, on="sku_name", how="left")
    start, end, qty = F.col("usage_start_time"), F.col("usage_end_time"), F.col("usage_quantity")
    checks = {
        "null_workspace": F.col("workspace_id").isNull(),
        "null_start": start.isNull(),
        "null_end": end.isNull(),
        "null_quantity": qty.isNull(),
        "end_before_start": start.isNotNull() & end.isNotNull() & (end < start),
        "negative_quantity": qty < 0,
        "unknown_workspace": F.col("workspace_id").isNotNull() & F.col("_known").isNull(),
        "unpriced_sku": F.col("_priced").isNull(),
        "late_arrival": end.isNotNull()
        & (F.col("ingestion_time") > end + F.expr("INTERVAL 24 HOURS")),
    }
    counts = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("record_id").alias("_records"),
        *[F.count(F.when(cond, True)).alias(name) for name, cond in checks.items()])
    counts = counts.withColumn("extra_copy", F.col("_rows") - F.col("_records"))
    names = ["null_workspace", "null_start", "null_end", "null_quantity", "end_before_start",
             "negative_quantity", "extra_copy", "unknown_workspace", "unpriced_sku", "late_arrival"]
    stacked = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failing_rows"))
                            for n in names])).alias("c"))
    return stacked.select(
        "c.check_name", F.col("c.failing_rows").cast("long").alias("failing_rows"),
        F.try_divide(F.col("c.failing_rows").cast("double"), F.col("_rows").cast("double"))
        .alias("failing_share"))


def late_usage_report(usage: DataFrame, first_run, last_run, days: int = 7) -> DataFrame:
    """Usage that arrived after the first weekly report that should have
    included it had already run, per run time.

    A row's first run is the earliest run whose window holds it (computed
    per row, no join); it is late when it arrived at or after that run.
    """
    runs = report_runs(F.col("usage_start_time"), F.col("usage_end_time"), first_run, last_run, days)
    # Constant bounds of the whole schedule, which reach the scan.
    scheduled = usage.where((F.col("usage_start_time") > window_start(as_timestamp(first_run), days))
                            & (F.col("usage_end_time") < as_timestamp(last_run)))
    late = (scheduled.withColumn("run_at", F.try_element_at(runs, F.lit(1)))
            .where(F.col("run_at").isNotNull() & (F.col("ingestion_time") >= F.col("run_at"))))
    late = distinct_records(late, "run_at", "workspace_id", "usage_quantity")
    return (late.groupBy("run_at")
            .agg(F.count(F.lit(1)).alias("late_records"),
                 F.sum("usage_quantity").cast(TOTAL_QUANTITY).alias("late_quantity"),
                 F.count_distinct("workspace_id").alias("workspaces")))


def usage_missed_by_weekly_reports(usage: DataFrame, first_run, last_run,
                                   days: int = 7) -> DataFrame:
    """Records the weekly schedule counts twice or never."""
    runs = report_runs(F.col("usage_start_time"), F.col("usage_end_time"), first_run, last_run, days)
    records = (distinct_records(usage, "workspace_id", "usage_start_time", "usage_end_time",
                                "usage_quantity")
               .where(F.col("usage_start_time").isNotNull() & F.col("usage_end_time").isNotNull())
               .withColumn("reports", F.size(runs).cast("int")))
    return (records.where(F.col("reports") != 1)
            .select("record_id", "workspace_id", "usage_start_time", "usage_end_time",
                    F.col("usage_quantity").alias("quantity"), "reports"))


def idle_workspaces(usage: DataFrame, workspaces: DataFrame, as_of=None,
                    idle_days: int = 30) -> DataFrame:
    """Running workspaces with no usage starting in the ``idle_days`` before
    ``as_of``: candidates for shutdown, with their last usage.

    Usage is reduced to one row per workspace (latest start before the
    cut-off, and whether any start falls in the idle window) before it
    meets the workspace list.
    """
    cutoff = as_timestamp(as_of)
    window_start = cutoff - F.expr(f"INTERVAL {int(idle_days)} DAYS")
    start = F.col("usage_start_time")
    activity = (usage.where(F.col("workspace_id").isNotNull() & (start < cutoff))
                .groupBy("workspace_id")
                .agg(F.max(start).alias("last_usage"),
                     F.max(F.when(start >= window_start, 1)).alias("_active")))
    running = workspaces.where(F.col("status") == "RUNNING").select("workspace_id", "workspace_name")
    joined = running.join(activity, on="workspace_id", how="left").where(F.col("_active").isNull())
    micros = F.unix_micros(cutoff) - F.unix_micros(F.col("last_usage"))
    return joined.select("workspace_id", "workspace_name", "last_usage",
                         F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("idle_days"))



def unit_mismatch(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Usage billed in a different unit than its SKU's latest list price.

    Such rows are priced per the wrong unit. The latest price rows are
    ranked as for the cost report (ties kept, null starts last); one row per
    (SKU, usage unit, latest price unit) that differ, with the usage rows
    and quantity affected.
    """
    newest_first = Window.partitionBy("sku_name").orderBy(F.col("price_start_time").desc_nulls_last())
    price_units = (prices.withColumn("_rank", F.rank().over(newest_first))
                   .where(F.col("_rank") == 1)
                   .select("sku_name", F.col("usage_unit").alias("price_unit")).distinct())
    return (usage.join(price_units, on="sku_name")
            .where(~F.col("usage_unit").eqNullSafe(F.col("price_unit")))
            .groupBy("sku_name", "usage_unit", "price_unit")
            .agg(F.count(F.lit(1)).alias("usage_rows"),
                 F.sum("usage_quantity").cast(TOTAL_QUANTITY).alias("quantity")))
