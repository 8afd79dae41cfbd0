"""Analytics over the replication event log (``copy_events``).

The log holds, per table of a run, a ``started`` event and then ``copied``,
``failed`` or nothing if the run stopped; ``skipped`` marks tables after an
abort. Events can be delivered twice (same ``event_id``), so every job
first keeps one row per ``event_id``. All jobs are single grouped
aggregations with map-side partial aggregation; per-group "latest event"
picks use ``max`` over a struct (lexicographic order), which needs no sort
and no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_space

def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (repeated deliveries are exact copies)."""
    return events.dropDuplicates(["event_id"])


def _count_type(kind: str) -> Column:
    return F.count(F.when(F.col("event_type") == kind, True))


def _copied_rows() -> Column:
    return F.coalesce(F.sum(F.when(F.col("event_type") == "copied", F.col("rows_written"))),
                      F.lit(0)).cast("long")


def run_status(events: DataFrame) -> DataFrame:
    """Per-run counts, rows written, time span, and outcome."""
    runs = (distinct_events(events).groupBy("run_id")
            .agg(F.min("job_name").alias("job_name"),
                 F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
                 _count_type("started").alias("started"), _count_type("copied").alias("copied"),
                 _count_type("failed").alias("failed"), _count_type("skipped").alias("skipped"),
                 _copied_rows().alias("rows_written")))
    return with_outcome(runs)


def with_outcome(runs: DataFrame) -> DataFrame:
    """Add ``unfinished`` and ``outcome`` (stopped, failed or succeeded)."""
    unfinished = F.col("started") - F.col("copied") - F.col("failed")
    return (runs.withColumn("unfinished", unfinished.cast("long"))
            .withColumn("outcome",
                        F.when(F.col("unfinished") > 0, "stopped")
                        .when(F.col("failed") > 0, "failed").otherwise("succeeded"))
            .select("run_id", "job_name", "started_at", "ended_at", "started", "copied", "failed",
                    "skipped", "rows_written", "unfinished", "outcome"))


def latest_copy_status(events: DataFrame) -> DataFrame:
    """Each attempted table's latest outcome and last successful copy."""
    ev = distinct_events(events).where(F.col("table_id").isNotNull())
    is_outcome = F.col("event_type").isin("copied", "failed")
    is_copy = F.col("event_type") == "copied"
    agg = (ev.groupBy("table_id")
           .agg(F.max(F.when(is_outcome, F.struct("event_time", "event_id", "event_type", "run_id")))
                .alias("_last"),
                F.max(F.when(is_copy, F.struct("event_time", "event_id", "rows_written")))
                .alias("_ok"),
                F.count(F.when(F.col("event_type") == "failed", True)).alias("failures")))
    return (agg.where(F.col("_last").isNotNull())
            .select("table_id", F.col("_last.event_type").alias("last_status"),
                    F.col("_last.event_time").alias("last_event_time"),
                    F.col("_last.run_id").alias("last_run_id"),
                    F.col("_ok.event_time").alias("last_success_time"),
                    F.col("_ok.rows_written").alias("last_rows_written"),
                    F.col("failures").cast("long").alias("failures")))


def resume_copy_plan(events: DataFrame, tables: DataFrame) -> DataFrame:
    """Tables a restart must copy again: started more often than finished
    within a run. Names come from the catalog listing."""
    pairs = (distinct_events(events).groupBy("run_id", "table_id")
             .agg(_count_type("started").alias("_started"),
                  (_count_type("copied") + _count_type("failed")).alias("_finished"),
                  F.max(F.when(F.col("event_type") == "started",
                               F.struct("event_id", "job_name", "target_catalog", "target_schema")))
                  .alias("_s")))
    open_pairs = pairs.where(F.col("_started") > F.col("_finished"))
    names = tables.select("table_id", "table_catalog", "table_schema", "table_name")
    return (open_pairs.join(names, on="table_id", how="left")
            .select("run_id", "table_id", F.col("_s.job_name").alias("job_name"),
                    "table_catalog", "table_schema", "table_name",
                    F.col("_s.target_catalog").alias("target_catalog"),
                    F.col("_s.target_schema").alias("target_schema")))


def error_class(message: Column) -> Column:
    """Text before the first colon of the first line, trimmed; the whole
    first line when it has no colon; null for a null message."""
    first_line = F.substring_index(message, "\n", 1)
    return strip_space(F.substring_index(first_line, ":", 1))


def copy_failure_summary(events: DataFrame) -> DataFrame:
    """Failures grouped by job and error class."""
    failed = distinct_events(events).where(F.col("event_type") == "failed") \
        .withColumn("error_class", error_class(F.col("error_message")))
    return (failed.groupBy("job_name", "error_class")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("table_id").alias("tables"),
                 F.count_distinct("run_id").alias("runs"),
                 F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))


def stale_replicas(tables: DataFrame, events: DataFrame) -> DataFrame:
    """Tables altered at the source after their last successful copy."""
    last_copy = (events.where((F.col("event_type") == "copied") & F.col("table_id").isNotNull())
                 .groupBy("table_id").agg(F.max("event_time").alias("last_copied_at")))
    lag_us = F.unix_micros(F.col("last_altered")) - F.unix_micros(F.col("last_copied_at"))
    return (tables.join(last_copy, on="table_id")
            .where(F.col("last_altered").isNotNull()
                   & (F.col("last_altered") > F.col("last_copied_at")))
            .select("table_id", "table_catalog", "table_schema", "table_name", "last_altered",
                    "last_copied_at", (lag_us.cast("double") / 3.6e9).alias("lag_hours")))


def copy_activity_by_day(events: DataFrame) -> DataFrame:
    """Daily replication throughput per job."""
    ev = distinct_events(events).withColumn("day", F.to_date("event_time"))
    return (ev.groupBy("day", "job_name")
            .agg(F.count_distinct("run_id").alias("runs"), _count_type("copied").alias("copied"),
                 _count_type("failed").alias("failed"), _count_type("skipped").alias("skipped"),
                 _copied_rows().alias("rows_written")))


def replication_lag_by_catalog(tables: DataFrame, events: DataFrame) -> DataFrame:
    """Per source catalog: tables with a successful copy, how many changed
    since their last copy, and the largest and mean lag in hours of those."""
    last_copy = (events.where((F.col("event_type") == "copied") & F.col("table_id").isNotNull())
                 .groupBy("table_id").agg(F.max("event_time").alias("_copied")))
    lag = (F.unix_micros("last_altered") - F.unix_micros("_copied")).cast("double") / 3.6e9
    stale = F.col("last_altered").isNotNull() & (F.col("last_altered") > F.col("_copied"))
    return (tables.join(last_copy, on="table_id")
            .withColumn("_lag", F.when(stale, lag))
            .groupBy("table_catalog")
            .agg(F.count(F.lit(1)).alias("copied_tables"),
                 F.count("_lag").alias("stale_tables"),
                 F.max("_lag").alias("max_lag_hours"), F.avg("_lag").alias("mean_lag_hours")))


def copy_duration_by_table(events: DataFrame) -> DataFrame:
    """Per run and table that was copied: time from its first ``started``
    event to its last ``copied`` event, with rows written, to find the
    slowest tables to replicate. Clock skew between hosts can make a
    duration negative; it is reported as logged."""
    is_start, is_copy = F.col("event_type") == "started", F.col("event_type") == "copied"
    pairs = (distinct_events(events).where(F.col("table_id").isNotNull())
             .groupBy("run_id", "table_id")
             .agg(F.min("job_name").alias("job_name"),
                  F.min(F.when(is_start, F.col("event_time"))).alias("started_at"),
                  F.max(F.when(is_copy, F.col("event_time"))).alias("copied_at"),
                  F.sum(F.when(is_copy, F.col("rows_written"))).alias("rows_written")))
    seconds = (F.unix_micros("copied_at") - F.unix_micros("started_at")).cast("double") / 1e6
    return (pairs.where(F.col("started_at").isNotNull() & F.col("copied_at").isNotNull())
            .select("run_id", "table_id", "job_name", "started_at", "copied_at",
                    seconds.alias("seconds"), "rows_written"))


def size_class(rows: Column) -> Column:
    """Lower bound of a row count's power-of-ten class (0 for 0, 1 for
    1-9, 10 for 10-99, ...), from its digit count so exact powers of ten
    never misround; null for an unknown or negative count."""
    digits = F.length(rows.cast("string"))
    return (F.when(rows == 0, F.lit(0).cast("long"))
            .when(rows > 0, F.pow(F.lit(10), digits - 1).cast("long")))


def copy_throughput_by_table_size(events: DataFrame, tables: DataFrame) -> DataFrame:
    """Copy throughput per power-of-ten class of the source table's
    estimated row count, to size the copy cluster and its parallelism.

    Each copy is one run and table with both a started and a copied event
    (as in ``copy_duration_by_table``); its size class comes from the
    catalog listing, null when the table is not listed or has no estimate.
    ``rows_per_second`` is rows written over seconds taken by the copies
    whose duration is positive; copies logged with a zero or negative
    duration (host clock skew) are counted in ``untimed_copies``. The copy
    rows are reduced per run and table before they meet the listing.
    """
    copies = copy_duration_by_table(events).join(
        tables.select("table_id", "estimated_rows"), on="table_id", how="left")
    timed = F.col("seconds") > 0
    return (copies.withColumn("size_from", size_class(F.col("estimated_rows")))
            .groupBy("size_from")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("table_id").alias("tables"),
                 F.count(F.when(~timed, True)).alias("untimed_copies"),
                 F.sum(F.when(timed, F.col("rows_written"))).alias("rows_written"),
                 F.sum(F.when(timed, F.col("seconds"))).alias("seconds"))
            .withColumn("rows_per_second",
                        F.try_divide(F.col("rows_written").cast("double"), F.col("seconds"))))


def copy_retry_outcomes(events: DataFrame) -> DataFrame:
    """Per job and table that failed at least once: how many runs failed
    it, its first and last failure, and the first ``copied`` event after the
    last failure (null when none yet), to tell transient copy errors
    (``recovered``) from persistent ones.

    Failures are reduced to one row per job and table first; copied events
    then meet that row by an equi-join, so a table copied very often is
    never gathered into one window partition.
    """
    ev = distinct_events(events).where(F.col("table_id").isNotNull())
    failed = (ev.where(F.col("event_type") == "failed")
              .groupBy("job_name", "table_id")
              .agg(F.count_distinct("run_id").alias("failed_runs"),
                   F.min("event_time").alias("first_failed_at"),
                   F.max("event_time").alias("last_failed_at")))
    copied = ev.where(F.col("event_type") == "copied").select(
        "job_name", "table_id", F.col("event_time").alias("_copied_at"))
    after = (copied.join(failed.select("job_name", "table_id", "last_failed_at"),
                         on=["job_name", "table_id"])
             .where(F.col("_copied_at") > F.col("last_failed_at"))
             .groupBy("job_name", "table_id").agg(F.min("_copied_at").alias("copied_after_at")))
    return (failed.join(after, on=["job_name", "table_id"], how="left")
            .select("job_name", "table_id", "failed_runs", "first_failed_at", "last_failed_at",
                    "copied_after_at", F.col("copied_after_at").isNotNull().alias("recovered")))
