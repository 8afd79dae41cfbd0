"""Scheduled jobs: their tables equal the batch definitions after stops,
repeats and replays."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerloom.operators import cost
from ledgerloom.plans import jobs
from ledgerloom.sources.tables import TableFolder, table_path

from .oracle import normalize

FIRST = dt.datetime(2024, 1, 5, 6)
LAST = dt.datetime(2024, 3, 29, 6)


def _state():
    return tempfile.mkdtemp(prefix="ledgerloom-job-", dir="/tmp")


def _same(a, b):
    assert normalize([tuple(r) for r in a.collect()]) == normalize([tuple(r) for r in b.collect()])


def test_weekly_job_resumes_and_reruns_to_the_backfill(spark, odd_dir):
    t = TableFolder(spark, odd_dir)
    state = _state()
    # A first invocation stops after five runs (its schedule ends early).
    jobs.weekly_cost_report_job(spark, t.usage, t.prices, state, FIRST, FIRST + dt.timedelta(weeks=4))
    # Then the full schedule, asking again for one run already written.
    table = jobs.weekly_cost_report_job(spark, t.usage, t.prices, state, FIRST, LAST,
                                        rerun=[FIRST + dt.timedelta(weeks=2)])
    _same(table, cost.cost_report_backfill(t.usage, t.prices, FIRST, LAST))
    # Repeating the invocation changes nothing.
    again = jobs.weekly_cost_report_job(spark, t.usage, t.prices, state, FIRST, LAST)
    _same(again, cost.cost_report_backfill(t.usage, t.prices, FIRST, LAST))


def test_weekly_job_redoes_a_run_left_pending(spark, sf001):
    t = TableFolder(spark, sf001)
    state = _state()
    jobs.weekly_cost_report_job(spark, t.usage, t.prices, state, FIRST, LAST)
    # Simulate a stop after a run was marked pending: its log says pending.
    pending = spark.createDataFrame([("pending", FIRST, FIRST)],
                                    "status string, logged_at timestamp, run_at timestamp")
    jobs._write_partitions(pending, os.path.join(state, "runs"), ["run_at"])
    table = jobs.weekly_cost_report_job(spark, t.usage, t.prices, state, FIRST, LAST)
    _same(table, cost.cost_report_backfill(t.usage, t.prices, FIRST, LAST))


def _distinct_records(usage):
    return usage.select(*jobs.LOAD_COLUMNS).dropDuplicates(["record_id"])


def test_incremental_load_without_loss_or_duplicates(spark, odd_dir):
    t = TableFolder(spark, odd_dir)
    state = _state()
    jobs.incremental_usage_load(spark, t.usage, state, dt.datetime(2024, 2, 1))
    # A run that appended but stopped before recording progress is repeated.
    batch = (t.usage.select(*jobs.LOAD_COLUMNS)
             .where((F.col("ingestion_time") > F.lit(dt.datetime(2024, 2, 1)))
                    & (F.col("ingestion_time") <= F.lit(dt.datetime(2024, 3, 1))))
             .dropDuplicates(["record_id"]))
    batch.write.mode("append").parquet(os.path.join(state, "usage"))
    jobs.incremental_usage_load(spark, t.usage, state, dt.datetime(2024, 3, 1))
    table = jobs.incremental_usage_load(spark, t.usage, state, None)
    assert table.count() == table.select("record_id").distinct().count()
    _same(table, _distinct_records(t.usage))
    _same(jobs.incremental_usage_load(spark, t.usage, state, None), _distinct_records(t.usage))


def _daily_truth(usage):
    recs = usage.where(F.col("usage_date").isNotNull()).dropDuplicates(["record_id"])
    return (recs.groupBy("usage_date", "workspace_id", "sku_name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("usage_quantity").cast("decimal(28,6)").alias("quantity")))


def test_daily_merge_replays_change_nothing(spark, odd_dir):
    t = TableFolder(spark, odd_dir)
    state = _state()
    months = jobs.arrival_months(t.usage)
    for first_day, last_day in months:
        jobs.upsert_daily_usage(spark, t.usage, state, first_day, last_day)
    _same(jobs.read_daily_usage(spark, state), _daily_truth(t.usage))
    # Replaying one early day and then a whole month leaves the table as it was.
    day = months[0][0]
    jobs.upsert_daily_usage(spark, t.usage, state, day, day)
    jobs.upsert_daily_usage(spark, t.usage, state, *months[1])
    _same(jobs.read_daily_usage(spark, state), _daily_truth(t.usage))


def test_daily_merge_day_by_day_equals_catch_up(spark, sf001):
    t = TableFolder(spark, sf001)
    state = _state()
    days = sorted(r[0] for r in t.usage.select(F.to_date("ingestion_time")).distinct().collect())
    for day in days[:20]:
        jobs.upsert_daily_usage(spark, t.usage, state, day, day)
    jobs.upsert_daily_usage(spark, t.usage, state, days[20], days[-1])
    _same(jobs.read_daily_usage(spark, state), _daily_truth(t.usage))


def test_daily_merge_writes_only_its_own_batches(spark):
    monday, tuesday, wednesday = (dt.date(2024, 3, day) for day in (4, 5, 6))
    usage = spark.sql("""
        SELECT record_id, 'w' AS workspace_id, 's' AS sku_name, CAST(quantity AS DECIMAL(18, 6)) AS usage_quantity,
               DATE'2024-03-04' AS usage_date, CAST(arrived AS TIMESTAMP) AS ingestion_time
        FROM VALUES ('a', 1, '2024-03-04 12:00:00'), ('b', 2, '2024-03-05 12:00:00'), ('a', 1, '2024-03-06 12:00:00')
             AS t(record_id, quantity, arrived)""")
    state = _state()

    def files(day):
        return [sorted(os.listdir(os.path.join(state, table, f"batch_date={day}"))) for table in ("ledger", "daily")]

    # The record that arrives twice is merged from its later batch first.
    jobs.upsert_daily_usage(spark, usage, state, wednesday, wednesday)
    before = files(wednesday)
    jobs.upsert_daily_usage(spark, usage, state, monday, tuesday)
    assert files(wednesday) == before
    expected = [(monday, "w", "s", 2, 3)]
    assert [tuple(r) for r in jobs.read_daily_usage(spark, state).collect()] == expected
    # Merged again together, it moves to its first day and still counts once.
    jobs.upsert_daily_usage(spark, usage, state, monday, wednesday)
    assert [tuple(r) for r in jobs.read_daily_usage(spark, state).collect()] == expected


def test_ingest_splits_clean_and_quarantine(spark, odd_dir):
    state = _state()
    raw = table_path(odd_dir, "usage_records")
    clean = jobs.ingest_usage_records(spark, raw, state)
    quarantine = spark.read.parquet(os.path.join(state, "quarantine"))
    usage = TableFolder(spark, odd_dir).usage
    assert clean.count() == clean.select("record_id").distinct().count()
    assert quarantine.count() == usage.count() - usage.join(clean.select("record_id"),
                                                             "record_id", "left_semi").count()
    ids = clean.select("record_id").union(quarantine.select("record_id")).distinct().count()
    assert ids == usage.select("record_id").distinct().count()
    bad = quarantine.where(F.col("usage_unit").isin("DBU", "GB", "GB_MONTH")
                           & F.col("workspace_id").isNotNull()
                           & (F.col("usage_end_time") > F.col("usage_start_time"))
                           & F.col("usage_quantity").isNotNull())
    assert bad.count() == 0
    reasons = quarantine.select(F.explode("reasons")).distinct().collect()
    assert {r[0] for r in reasons} <= {"null_workspace", "null_start", "null_end", "null_quantity",
                                       "end_not_after_start", "unknown_unit"}
    # A rerun gives the same tables.
    before = normalize([tuple(r) for r in clean.collect()])
    after = normalize([tuple(r) for r in jobs.ingest_usage_records(spark, raw, state).collect()])
    assert before == after
