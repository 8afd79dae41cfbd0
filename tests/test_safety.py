"""Jobs keep their promises when data arrive late, names hold dots, runs come
up empty, tables can't be read, or the machine is not set to UTC."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.windows import grouped_row_number
from ledgerloom.operators.inventory import target_name_collisions
from ledgerloom.operators.quality import dedup_usage_records, distinct_records
from ledgerloom.plans import jobs
from ledgerloom.plans.replicate import compare_tables, copy_catalog
from ledgerloom.session import new_state_dir
from ledgerloom.sources.tables import TableFolder
from tests.test_replication import _binding, _source_with_tables


def test_rows_arriving_before_the_asked_time_are_not_skipped(spark, sf001):
    usage = TableFolder(spark, sf001).usage
    folder = new_state_dir(spark, "load")
    early = usage.where("ingestion_time < '2024-02-01'")
    jobs.incremental_usage_load(spark, early, folder, through=dt.datetime(2024, 6, 1))
    loaded = jobs.incremental_usage_load(spark, usage, folder)
    assert loaded.count() == usage.select("record_id").distinct().count()


def test_records_of_one_arrival_time_may_come_in_two_runs(spark, sf001):
    usage = TableFolder(spark, sf001).usage.where("ingestion_time is not null").dropDuplicates(["record_id"]).limit(3).withColumn(
        "ingestion_time", F.lit(dt.datetime(2024, 2, 1)))
    ids, folder = sorted(r.record_id for r in usage.collect()), new_state_dir(spark, "load")
    jobs.incremental_usage_load(spark, usage.where(F.col("record_id") != ids[0]), folder)
    for _ in range(2):
        loaded = jobs.incremental_usage_load(spark, usage, folder)
        assert sorted(r.record_id for r in loaded.collect()) == ids


def test_a_rerun_without_rows_empties_its_run(spark, sf001):
    t = TableFolder(spark, sf001)
    run, folder = dt.datetime(2024, 2, 2, 6), new_state_dir(spark, "report")
    assert jobs.weekly_cost_report_job(spark, t.usage, t.prices, folder, run, run).count() > 0
    nothing = t.usage.where(F.lit(False))
    assert jobs.weekly_cost_report_job(spark, nothing, t.prices, folder, run, run, rerun=[run]).count() == 0


def test_positions_are_gapless_with_adaptive_execution(spark):
    rows = spark.range(200_000).select(F.lit("m").alias("name"), F.col("id").alias("position"), F.repeat(F.lit("x"), 40).alias("wide"))
    numbered = grouped_row_number(rows, "name", ["position"], "step")
    assert numbered.where("step <> position + 1").count() == 0


def test_dots_in_names_do_not_collide(spark):
    tables = spark.createDataFrame(
        [(1, "c", "a.b", "t", "MANAGED"), (2, "c", "a", "b.t", "MANAGED"), (3, "c", "A", "B.T", "MANAGED")],
        "table_id long, table_catalog string, table_schema string, table_name string, table_type string")
    assert sorted(r.table_id for r in target_name_collisions(tables).collect()) == [2, 3]


def test_a_retyped_column_is_a_difference(spark):
    result = compare_tables(spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([("x",)], "a string"))
    assert not result["matches"] and result["missing_rows"] == 1


def test_an_unreadable_table_is_reported_with_its_cause(spark, scratch_dir):
    path = os.path.join(scratch_dir, "broken")
    os.makedirs(path)
    with open(os.path.join(path, "part.parquet"), "w") as file:
        file.write("not a Parquet file")
    source = _source_with_tables(spark, "broken", {"s": {"good": spark.range(1)}})
    spark.sql(f"CREATE TABLE {source.table_ident('s', 'bad')} (a INT) USING parquet LOCATION '{path}'")
    rows = {r.table_name: r for r in copy_catalog(spark, source, _binding("mended")).collect()}
    assert rows["good"].status == "copied" and rows["bad"].status == "failed"
    assert "parquet" in rows["bad"].error.lower() and "\n" in rows["bad"].error


@pytest.mark.parametrize("job", [distinct_records, dedup_usage_records])
def test_copies_are_collapsed_by_hashing(spark, sf001, job):
    plan = job(TableFolder(spark, sf001).usage.select(
        "record_id", "workspace_id", "sku_name", "usage_start_time", "usage_end_time", "usage_quantity", "ingestion_time"))
    assert "SortAggregate" not in plan._jdf.queryExecution().toString()


def test_report_windows_do_not_depend_on_the_time_zone_of_the_machine(spark, sf001):
    from ledgerloom import runners

    code = ("import sys; from ledgerloom.session import build_session; from ledgerloom import runners; "
            "s = build_session('local[2]'); print('ROWS', runners.recent_usage(s, sys.argv[1]).count(), "
            "runners.cost_report_backfill(s, sys.argv[1]).count())")
    out = subprocess.run([sys.executable, "-c", code, sf001], env=os.environ | {"TZ": "America/New_York"}, capture_output=True,
                         text=True, timeout=300, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    here = [runners.recent_usage(spark, sf001).count(), runners.cost_report_backfill(spark, sf001).count()]
    assert out.stdout.split("ROWS")[-1].split() == [str(n) for n in here]
