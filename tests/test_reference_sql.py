"""Batch jobs against their reference SQL on DuckDB, on the regular and odd tables."""

import pytest

from ledgerloom import runners
from ledgerloom.operators import analytics_sql as a
from ledgerloom.operators import breakdowns_sql as b
from ledgerloom.operators import cost_sql as c
from ledgerloom.operators import quality_sql as q
from ledgerloom.operators import replication_log_sql as r

from .oracle import assert_same

CASES = {
    "cost_report": (runners.cost_report, c.COST_REPORT_SQL),
    "cost_report_backfill": (runners.cost_report_backfill, c.COST_REPORT_BACKFILL_SQL),
    "latest_prices": (runners.latest_prices, c.LATEST_PRICES_SQL),
    "recent_usage": (runners.recent_usage, c.RECENT_USAGE_SQL),
    "workspace_usage": (runners.workspace_usage, c.WORKSPACE_USAGE_SQL),
    "priced_usage": (runners.priced_usage, c.PRICED_USAGE_SQL),
    "usage_totals": (runners.usage_totals, c.USAGE_TOTALS_SQL),
    "daily_cost_by_workspace": (runners.daily_cost_by_workspace, b.DAILY_COST_BY_WORKSPACE_SQL),
    "cost_by_product_rollup": (runners.cost_by_product_rollup, b.COST_BY_PRODUCT_ROLLUP_SQL),
    "top_skus_per_workspace": (runners.top_skus_per_workspace, b.TOP_SKUS_PER_WORKSPACE_SQL),
    "cost_week_over_week": (runners.cost_week_over_week, b.COST_WEEK_OVER_WEEK_SQL),
    "cost_share_by_workspace": (runners.cost_share_by_workspace, b.COST_SHARE_BY_WORKSPACE_SQL),
    "month_to_date_cost": (runners.month_to_date_cost, b.MONTH_TO_DATE_COST_SQL),
    "cost_by_tag": (runners.cost_by_tag, b.COST_BY_TAG_SQL),
    "cost_by_job": (runners.cost_by_job, b.COST_BY_JOB_SQL),
    "cost_by_user": (runners.cost_by_user, b.COST_BY_USER_SQL),
    "workspace_cost_with_names": (runners.workspace_cost_with_names, b.WORKSPACE_COST_WITH_NAMES_SQL),
    "workspace_budget_status": (runners.workspace_budget_status, b.WORKSPACE_BUDGET_STATUS_SQL),
    "product_mix_by_workspace": (runners.product_mix_by_workspace, b.PRODUCT_MIX_BY_WORKSPACE_SQL),
    "usage_cost_at_time_of_use": (runners.usage_cost_at_time_of_use, b.USAGE_COST_AT_TIME_OF_USE_SQL),
    "price_validity_intervals": (runners.price_validity_intervals, b.PRICE_VALIDITY_INTERVALS_SQL),
    "price_changes": (runners.price_changes, b.PRICE_CHANGES_SQL),
    "unpriced_usage": (runners.unpriced_usage, q.UNPRICED_USAGE_SQL),
    "unused_prices": (runners.unused_prices, q.UNUSED_PRICES_SQL),
    "dedup_usage_records": (runners.dedup_usage_records, q.DEDUP_USAGE_RECORDS_SQL),
    "usage_quality_report": (runners.usage_quality_report, q.USAGE_QUALITY_REPORT_SQL),
    "late_usage_report": (runners.late_usage_report, q.LATE_USAGE_REPORT_SQL),
    "usage_missed_by_weekly_reports": (runners.usage_missed_by_weekly_reports,
                                       q.USAGE_MISSED_BY_WEEKLY_REPORTS_SQL),
    "idle_workspaces": (runners.idle_workspaces, q.IDLE_WORKSPACES_SQL),
    "unit_mismatch": (runners.unit_mismatch, q.UNIT_MISMATCH_SQL),
    "cost_by_cloud_region": (runners.cost_by_cloud_region, b.COST_BY_CLOUD_REGION_SQL),
    "cost_by_run_as_and_product": (runners.cost_by_run_as_and_product,
                                   b.COST_BY_RUN_AS_AND_PRODUCT_SQL),
    "budget_forecast_breach": (runners.budget_forecast_breach, b.BUDGET_FORECAST_BREACH_SQL),
    "sku_cost_week_over_week": (runners.sku_cost_week_over_week, b.SKU_COST_WEEK_OVER_WEEK_SQL),
    "cost_report_repricing_gap": (runners.cost_report_repricing_gap,
                                  b.COST_REPORT_REPRICING_GAP_SQL),
    "replication_lag_by_catalog": (runners.replication_lag_by_catalog,
                                   r.REPLICATION_LAG_BY_CATALOG_SQL),
    "copy_duration_by_table": (runners.copy_duration_by_table, r.COPY_DURATION_BY_TABLE_SQL),
    "copy_retry_outcomes": (runners.copy_retry_outcomes, r.COPY_RETRY_OUTCOMES_SQL),
    "copy_throughput_by_table_size": (runners.copy_throughput_by_table_size,
                                      r.COPY_THROUGHPUT_BY_TABLE_SIZE_SQL),
    "overlapping_usage_records": (runners.overlapping_usage_records, a.OVERLAPPING_USAGE_RECORDS_SQL),
    "cluster_uptime_sessions": (runners.cluster_uptime_sessions, a.CLUSTER_UPTIME_SESSIONS_SQL),
    "approx_heavy_hitter_workspaces": (runners.approx_heavy_hitter_workspaces, a.APPROX_HEAVY_HITTER_WORKSPACES_SQL),
    "daily_cost_forecast": (runners.daily_cost_forecast, a.DAILY_COST_FORECAST_SQL),
    "cost_anomalies": (runners.cost_anomalies, a.COST_ANOMALIES_SQL),
    "copy_run_status": (runners.copy_run_status, r.COPY_RUN_STATUS_SQL),
    "latest_copy_status": (runners.latest_copy_status, r.LATEST_COPY_STATUS_SQL),
    "resume_copy_plan": (runners.resume_copy_plan, r.RESUME_COPY_PLAN_SQL),
    "copy_failure_summary": (runners.copy_failure_summary, r.COPY_FAILURE_SUMMARY_SQL),
    "stale_replicas": (runners.stale_replicas, r.STALE_REPLICAS_SQL),
    "copy_activity_by_day": (runners.copy_activity_by_day, r.COPY_ACTIVITY_BY_DAY_SQL),
    "catalog_copy_plan": (runners.catalog_copy_plan, r.CATALOG_COPY_PLAN_SQL),
    "manifest_copy_plan": (runners.manifest_copy_plan, r.MANIFEST_COPY_PLAN_SQL),
    "target_name_collisions": (runners.target_name_collisions, r.TARGET_NAME_COLLISIONS_SQL),
    "catalog_inventory_summary": (runners.catalog_inventory_summary, r.CATALOG_INVENTORY_SUMMARY_SQL),
    "manifest_validation": (runners.manifest_validation, r.MANIFEST_VALIDATION_SQL),
    "schema_drift": (runners.schema_drift, r.SCHEMA_DRIFT_SQL),
    "shared_cost_allocation": (runners.shared_cost_allocation, b.SHARED_COST_ALLOCATION_SQL),
    "clusters_running_at_once": (runners.clusters_running_at_once, a.CLUSTERS_RUNNING_AT_ONCE_SQL),
    "commitment_plan": (runners.commitment_plan, a.COMMITMENT_PLAN_SQL),
    "uncopyable_columns": (runners.uncopyable_columns, r.UNCOPYABLE_COLUMNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    job, sql = CASES[name]
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_grouped_row_number_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ledgerloom.functions.windows import global_running, grouped_row_number
    # A skewed grouping: one group holds most rows, spread over many partitions.
    df = spark.range(0, 5000, numPartitions=7).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), F.col("id") % 13))
        .alias("g"), (F.col("id") * 7919 % 5003).alias("pos"), F.col("id"))
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("pos", "id")))
    got = grouped_row_number(df, "g", ["pos", "id"], "n")
    assert sorted(want.collect()) == sorted(got.collect())
    run = global_running(df, "pos", [F.col("pos"), F.col("id")], "m", agg="max", inclusive=False)
    check = df.withColumn("m", F.max("pos").over(
        Window.orderBy("pos", "id").rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted(run.collect(), key=lambda r: r.id) == sorted(check.collect(), key=lambda r: r.id)
