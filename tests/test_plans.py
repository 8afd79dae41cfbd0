"""Physical plans of the batch jobs: no all-pairs joins, no Python on the
data path, filters and column selections reaching the scans."""

import re

import pytest

from ledgerloom import runners

BATCH = [
    "cost_report", "cost_report_backfill", "latest_prices", "recent_usage", "workspace_usage",
    "priced_usage", "usage_totals", "daily_cost_by_workspace", "cost_by_product_rollup",
    "top_skus_per_workspace", "cost_week_over_week", "cost_share_by_workspace",
    "month_to_date_cost", "cost_by_tag", "cost_by_job", "cost_by_user",
    "workspace_cost_with_names", "workspace_budget_status", "product_mix_by_workspace",
    "usage_cost_at_time_of_use", "price_validity_intervals", "price_changes", "unpriced_usage",
    "unused_prices", "dedup_usage_records", "usage_quality_report", "late_usage_report",
    "usage_missed_by_weekly_reports", "idle_workspaces", "copy_run_status", "latest_copy_status",
    "resume_copy_plan", "copy_failure_summary", "stale_replicas", "copy_activity_by_day",
    "catalog_copy_plan", "manifest_copy_plan", "target_name_collisions",
    "catalog_inventory_summary", "manifest_validation", "schema_drift",
    "approx_distinct_users_per_workspace", "approx_quantity_percentiles",
    "approx_heavy_hitter_workspaces", "overlapping_usage_records", "cluster_uptime_sessions",
    "daily_cost_forecast", "cost_anomalies", "cost_by_cloud_region", "unit_mismatch", "cost_by_run_as_and_product",
    "budget_forecast_breach", "sku_cost_week_over_week",
    "copy_throughput_by_table_size", "cost_report_repricing_gap", "copy_retry_outcomes",
    "copy_duration_by_table",
    "replication_lag_by_catalog",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_all_pairs_join_and_no_python(spark, sf01, name):
    plan = _plan(getattr(runners, name)(spark, sf01))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_usage_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(runners.cost_report(spark, sf01))
    usage_schema = re.search(r"ReadSchema: (struct<record_id[^\n]*|struct<workspace_id[^\n]*)", plan)
    assert usage_schema is not None
    for unused in ("custom_tags", "identity_metadata", "ingestion_time", "record_type"):
        assert unused not in usage_schema.group(1)


def test_latest_prices_limits_rows_before_the_shuffle(spark, sf01):
    plan = _plan(runners.latest_prices(spark, sf01))
    assert "WindowGroupLimit" in plan
