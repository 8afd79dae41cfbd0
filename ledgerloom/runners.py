"""Entry points: each job run over the standard tables of one folder.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, runs one job at its documented default parameters and
returns the result DataFrame (lazily; nothing is collected). Scheduled or
side-effecting jobs write under the session's shared checkpoint folder.

The defaults pin the report clock to a fixed run time so that results are
reproducible; the library functions themselves default to the current time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (breakdowns, commitments, cost, intervals, inventory, modeling, pricing, profiles, quality,
                        references, replication_log, sketches)
from .plans import jobs
from .session import new_state_dir, use_utc
from .sources.tables import ALL_TABLES, TableFolder, table_path

REPORT_AS_OF = dt.datetime(2024, 3, 29, 6, 0, 0)
BACKFILL_FIRST_RUN = dt.datetime(2024, 1, 5, 6, 0, 0)
BACKFILL_LAST_RUN = dt.datetime(2024, 3, 29, 6, 0, 0)
SCHEDULE_FIRST_RUN = dt.datetime(2024, 1, 5, 6, 0, 0)
SCHEDULE_LAST_RUN = dt.datetime(2024, 4, 5, 6, 0, 0)
IDLE_AS_OF = dt.datetime(2024, 4, 1, 0, 0, 0)
BUDGET_FORECAST_AS_OF = dt.date(2024, 3, 20)
PLAN_SOURCE_CATALOG = "prd_core-fs"
PLAN_TARGET_CATALOG = "prd_core-managed"


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    use_utc(spark)
    return TableFolder(spark, folder)


def cost_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cost report at the default run time, over all workspaces."""
    t = _tables(spark, folder)
    return cost.cost_report(t.usage, t.prices, workspace_ids=None, as_of=REPORT_AS_OF, days=7)


def cost_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cost reports for every Friday 06:00 run of the first quarter."""
    t = _tables(spark, folder)
    return cost.cost_report_backfill(t.usage, t.prices, BACKFILL_FIRST_RUN, BACKFILL_LAST_RUN,
                                     workspace_ids=None, days=7)


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's newest price rows, ties and duplicates kept."""
    return pricing.latest_prices(_tables(spark, folder).prices)


def recent_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage inside the trailing seven-day window before the default run."""
    t = _tables(spark, folder)
    return cost.recent_usage(t.usage, REPORT_AS_OF, 7).select(
        "record_id", "workspace_id", "sku_name", "billing_origin_product", "usage_unit",
        "usage_quantity", "usage_start_time", "usage_end_time")


def workspace_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage of the ten smallest workspace ids (by string order)."""
    t = _tables(spark, folder)
    chosen = t.workspaces.select("workspace_id").orderBy("workspace_id").limit(10)
    return cost.workspace_usage(t.usage, chosen).select(
        "record_id", "workspace_id", "sku_name", "usage_quantity",
        "usage_start_time", "usage_end_time")


def priced_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Every usage row with its SKU's latest price(s) attached."""
    t = _tables(spark, folder)
    return pricing.price_usage(t.usage, t.prices).select(
        "record_id", "workspace_id", "sku_name", "usage_quantity", "currency_code", "price",
        "usage_cost")


def usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded totals per report key over all priced usage."""
    t = _tables(spark, folder)
    return cost.usage_totals(pricing.price_usage(t.usage, t.prices)).select(
        "workspace_id", "sku_name", "billing_origin_product", "usage_unit", "currency_code",
        "price", "total_quantity", "total_cost")


def usage_cost_at_time_of_use(spark: SparkSession, folder: str) -> DataFrame:
    """Each record priced at the USD price in force when it started."""
    t = _tables(spark, folder)
    return pricing.usage_cost_at_time_of_use(t.usage, t.prices)


def price_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of every price version."""
    return pricing.price_validity_intervals(_tables(spark, folder).prices)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change per SKU and currency."""
    return pricing.price_changes(_tables(spark, folder).prices)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``usage_records`` registered in the catalog and read back by name."""
    from .sources.catalog import read_table, register_external_table
    name = register_external_table(spark, "usage_records", f"{folder}/usage_records.parquet")
    return read_table(spark, name)



def _billing(job):
    """Wrap a job of (usage, prices) as a (spark, folder) entry point."""
    def run(spark: SparkSession, folder: str) -> DataFrame:
        t = _tables(spark, folder)
        return job(t.usage, t.prices)
    run.__name__ = job.__name__
    run.__doc__ = job.__doc__
    return run


def _billing_with_workspaces(job):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        t = _tables(spark, folder)
        return job(t.usage, t.prices, t.workspaces)
    run.__name__ = job.__name__
    run.__doc__ = job.__doc__
    return run


daily_cost_by_workspace = _billing(breakdowns.daily_cost_by_workspace)
cost_by_product_rollup = _billing(breakdowns.cost_by_product_rollup)
top_skus_per_workspace = _billing(breakdowns.top_skus_per_workspace)
cost_week_over_week = _billing(breakdowns.cost_week_over_week)
cost_share_by_workspace = _billing(breakdowns.cost_share_by_workspace)
month_to_date_cost = _billing(breakdowns.month_to_date_cost)
cost_by_tag = _billing(breakdowns.cost_by_tag)
cost_by_job = _billing(breakdowns.cost_by_job)
cost_by_user = _billing(breakdowns.cost_by_user)
workspace_cost_with_names = _billing_with_workspaces(breakdowns.workspace_cost_with_names)
workspace_budget_status = _billing_with_workspaces(breakdowns.workspace_budget_status)
unpriced_usage = _billing(quality.unpriced_usage)
unused_prices = _billing(quality.unused_prices)
usage_quality_report = _billing_with_workspaces(quality.usage_quality_report)


def product_mix_by_workspace(spark: SparkSession, folder: str) -> DataFrame:
    """Usage quantity per billing product as columns, per workspace."""
    return breakdowns.product_mix_by_workspace(_tables(spark, folder).usage)


def dedup_usage_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each usage record once, with its number of copies."""
    return quality.dedup_usage_records(_tables(spark, folder).usage)


def late_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late usage per weekly run, Fridays 06:00 from early January to early April."""
    return quality.late_usage_report(_tables(spark, folder).usage, SCHEDULE_FIRST_RUN,
                                     SCHEDULE_LAST_RUN)


def usage_missed_by_weekly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the same weekly schedule reports twice or never."""
    return quality.usage_missed_by_weekly_reports(_tables(spark, folder).usage,
                                                  SCHEDULE_FIRST_RUN, SCHEDULE_LAST_RUN)


def idle_workspaces(spark: SparkSession, folder: str) -> DataFrame:
    """Running workspaces idle for the 30 days before April 1st."""
    t = _tables(spark, folder)
    return quality.idle_workspaces(t.usage, t.workspaces, IDLE_AS_OF)


def copy_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each replication run from the event log."""
    return replication_log.run_status(_tables(spark, folder)["copy_events"])


def latest_copy_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest copy outcome and last success per table."""
    return replication_log.latest_copy_status(_tables(spark, folder)["copy_events"])


def resume_copy_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Tables a restart of stopped runs must copy again."""
    t = _tables(spark, folder)
    return replication_log.resume_copy_plan(t["copy_events"], t["catalog_tables"])


def copy_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replication failures by job and error class."""
    return replication_log.copy_failure_summary(_tables(spark, folder)["copy_events"])


def stale_replicas(spark: SparkSession, folder: str) -> DataFrame:
    """Tables changed at the source after their last copy."""
    t = _tables(spark, folder)
    return replication_log.stale_replicas(t["catalog_tables"], t["copy_events"])


def copy_activity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily replication throughput per job."""
    return replication_log.copy_activity_by_day(_tables(spark, folder)["copy_events"])


def catalog_copy_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Tables a copy of the main file-share catalog into its managed twin would move."""
    return inventory.catalog_copy_plan(_tables(spark, folder)["catalog_tables"],
                                       PLAN_SOURCE_CATALOG, PLAN_TARGET_CATALOG)


def manifest_copy_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest expanded into ordered copy steps."""
    return inventory.manifest_copy_plan(_tables(spark, folder)["copy_manifest"])


def target_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Listed tables that would be copied onto the same target name."""
    return inventory.target_name_collisions(_tables(spark, folder)["catalog_tables"])


def catalog_inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the replication estate per catalog, schema and table type."""
    return inventory.catalog_inventory_summary(_tables(spark, folder)["catalog_tables"])


def manifest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries flagged before a copy run, and put in quarantine."""
    t = _tables(spark, folder)
    return jobs.write_accepted_manifest(spark, t["copy_manifest"], t["catalog_tables"], new_state_dir(spark, "manifest"))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, dropped or retyped since the last copy."""
    return inventory.schema_drift(_tables(spark, folder)["table_columns"])



def approx_distinct_users_per_workspace(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per workspace (HLL sketches)."""
    return sketches.approx_distinct_users_per_workspace(_tables(spark, folder).usage)


def approx_quantity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantity percentiles per SKU."""
    return sketches.approx_quantity_percentiles(_tables(spark, folder).usage)


def approx_heavy_hitter_workspaces(spark: SparkSession, folder: str) -> DataFrame:
    """Workspaces with at least 1% of all usage rows."""
    return sketches.approx_heavy_hitter_workspaces(_tables(spark, folder).usage)


def overlapping_usage_records(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping records of one cluster and SKU (possible double billing)."""
    return intervals.overlapping_usage_records(_tables(spark, folder).usage)


def cluster_uptime_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous uptime sessions per cluster."""
    return intervals.cluster_uptime_sessions(_tables(spark, folder).usage)


def workspace_usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Five usage profiles of workspaces by product mix."""
    return modeling.workspace_usage_clusters(_tables(spark, folder).usage, k=5)


def daily_cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day USD cost forecast per workspace from the eight weeks to March 31st."""
    t = _tables(spark, folder)
    return modeling.daily_cost_forecast(t.usage, t.prices)


def cost_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days with USD cost far above the trailing four weeks."""
    t = _tables(spark, folder)
    return modeling.cost_anomalies(t.usage, t.prices)


def weekly_cost_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled weekly report job, catching up every Friday run of the
    first quarter into a fresh report table under the shared folder."""
    t = _tables(spark, folder)
    state = new_state_dir(spark, "weekly-cost-report")
    return jobs.weekly_cost_report_job(spark, t.usage, t.prices, state, BACKFILL_FIRST_RUN,
                                       BACKFILL_LAST_RUN)


def incremental_usage_load(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly incremental loads of arrived usage, then a final catch-up run
    that loads everything left; returns the loaded table."""
    t = _tables(spark, folder)
    state = new_state_dir(spark, "usage-load")
    for through in (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)):
        jobs.incremental_usage_load(spark, t.usage, state, through)
    return jobs.incremental_usage_load(spark, t.usage, state, None)


def upsert_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all arrival batches into a daily usage table, a calendar month
    of arrival days per merge; returns the daily table."""
    t = _tables(spark, folder)
    state = new_state_dir(spark, "daily-usage")
    for first_day, last_day in jobs.arrival_months(t.usage):
        jobs.upsert_daily_usage(spark, t.usage, state, first_day, last_day)
    return jobs.read_daily_usage(spark, state)


def ingest_usage_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw usage files into clean and quarantine tables."""
    _tables(spark, folder)
    state = new_state_dir(spark, "usage-ingest")
    return jobs.ingest_usage_records(spark, table_path(folder, "usage_records"), state)


cost_by_cloud_region = _billing_with_workspaces(breakdowns.cost_by_cloud_region)
unit_mismatch = _billing(quality.unit_mismatch)
cost_by_run_as_and_product = _billing(breakdowns.cost_by_run_as_and_product)
sku_cost_week_over_week = _billing(breakdowns.sku_cost_week_over_week)
cost_report_repricing_gap = _billing(breakdowns.cost_report_repricing_gap)


def budget_forecast_breach(spark: SparkSession, folder: str) -> DataFrame:
    """Budgeted workspaces projected to end the month over budget, seen at
    the end of the default day with a seven-day trend."""
    t = _tables(spark, folder)
    return breakdowns.budget_forecast_breach(t.usage, t.prices, t.workspaces,
                                             BUDGET_FORECAST_AS_OF, trend_days=7)


def replication_lag_by_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Copy staleness per source catalog."""
    t = _tables(spark, folder)
    return replication_log.replication_lag_by_catalog(t["catalog_tables"], t["copy_events"])


def copy_duration_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Time from start to copy per run and table."""
    return replication_log.copy_duration_by_table(_tables(spark, folder)["copy_events"])


def copy_throughput_by_table_size(spark: SparkSession, folder: str) -> DataFrame:
    """Copy throughput per power-of-ten class of table size."""
    t = _tables(spark, folder)
    return replication_log.copy_throughput_by_table_size(t["copy_events"], t["catalog_tables"])


def copy_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Failed copies per job and table, and whether a later copy succeeded."""
    return replication_log.copy_retry_outcomes(_tables(spark, folder)["copy_events"])


def repair_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The listed table that each broken manifest entry most likely means."""
    t = _tables(spark, folder)
    return jobs.write_repaired_manifest(spark, t["copy_manifest"], t["catalog_tables"], new_state_dir(spark, "manifest"))


def profile_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every table: rows, nulls, distinct values, least and greatest value."""
    t = _tables(spark, folder)
    return reduce(DataFrame.unionAll, [
        profiles.profile_columns(t[name]).select(F.lit(name).alias("table_name"), "*") for name in ALL_TABLES])


def balanced_copy_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The tables of one catalog dealt to four copy workers."""
    return inventory.balanced_copy_batches(_tables(spark, folder)["catalog_tables"], PLAN_SOURCE_CATALOG)


def uncopyable_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Source columns whose names would make a copy fail."""
    return inventory.uncopyable_columns(_tables(spark, folder)["table_columns"])


def shared_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """All USD cost charged to teams, untagged cost shared among them."""
    t = _tables(spark, folder)
    return breakdowns.shared_cost_allocation(t.usage, t.prices)


def clusters_running_at_once(spark: SparkSession, folder: str) -> DataFrame:
    """For how long each number of clusters ran at the same time, per workspace."""
    return intervals.clusters_running_at_once(_tables(spark, folder).usage)


def commitment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly spend to commit to for a discount, per account, from one quarter's usage."""
    t = _tables(spark, folder)
    return commitments.commitment_plan(t.usage, t.prices, dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1))


SALES_TABLES = ("customer", "orders", "lineitem", "part", "supplier", "nation", "region")


def find_table_references(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of all tables refer to a key of another one."""
    t = _tables(spark, folder)
    return references.find_table_references({name: t[name] for name in (*SALES_TABLES, *ALL_TABLES)})
