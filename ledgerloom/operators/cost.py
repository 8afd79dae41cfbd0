"""The weekly cost report and its steps.

The report prices last week's usage at each SKU's latest list price and
sums quantity and cost per workspace, SKU, product, unit, currency and
(unrounded) unit price. Its physical plan is a single pass over usage:

    Parquet scan (time bounds and workspace list pushed into the scan)
      -> broadcast hash join to the latest prices
      -> partial hash aggregate (map side)
      -> shuffle of the partial sums only
      -> final aggregate -> range-partitioned sort of the report rows

Raw usage never crosses a shuffle, which is what keeps the job linear in
the scanned data at any scale. The backfill computes the report for many run
times in the same single pass: each usage row is assigned arithmetically to
the (at most few) runs whose window contains it, instead of joining usage to
a table of run times.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import TOTAL_QUANTITY, COST, round_money
from ..functions.schedule import as_timestamp, explode_report_runs, in_report_window
from .pricing import price_usage

REPORT_KEYS = ("workspace_id", "sku_name", "billing_origin_product", "usage_unit",
               "currency_code", "price")
REPORT_COLUMNS = ("workspace_id", "sku_name", "billing_origin_product", "usage_quantity",
                  "usage_unit", "usage_cost", "currency_code", "cost_per_dbu")


def recent_usage(usage: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Usage rows inside the trailing report window before ``as_of``.

    Start strictly after midnight of (date of ``as_of`` minus ``days``), end
    strictly before ``as_of``; rows with a null bound drop out. ``as_of=None``
    uses the query start time. With a literal ``as_of`` both bounds fold to
    constants and reach the Parquet scan as pushed filters.
    """
    run_at = as_timestamp(as_of)
    return usage.where(in_report_window(F.col("usage_start_time"), F.col("usage_end_time"),
                                        run_at, days))


def workspace_usage(usage: DataFrame, workspace_ids=None, keep_null: bool = False) -> DataFrame:
    """Usage rows of the listed workspaces.

    ``workspace_ids`` is a list of exact ids (pushed into the scan as an
    ``IN`` filter) or a DataFrame with a ``workspace_id`` column (a semi
    join). ``None`` keeps every row with a workspace, and also the rows
    without one when ``keep_null`` is set. An empty list keeps nothing.
    """
    if workspace_ids is None:
        return usage if keep_null else usage.where(F.col("workspace_id").isNotNull())
    if isinstance(workspace_ids, DataFrame):
        return usage.join(workspace_ids.select("workspace_id").distinct(),
                          on="workspace_id", how="left_semi")
    ids = list(workspace_ids)
    if not ids:
        return usage.where(F.lit(False))
    return usage.where(F.col("workspace_id").isin(ids))


def usage_totals(priced: DataFrame, extra_keys: Iterable[str] = ()) -> DataFrame:
    """Unrounded totals per report key; null is a group of its own.

    ``total_quantity`` ignores null quantities (null when all are null);
    ``total_cost`` is null for unpriced groups.
    """
    keys = [*extra_keys, *REPORT_KEYS]
    return priced.groupBy(*keys).agg(
        F.sum("usage_quantity").cast(TOTAL_QUANTITY).alias("total_quantity"),
        F.sum("usage_cost").cast(COST).alias("total_cost"))


def report_rows(totals: DataFrame, extra_keys: Iterable[str] = ()) -> DataFrame:
    return totals.select(
        *extra_keys,
        "workspace_id", "sku_name", "billing_origin_product",
        round_money("total_quantity").alias("usage_quantity"),
        "usage_unit",
        round_money("total_cost").alias("usage_cost"),
        "currency_code",
        round_money("price").alias("cost_per_dbu"))


def cost_report(usage: DataFrame, prices: DataFrame, workspace_ids=None,
                as_of=None, days: int = 7) -> DataFrame:
    """Last week's quantity and cost per workspace, SKU, product, unit,
    currency and price, at each SKU's latest list price, costliest first.

    Rounding (half up, two places) comes after summing; grouping uses the
    unrounded price, so two rows can show the same rounded unit price.
    Unpriced usage stays with null cost, currency and price and sorts last.
    """
    window = recent_usage(workspace_usage(usage, workspace_ids, keep_null=True), as_of, days)
    rows = report_rows(usage_totals(price_usage(window, prices)))
    return rows.orderBy(F.col("usage_cost").desc_nulls_last())


def assign_weekly_runs(usage: DataFrame, first_run, last_run, days: int = 7) -> DataFrame:
    """One row per (usage row, weekly run whose report window holds it).

    A narrow, shuffle-free transformation: each row's runs are computed from
    its own start and end (see ``explode_report_runs``). A row can land
    in two runs (the six-hour overlap) or in none.
    """
    return explode_report_runs(usage, first_run, last_run, days)


def cost_report_backfill(usage: DataFrame, prices: DataFrame, first_run, last_run,
                         workspace_ids=None, days: int = 7) -> DataFrame:
    """The weekly cost report for every run ``first_run + k weeks`` up to
    ``last_run``, in one job, with a ``run_at`` column.

    Each run's rows equal ``cost_report(as_of=run_at)``: prices are the
    latest overall, and a usage row counts in every run whose window holds
    it. Partial aggregation by (run, report key) happens before the only
    shuffle.
    """
    scoped = workspace_usage(usage, workspace_ids, keep_null=True)
    assigned = assign_weekly_runs(scoped, first_run, last_run, days)
    totals = usage_totals(price_usage(assigned, prices), extra_keys=("run_at",))
    return (report_rows(totals, extra_keys=("run_at",))
            .orderBy("run_at", F.col("usage_cost").desc_nulls_last()))
