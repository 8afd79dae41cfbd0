"""Cost breakdowns over priced usage: by day, product, SKU, week, month,
tag, job, user and workspace, plus budget tracking.

All of them start from ``price_usage`` (usage joined to each SKU's latest
price by a broadcast hash join) and end in one grouped aggregation with
partial aggregation before the shuffle, so raw usage is scanned once and
never shuffled. Windows that follow run over the aggregated rows and are
partitioned by workspace, whose per-workspace row count is bounded by the
calendar (days, weeks, SKUs), not by usage volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import COST, TOTAL_QUANTITY, round_money
from ..functions.tags import team_values
from ..functions.text import folded
from ..functions.windows import global_running_sum
from ..session import materialize
from .pricing import price_usage, usage_cost_at_time_of_use, usd_priced_usage
from .quality import distinct_records

PRODUCT_COLUMNS = ("jobs", "sql", "interactive", "pipelines", "model_serving", "storage",
                   "networking")


def _sum_cost():
    return F.sum("usage_cost").cast(COST)


def daily_cost_by_workspace(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Quantity and cost per usage date, workspace and currency.

    Null workspace and null currency (unpriced usage) are groups of their
    own; the unpriced group has null cost.
    """
    return (price_usage(usage, prices).where(F.col("usage_date").isNotNull())
            .groupBy("usage_date", "workspace_id", "currency_code")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("usage_quantity").alias("_q"), _sum_cost().alias("_c"))
            .select("usage_date", "workspace_id", "currency_code", "records",
                    round_money("_q").alias("quantity"), round_money("_c").alias("cost")))


def cost_by_product_rollup(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Per currency: cost by (product, workspace), by product, and in total.

    One grouped aggregation over three grouping sets; ``level`` is 2, 1 or
    0. The grouping flags keep a null workspace at level 2 apart from the
    level-1 subtotal.
    """
    priced = price_usage(usage, prices).where(F.col("currency_code").isNotNull())
    sets = [[F.col("currency_code"), F.col("billing_origin_product"), F.col("workspace_id")],
            [F.col("currency_code"), F.col("billing_origin_product")],
            [F.col("currency_code")]]
    agg = priced.groupingSets(sets, "currency_code", "billing_origin_product", "workspace_id").agg(
        F.sum("usage_quantity").alias("_q"), _sum_cost().alias("_c"),
        F.grouping("billing_origin_product").alias("_gp"), F.grouping("workspace_id").alias("_gw"))
    return agg.select("currency_code",
                      (F.lit(2) - F.col("_gp") - F.col("_gw")).cast("int").alias("level"),
                      "billing_origin_product", "workspace_id",
                      round_money("_q").alias("quantity"), round_money("_c").alias("cost"))


def top_skus_per_workspace(usage: DataFrame, prices: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` costliest SKUs of each workspace in US dollars, ties kept.

    rank = 1 + number of the workspace's SKUs with strictly greater
    unrounded cost, so equal costs share a rank. SKUs without any quantity
    have a null cost and come after all others.
    """
    per_sku = (usd_priced_usage(usage, prices).where(F.col("workspace_id").isNotNull())
               .groupBy("workspace_id", "sku_name").agg(_sum_cost().alias("_c")))
    by_cost = Window.partitionBy("workspace_id").orderBy(F.col("_c").desc_nulls_last())
    ranked = per_sku.withColumn("rank", F.rank().over(by_cost).cast("int"))
    return (ranked.where(F.col("rank") <= k)
            .select("workspace_id", "sku_name", "rank", round_money("_c").alias("cost")))


def cost_week_over_week(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Weekly USD cost per workspace next to the previous week's.

    Weeks start on Monday. ``prev_cost`` is the cost of the calendar week
    just before (null when that week has no usage), not of the previous
    week that happens to have usage.
    """
    weekly = (usd_priced_usage(usage, prices)
              .where(F.col("workspace_id").isNotNull() & F.col("usage_date").isNotNull())
              .withColumn("week_start", F.date_trunc("week", F.col("usage_date")).cast("date"))
              .groupBy("workspace_id", "week_start")
              .agg(round_money(_sum_cost()).alias("cost")))
    by_week = Window.partitionBy("workspace_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(by_week)
    prev_cost = F.when(prev_week == F.date_sub(F.col("week_start"), 7), F.lag("cost").over(by_week))
    return (weekly.withColumn("prev_cost", prev_cost)
            .select("workspace_id", "week_start", "cost", "prev_cost",
                    (F.col("cost") - F.col("prev_cost")).cast("decimal(38,2)").alias("change")))


def cost_share_by_workspace(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Each workspace's share of total USD cost and the cumulative share,
    largest first (ties by workspace id, null last).

    The per-workspace costs are checkpointed once, so usage is scanned a
    single time; the total is a scalar subquery over them and the cumulative
    share a distributed running sum, so no step gathers all workspaces into
    one task.
    """
    per_ws = materialize(usd_priced_usage(usage, prices)
                         .groupBy("workspace_id").agg(_sum_cost().alias("_c")))
    total = per_ws.select(F.sum("_c")).scalar()
    shares = per_ws.withColumn("share", F.try_divide(F.col("_c").cast("double"), total.cast("double")))
    order = [F.col("_c").desc_nulls_last(), F.col("workspace_id").asc_nulls_last()]
    with_cum = global_running_sum(shares, "share", order, "cumulative_share")
    return with_cum.select("workspace_id", round_money("_c").alias("cost"), "share",
                           "cumulative_share")


def month_to_date_cost(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily USD cost per workspace and its running total within the month."""
    daily = (usd_priced_usage(usage, prices)
             .where(F.col("workspace_id").isNotNull() & F.col("usage_date").isNotNull())
             .groupBy("workspace_id", "usage_date").agg(_sum_cost().alias("_c")))
    month = Window.partitionBy("workspace_id", F.trunc("usage_date", "month")).orderBy("usage_date") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("workspace_id", "usage_date", round_money("_c").alias("daily_cost"),
                        round_money(F.sum("_c").over(month)).alias("month_to_date"))


def cost_by_tag(usage: DataFrame, prices: DataFrame, key: str = "team") -> DataFrame:
    """Charge USD cost back to the values of one tag key (``team``).

    Tag keys and values are trimmed and lower-cased; a row counts once for
    each distinct value it carries, and rows without the tag form the null
    group.
    """
    # Equal tag lists are parsed once.
    by_tags = (usd_priced_usage(usage, prices).groupBy("custom_tags")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("usage_quantity").alias("_q"), _sum_cost().alias("_c")))
    tagged = by_tags.withColumn(key, F.explode_outer(team_values(F.col("custom_tags"), key)))
    return (tagged.groupBy(key)
            .agg(F.sum("_n").alias("records"), F.sum("_q").alias("_q"), F.sum("_c").alias("_c"))
            .select(key, "records", round_money("_q").alias("quantity"),
                    round_money("_c").alias("cost")))


def cost_by_job(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Cost, run count and workspaces per scheduled job and currency."""
    priced = price_usage(usage, prices).where(F.col("usage_metadata.job_id").isNotNull())
    # Totals per run and workspace first: the distinct counts then multiply few rows.
    per_run = (priced.groupBy(F.col("usage_metadata.job_id").alias("job_id"), "currency_code",
                              F.col("usage_metadata.job_run_id").alias("_run"), "workspace_id")
               .agg(F.sum("usage_quantity").alias("_q"), _sum_cost().alias("_c"),
                    F.min("usage_start_time").alias("_start"), F.max("usage_end_time").alias("_end")))
    return (per_run.groupBy("job_id", "currency_code")
            .agg(F.count_distinct("_run").alias("runs"), F.count_distinct("workspace_id").alias("workspaces"),
                 F.sum("_q").alias("_q"), F.sum("_c").alias("_c"),
                 F.min("_start").alias("first_start"), F.max("_end").alias("last_end"))
            .select("job_id", "currency_code", "runs", "workspaces",
                    round_money("_q").alias("quantity"), round_money("_c").alias("cost"),
                    "first_start", "last_end"))


def normalized_identity(col):
    """``run_as`` trimmed and lower-cased; case of identities does not matter."""
    return folded(col)


def cost_by_user(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """USD cost per user or service principal that ran the work."""
    priced = usd_priced_usage(usage, prices).withColumn(
        "run_as", normalized_identity(F.col("identity_metadata.run_as")))
    return (priced.groupBy("run_as")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("workspace_id").alias("workspaces"), _sum_cost().alias("_c"))
            .select("run_as", "records", "workspaces", round_money("_c").alias("cost")))


def workspace_cost_with_names(usage: DataFrame, prices: DataFrame,
                              workspaces: DataFrame) -> DataFrame:
    """USD cost per workspace with its name and status, keeping workspaces
    without usage (cost 0) and usage of workspaces missing from the list."""
    costs = (usd_priced_usage(usage, prices).where(F.col("workspace_id").isNotNull())
             .groupBy("workspace_id").agg(round_money(_sum_cost()).alias("_cost"), F.lit(True).alias("_used")))
    listed = workspaces.select("workspace_id", "workspace_name", "account_id", "status",
                               F.lit(True).alias("known"))
    joined = listed.join(costs, on="workspace_id", how="full_outer")
    return joined.select(
        "workspace_id", "workspace_name", "account_id", "status",
        F.when(F.col("_used").isNull(), F.lit(0).cast("decimal(38,2)")).otherwise(F.col("_cost"))
        .alias("usd_cost"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def workspace_budget_status(usage: DataFrame, prices: DataFrame,
                            workspaces: DataFrame) -> DataFrame:
    """Monthly USD cost of each budgeted workspace against its budget."""
    budgeted = workspaces.where(F.col("monthly_budget").isNotNull()
                                & (F.col("budget_currency") == "USD")) \
        .select("workspace_id", "monthly_budget")
    monthly = (usd_priced_usage(usage, prices).where(F.col("usage_start_time").isNotNull())
               .withColumn("month", F.trunc(F.to_date("usage_start_time"), "month"))
               .groupBy("workspace_id", "month").agg(_sum_cost().alias("_c")))
    used = F.try_divide(F.col("_c").cast("double"), F.col("monthly_budget").cast("double"))
    return (monthly.join(budgeted, on="workspace_id")
            .select("workspace_id", "month", "monthly_budget", round_money("_c").alias("cost"),
                    used.alias("used"), (used > 1.0).alias("over_budget")))


def product_mix_by_workspace(usage: DataFrame) -> DataFrame:
    """Usage quantity per billing product as columns, one row per workspace.

    Copies of a record count once. The pivot is a set of conditional sums in
    a single aggregation (the product list is fixed), so no distinct pass
    over the product column is needed.
    """
    records = distinct_records(usage.where(F.col("workspace_id").isNotNull()),
                               "workspace_id", "billing_origin_product", "usage_quantity")
    sums = [F.coalesce(F.sum(F.when(F.col("billing_origin_product") == name.upper(),
                                    F.col("usage_quantity"))),
                       F.lit(0)).cast(TOTAL_QUANTITY).alias(name)
            for name in PRODUCT_COLUMNS]
    return records.groupBy("workspace_id").agg(*sums)


def cost_by_cloud_region(usage: DataFrame, prices: DataFrame, workspaces: DataFrame) -> DataFrame:
    """USD cost per cloud and region of the workspace that used it.

    Usage is first reduced to one row per workspace (map-side partial
    sums), then placed by the workspace list; usage of workspaces missing
    from the list, or without a workspace, lands in the null cloud/region.
    """
    per_ws = (usd_priced_usage(usage, prices).groupBy("workspace_id")
              .agg(F.count(F.lit(1)).alias("_rows"), _sum_cost().alias("_c")))
    placed = per_ws.join(workspaces.select("workspace_id", "cloud", "region"), on="workspace_id",
                         how="left")
    return (placed.groupBy("cloud", "region")
            .agg(F.count_distinct("workspace_id").alias("workspaces"),
                 F.sum("_rows").alias("records"), F.sum("_c").alias("_c"))
            .select("cloud", "region", "workspaces", "records", round_money("_c").alias("cost")))


def cost_by_run_as_and_product(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """USD cost per identity that ran the work and billing product.

    Shows which principals drive each product's spend. Identities are
    matched like ``cost_by_user`` (trimmed, case-folded); one aggregation
    with map-side partial sums, so a single busy identity stays one small
    partial row per task.
    """
    priced = usd_priced_usage(usage, prices).withColumn(
        "run_as", normalized_identity(F.col("identity_metadata.run_as")))
    return (priced.groupBy("run_as", "billing_origin_product")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("workspace_id").alias("workspaces"),
                 F.sum("usage_quantity").alias("_q"), _sum_cost().alias("_c"))
            .select("run_as", "billing_origin_product", "records", "workspaces",
                    round_money("_q").alias("quantity"), round_money("_c").alias("cost")))


def budget_forecast_breach(usage: DataFrame, prices: DataFrame, workspaces: DataFrame,
                           as_of, trend_days: int = 7) -> DataFrame:
    """Budgeted workspaces whose projected month-end USD cost exceeds their
    monthly USD budget, as seen at the end of day ``as_of`` (a date).

    Month-to-date cost covers usage dates from the first of ``as_of``'s
    month through ``as_of``. The daily rate is the USD cost of the
    ``trend_days`` days ending at ``as_of`` divided by ``trend_days`` (days
    without usage count as zero, and the span may reach into the previous
    month). The projection adds the rate for every day left in the month
    after ``as_of``. Usage is read once, restricted to the dates either sum
    needs (a pushed-down range filter), and reduced to one row per
    workspace before it meets the workspace list.
    """
    as_of = F.lit(as_of).cast("date")
    month_start = F.trunc(as_of, "month")
    trend_start = F.date_sub(as_of, trend_days - 1)
    remaining = F.datediff(F.last_day(as_of), as_of)
    day = F.col("usage_date")
    sums = (usd_priced_usage(usage, prices)
            .where(F.col("workspace_id").isNotNull()
                   & day.between(F.least(month_start, trend_start), as_of))
            .groupBy("workspace_id")
            .agg(F.sum(F.when(day >= month_start, F.col("usage_cost"))).alias("_mtd"),
                 F.sum(F.when(day >= trend_start, F.col("usage_cost"))).alias("_trend")))
    budgeted = (workspaces.where(F.col("monthly_budget").isNotNull()
                                 & (F.col("budget_currency") == "USD"))
                .select("workspace_id", "monthly_budget"))
    mtd = F.coalesce(F.col("_mtd").cast("double"), F.lit(0.0))
    rate = F.coalesce(F.col("_trend").cast("double"), F.lit(0.0)) / F.lit(float(trend_days))
    projected = mtd + rate * remaining
    return (budgeted.join(sums, on="workspace_id", how="left")
            .select("workspace_id", month_start.alias("month"), "monthly_budget",
                    round_money(F.coalesce(F.col("_mtd"), F.lit(0))).alias("month_to_date_cost"),
                    rate.alias("daily_rate"), projected.alias("projected_cost"),
                    (projected / F.col("monthly_budget").cast("double")).alias("projected_used"))
            .where(F.col("projected_cost") > F.col("monthly_budget").cast("double")))


def sku_cost_week_over_week(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Weekly quantity and USD cost per SKU next to the previous calendar
    week's, priced at the price in force when each record started.

    Because each week is priced with the prices of that week, a change in
    cost with unchanged quantity is a price-list effect, and a change in
    quantity is a usage shift. Copies of a record count once; records with
    no USD price in force add quantity but no cost (a week with none priced
    has a null cost). Weeks start on Monday; ``prev_*`` are null when the
    SKU has no usage in the week just before. The window runs over one row
    per SKU and week, so its partitions are bounded by the calendar.
    """
    weekly = (usage_cost_at_time_of_use(usage, prices)
              .withColumn("week_start", F.date_trunc("week", "usage_start_time").cast("date"))
              .groupBy("sku_name", "week_start")
              .agg(F.count(F.lit(1)).alias("records"),
                   round_money(F.sum("usage_quantity")).alias("quantity"),
                   round_money(F.sum("cost")).alias("cost")))
    by_week = Window.partitionBy("sku_name").orderBy("week_start")
    adjacent = F.lag("week_start").over(by_week) == F.date_sub(F.col("week_start"), 7)
    prev_quantity = F.when(adjacent, F.lag("quantity").over(by_week))
    prev_cost = F.when(adjacent, F.lag("cost").over(by_week))
    return (weekly.withColumn("prev_quantity", prev_quantity).withColumn("prev_cost", prev_cost)
            .select("sku_name", "week_start", "records", "quantity", "cost", "prev_quantity",
                    "prev_cost",
                    (F.col("cost") - F.col("prev_cost")).cast("decimal(38,2)").alias("cost_change")))


def cost_report_repricing_gap(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Per workspace and week (Monday of the usage start), the USD cost as
    the weekly report prices it against the cost at the prices in force.

    ``report_cost`` follows the report: every delivered row at its SKU's
    latest USD price row(s). ``time_of_use_cost`` counts each record once at
    the USD price in force when it started. ``gap`` = report minus time of
    use, so it shows how far the report misstates spend after price changes
    (and through re-delivered copies). A side with no priced rows counts as
    0; weeks with no USD-priced usage on either side have no row. Both sides
    are reduced to one row per workspace and week before they are joined.
    """
    week = F.date_trunc("week", "usage_start_time").cast("date").alias("week_start")
    keys = ["workspace_id", "week_start"]
    report = (usd_priced_usage(usage, prices)
              .where(F.col("workspace_id").isNotNull() & F.col("usage_start_time").isNotNull())
              .groupBy("workspace_id", week).agg(_sum_cost().alias("_r")))
    at_use = (usage_cost_at_time_of_use(usage, prices, keep=("workspace_id",))
              .where(F.col("workspace_id").isNotNull() & F.col("cost").isNotNull())
              .groupBy("workspace_id", week).agg(F.sum("cost").cast(COST).alias("_t")))
    zero = F.lit(0).cast(COST)
    r, t = F.coalesce(F.col("_r"), zero), F.coalesce(F.col("_t"), zero)
    return (report.join(at_use, on=keys, how="full_outer")
            .select(*keys, round_money(r).alias("report_cost"),
                    round_money(t).alias("time_of_use_cost"), round_money(r - t).alias("gap")))


def shared_cost_allocation(usage: DataFrame, prices: DataFrame, key: str = "team") -> DataFrame:
    """All USD cost charged to teams, untagged cost included.

    ``direct_cost`` is the cost of rows tagged with a team, split equally if a
    row has several. The cost of a workspace's untagged rows is shared among its
    teams with positive direct cost, in proportion to it. Where there are none,
    it stays in a row without a team, so that ``total_cost`` adds up to the
    total USD cost. Usage without a workspace is a workspace of its own.
    """
    # Equal tag lists are parsed once.
    by_tags = usd_priced_usage(usage, prices).groupBy("workspace_id", "custom_tags").agg(
        F.coalesce(_sum_cost(), F.lit(0)).cast("double").alias("_c"))
    teams = by_tags.withColumn("_teams", F.coalesce(team_values(F.col("custom_tags"), key), F.array().cast("array<string>")))
    parts = teams.select("workspace_id", F.explode_outer("_teams").alias("team"), (F.col("_c") / F.greatest(F.size("_teams"), F.lit(1))).alias("_c"))
    direct = parts.groupBy("workspace_id", "team").agg(F.sum("_c").alias("_c"))
    workspace, tagged = Window.partitionBy("workspace_id"), F.col("team").isNotNull()
    base = F.coalesce(F.sum(F.when(tagged & (F.col("_c") > 0), F.col("_c"))).over(workspace), F.lit(0.0))
    untagged = F.coalesce(F.sum(F.when(~tagged, F.col("_c"))).over(workspace), F.lit(0.0))
    rows = direct.withColumn("_base", base).withColumn("_untagged", untagged).where(tagged | (F.col("_base") == 0))
    own = F.when(tagged, F.col("_c")).otherwise(0.0)
    shared = F.when(~tagged, F.col("_untagged")).when((F.col("_base") > 0) & (F.col("_c") > 0), F.col("_untagged") * (F.col("_c") / F.col("_base"))).otherwise(0.0)
    return rows.select("workspace_id", "team", own.alias("direct_cost"), shared.alias("shared_cost"), (own + shared).alias("total_cost"))
