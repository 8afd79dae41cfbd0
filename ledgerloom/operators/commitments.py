"""How much hourly spend to commit to in advance for a discount."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.schedule import as_timestamp
from .pricing import usage_cost_at_time_of_use

HOUR_US = 3_600_000_000


def commitment_plan(usage: DataFrame, prices: DataFrame, first: dt.datetime, last: dt.datetime, discount: float = 0.3) -> DataFrame:
    """The hourly commitment with the least total cost, per account.

    The USD cost of each record is spread evenly over its interval and added up
    per clock hour from ``first`` to ``last``; a negative hour counts as 0.
    Committed spend costs ``1 - discount`` of its price, used or not, and what
    exceeds it the full price. One more dollar is worth committing to as long as
    more than a share ``1 - discount`` of the hours would use it, so the best
    commitment is a quantile of the hourly spend.
    """
    start, end = (F.unix_micros(as_timestamp(t)) for t in (first, last))
    hours = int((last - first).total_seconds()) // 3600
    a, b, hour = F.unix_micros("usage_start_time"), F.unix_micros("usage_end_time"), F.lit(HOUR_US)
    costs = usage_cost_at_time_of_use(usage, prices, keep=("account_id", "usage_end_time")).where(
        F.col("cost").isNotNull() & (F.col("usage_end_time") > F.col("usage_start_time"))).select(
        "account_id", F.col("cost").cast("double").alias("cost"), a.alias("a"), b.alias("b"))
    accounts = costs.select("account_id").distinct()
    inside = costs.where((F.col("b") > start) & (F.col("a") < end)).withColumn("hour", F.explode(F.sequence(
        F.floor(F.greatest("a", start) / hour), F.floor((F.least("b", end) - 1) / hour))))
    part = F.least("b", (F.col("hour") + 1) * hour) - F.greatest("a", F.col("hour") * hour)
    spend = inside.groupBy("account_id", "hour").agg(F.greatest(F.sum(F.col("cost") * part / (F.col("b") - F.col("a"))), F.lit(0.0)).alias("spend"))

    # Of so many hours the spend may exceed the commitment; the next one sets it. An account has few hours.
    above = int(round(hours * (1 - discount), 6))
    ranked = spend.withColumn("rank", F.row_number().over(Window.partitionBy("account_id").orderBy(F.desc("spend"))))
    best = ranked.groupBy("account_id").agg(F.coalesce(F.max(F.when(F.col("rank") == above + 1, F.col("spend"))), F.lit(0.0)).alias("c"),
                                            F.collect_list("spend").alias("all"))
    over = F.aggregate("all", F.lit(0.0), lambda total, s: total + F.greatest(s - F.col("c"), F.lit(0.0)))
    plan = best.select("account_id", "c", F.aggregate("all", F.lit(0.0), lambda total, s: total + s).alias("without"),
                       (F.col("c") * (hours * (1 - discount)) + over).alias("with"))
    zero = F.lit(0.0)
    return accounts.join(plan, "account_id", "left").select(
        "account_id", F.coalesce("c", zero).alias("hourly_commitment"), F.coalesce("without", zero).alias("cost_without"),
        F.coalesce("with", zero).alias("cost_with"))
