"""Price lookups: the latest list price, validity intervals and as-of pricing.

``list_prices`` is a dimension: one row per price version of a SKU and
currency. It does not grow with usage volume, so every join below against a
price table is planned by Spark as a broadcast hash join from the table's
size statistics (``spark.sql.autoBroadcastJoinThreshold``); should a price
table ever exceed that threshold the same plan falls back to a sort-merge
join, with adaptive execution splitting skewed SKU partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import cost_of
from .quality import distinct_records

LATEST_PRICE_COLUMNS = ("price_start_time", "sku_name", "currency_code", "price")


def latest_prices(prices: DataFrame) -> DataFrame:
    """Every price row whose start is the newest of its SKU, ties kept.

    Ranking ignores currency, cloud and unit, so a currency whose newest
    start is older than another currency's drops out. Null starts rank
    last. Exact duplicate rows are all kept, so they multiply usage that
    joins them - the report is defined that way. ``rank() == 1`` over a
    window is planned with a ``WindowGroupLimit`` below the exchange, so only
    the top rows of each SKU are shuffled.
    """
    newest_first = Window.partitionBy("sku_name").orderBy(F.col("price_start_time").desc_nulls_last())
    return (prices
            .select("price_start_time", "sku_name", "currency_code",
                    F.col("pricing.default").alias("price"))
            .withColumn("_rank", F.rank().over(newest_first))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def price_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach each SKU's latest price(s) to every usage row.

    A usage row appears once per latest price row of its exact ``sku_name``
    (so ties and duplicate price rows multiply it) or once with null
    ``currency_code``/``price``/``usage_cost`` when the SKU has no price.
    All usage columns are kept for downstream grouping.
    """
    latest = latest_prices(prices).select("sku_name", "currency_code", "price")
    return (usage.join(latest, on="sku_name", how="left")
            .withColumn("usage_cost", cost_of("usage_quantity", "price")))


def usd_priced_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Usage rows priced in US dollars; rows without a USD price drop out."""
    return price_usage(usage, prices).where(F.col("currency_code") == "USD")


def price_validity_intervals(prices: DataFrame) -> DataFrame:
    """One validity interval per distinct (SKU, currency, start, price).

    ``valid_to`` is the next later start of the same SKU and currency, null
    for the newest. Prices sharing a start share the interval. The stored
    ``price_end_time`` is not trusted.
    """
    versions = (prices.where(F.col("price_start_time").isNotNull())
                .select("sku_name", "currency_code", F.col("pricing.default").alias("price"),
                        F.col("price_start_time").alias("valid_from"))
                .distinct())
    starts = versions.select("sku_name", "currency_code", "valid_from").distinct()
    by_start = Window.partitionBy("sku_name", "currency_code").orderBy("valid_from")
    starts = starts.withColumn("valid_to", F.lead("valid_from").over(by_start))
    return (versions.join(starts, on=["sku_name", "currency_code", "valid_from"])
            .select("sku_name", "currency_code", "price", "valid_from", "valid_to"))


def price_changes(prices: DataFrame) -> DataFrame:
    """Each change of a SKU's price in a currency, old price next to new.

    The price at a start is the greatest ``pricing.default`` of the rows with
    that start. A start with an earlier start of the same SKU and currency
    is a change; ``pct_change`` is null when the old price is zero.
    """
    at_start = (prices.where(F.col("price_start_time").isNotNull())
                .groupBy("sku_name", "currency_code", "price_start_time")
                .agg(F.max("pricing.default").alias("new_price")))
    by_start = Window.partitionBy("sku_name", "currency_code").orderBy("price_start_time")
    old = F.lag("new_price").over(by_start)
    return (at_start.withColumn("old_price", old)
            .where(F.col("old_price").isNotNull())
            .select("sku_name", "currency_code",
                    F.col("price_start_time").alias("changed_at"),
                    "old_price", "new_price",
                    F.when(F.col("old_price") != 0,
                           (F.col("new_price") - F.col("old_price")).cast("double")
                           / F.col("old_price").cast("double") * 100.0).alias("pct_change")))


def usd_prices_in_force(prices: DataFrame) -> DataFrame:
    """US dollar price intervals per SKU for as-of lookups.

    Per (SKU, start) the greatest price wins; each version is valid from its
    start to the next start of the same SKU.
    """
    versions = (prices.where((F.col("currency_code") == "USD") & F.col("price_start_time").isNotNull())
                .groupBy("sku_name", "price_start_time")
                .agg(F.max("pricing.default").alias("price")))
    by_start = Window.partitionBy("sku_name").orderBy("price_start_time")
    return versions.withColumn("valid_to", F.lead("price_start_time").over(by_start))


def usage_cost_at_time_of_use(usage: DataFrame, prices: DataFrame, keep=()) -> DataFrame:
    """Price each distinct record at the USD price in force when it started.

    An as-of join expressed as an equi-join on ``sku_name`` plus a range
    condition on the validity interval: every usage row matches at most one
    interval, so no per-row aggregation (and no shuffle of usage by record)
    is needed after the join. Records without a price in force keep null
    price and cost. ``keep`` names further usage columns to carry along.
    """
    records = distinct_records(usage.where(F.col("usage_start_time").isNotNull()),
                               "sku_name", "usage_start_time", "usage_quantity", *keep)
    intervals = usd_prices_in_force(prices).alias("p")
    u = records.alias("u")
    matched = u.join(
        intervals,
        (F.col("u.sku_name") == F.col("p.sku_name"))
        & (F.col("p.price_start_time") <= F.col("u.usage_start_time"))
        & (F.col("p.valid_to").isNull() | (F.col("u.usage_start_time") < F.col("p.valid_to"))),
        "left")
    return matched.select(
        F.col("u.record_id").alias("record_id"),
        F.col("u.sku_name").alias("sku_name"),
        F.col("u.usage_start_time").alias("usage_start_time"),
        F.col("u.usage_quantity").alias("usage_quantity"),
        F.col("p.price_start_time").alias("price_start_time"),
        F.col("p.price").alias("price"),
        cost_of(F.col("u.usage_quantity"), F.col("p.price")).alias("cost"),
        *[F.col(f"u.{c}").alias(c) for c in keep])
