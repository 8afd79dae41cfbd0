"""Models over workspace cost and usage: usage profiles (k-means), a linear
cost forecast, and cost anomaly detection.

Each works on per-workspace aggregates (one feature row, or one row per
workspace and day), so the heavy lifting is the usual single pass over
priced usage; the model step only touches aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .breakdowns import PRODUCT_COLUMNS, product_mix_by_workspace
from .pricing import usd_priced_usage


def _usd_daily_cost(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Unrounded USD cost per (workspace, usage date), as a double."""
    return (usd_priced_usage(usage, prices)
            .where(F.col("workspace_id").isNotNull() & F.col("usage_date").isNotNull())
            .groupBy("workspace_id", "usage_date")
            .agg(F.coalesce(F.sum("usage_cost"), F.lit(0)).cast("double").alias("cost")))


# ---------------------------------------------------------------- profiles

def usage_mix_features(usage: DataFrame) -> DataFrame:
    """Each workspace's product mix as shares of its (non-negative) total."""
    mix = product_mix_by_workspace(usage)
    clipped = {c: F.greatest(F.col(c), F.lit(0)).cast("double") for c in PRODUCT_COLUMNS}
    total = sum(clipped.values(), F.lit(0.0))
    return (mix.withColumn("_total", total).where(F.col("_total") > 0)
            .select("workspace_id", *[(clipped[c] / F.col("_total")).alias(c)
                                      for c in PRODUCT_COLUMNS]))


def _assign(features: DataFrame, centers: list[list[float]], cols) -> DataFrame:
    """Nearest center (first on ties) and the squared distance to it."""
    dists = [sum(((F.col(c) - F.lit(float(center[i]))) ** 2 for i, c in enumerate(cols)), F.lit(0.0))
             for center in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster: Column = F.lit(len(dists) - 1)
    for j in range(len(dists) - 2, -1, -1):
        cluster = F.when(dists[j] == best, F.lit(j)).otherwise(cluster)
    return features.withColumn("cluster", cluster.cast("int")).withColumn("distance", best)


def _split_equal(assigned: DataFrame, empty: list[int]) -> DataFrame:
    """Move one workspace into each empty cluster, where every workspace
    equals its centroid; no cluster gives away its first workspace."""
    first = [r[1] for r in assigned.groupBy("cluster").agg(F.min("workspace_id")).collect()]
    moved = (assigned.where(~F.col("workspace_id").isin(first))
             .orderBy("workspace_id").limit(len(empty)).collect())
    cluster = F.col("cluster")
    for j, row in zip(empty, moved):
        cluster = F.when(F.col("workspace_id") == row["workspace_id"], F.lit(j)).otherwise(cluster)
    return assigned.withColumn("cluster", cluster.cast("int"))


def workspace_usage_clusters(usage: DataFrame, k: int = 5, seed: int = 7,
                             max_iter: int = 200) -> DataFrame:
    """Partition workspaces into ``k`` usage profiles by product mix.

    Spark ML's k-means (k-means|| initialisation, distributed Lloyd steps)
    finds the clustering; exact Lloyd iterations then run until the
    centroids are the means of their members and every workspace sits with
    its nearest centroid - a k-means fixed point - reseeding any empty
    cluster with the point farthest from its centroid. With fewer distinct
    mixes than ``k``, workspaces of equal mix are split, so that no cluster
    is empty as long as there are ``k`` workspaces. Only the ``k``
    centroids ever reach the driver. The feature table is checkpointed to
    the shared folder so the iterations do not re-read usage.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = usage.sparkSession
    ensure_checkpoint_dir(spark)
    cols = list(PRODUCT_COLUMNS)
    features = usage_mix_features(usage).checkpoint(eager=True)
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(vectors)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    # Spark may find fewer; a repeated centroid gets no members and is reseeded.
    centers += [centers[0]] * (k - len(centers))

    for _ in range(max_iter):
        assigned = _assign(features, centers, cols)
        stats = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).collect()}
        empty = [j for j in range(len(centers)) if j not in stats]
        new_centers = [[float(stats[j][c]) for c in cols] if j in stats else centers[j]
                       for j in range(len(centers))]
        if empty:
            far = (assigned.where(F.col("distance") > 1e-18)
                   .orderBy(F.col("distance").desc(), "workspace_id").limit(len(empty)).collect())
            if not far:
                return _split_equal(assigned, empty).select("workspace_id", "cluster", "distance")
            for j, row in zip(empty, far):
                new_centers[j] = [float(row[c]) for c in cols]
            centers = new_centers
            continue
        shift = max(abs(a - b) for old, new in zip(centers, new_centers) for a, b in zip(old, new))
        centers = new_centers
        if shift <= 1e-12:
            break
    else:
        raise RuntimeError(f"the clusters still move after {max_iter} rounds")
    return _assign(features, centers, cols).select("workspace_id", "cluster", "distance")


# ---------------------------------------------------------------- forecast

def daily_cost_forecast(usage: DataFrame, prices: DataFrame,
                        train_end: dt.date = dt.date(2024, 3, 31), train_days: int = 56,
                        horizon: int = 7, min_days: int = 14) -> DataFrame:
    """Forecast each workspace's daily USD cost for ``horizon`` days after
    ``train_end`` from an ordinary least squares line over the
    ``train_days`` days ending there (days without usage count as 0).

    The fit needs only four sums per workspace: the day sums of ``t`` and
    ``t^2`` are fixed by the window and days without rows add nothing to the
    cost sums, so zero days never have to be materialised.
    """
    origin = train_end - dt.timedelta(days=train_days - 1)
    daily = (_usd_daily_cost(usage, prices)
             .where(F.col("usage_date").between(F.lit(origin), F.lit(train_end)))
             .withColumn("t", F.datediff("usage_date", F.lit(origin)).cast("double")))
    n = float(train_days)
    sum_t = n * (n - 1) / 2
    sum_tt = (n - 1) * n * (2 * n - 1) / 6
    fit = (daily.groupBy("workspace_id")
           .agg(F.count(F.lit(1)).alias("_days"), F.sum("cost").alias("_sy"),
                F.sum(F.col("t") * F.col("cost")).alias("_sty"))
           .where(F.col("_days") >= min_days))
    slope = (F.lit(n) * F.col("_sty") - F.lit(sum_t) * F.col("_sy")) / F.lit(n * sum_tt - sum_t ** 2)
    fit = fit.withColumn("_b", slope).withColumn("_a", (F.col("_sy") - F.col("_b") * sum_t) / n)
    steps = F.sequence(F.lit(train_days), F.lit(train_days + horizon - 1))
    return (fit.withColumn("_t", F.explode(steps))
            .select("workspace_id",
                    F.date_add(F.lit(origin), F.col("_t")).alias("forecast_date"),
                    (F.col("_a") + F.col("_b") * F.col("_t")).cast("double").alias("predicted_cost")))


# ---------------------------------------------------------------- anomalies

def cost_anomalies(usage: DataFrame, prices: DataFrame, baseline_days: int = 28,
                   threshold: float = 3.0) -> DataFrame:
    """Days whose USD cost is more than ``threshold`` population standard
    deviations above the mean of the ``baseline_days`` days before.

    Each workspace's calendar between its first and last day with usage is
    filled with zero-cost days in the same pass: every day with usage also
    emits the empty days up to its next day with usage. The windows are
    partitioned by workspace and hold one row per calendar day, so their
    size is bounded by the calendar, not by usage volume, and both windows
    share one shuffle.
    """
    daily = _usd_daily_cost(usage, prices)
    by_day = Window.partitionBy("workspace_id").orderBy("usage_date")
    gaps = (daily.withColumn("_next", F.lead("usage_date").over(by_day))
            .withColumn("_first", F.min("usage_date").over(Window.partitionBy("workspace_id"))))
    last_day = F.coalesce(F.date_sub("_next", 1), F.col("usage_date"))
    filled = (gaps.withColumn("_day", F.explode(F.sequence("usage_date", last_day)))
              .select("workspace_id", "_first", F.col("_day").alias("usage_date"),
                      F.when(F.col("_day") == F.col("usage_date"), F.col("cost"))
                      .otherwise(F.lit(0.0)).alias("cost")))
    trailing = by_day.rowsBetween(-baseline_days, -1)
    scored = (filled
              .withColumn("baseline_mean", F.avg("cost").over(trailing))
              .withColumn("baseline_std", F.stddev_pop("cost").over(trailing))
              .where(F.col("usage_date") >= F.date_add("_first", baseline_days))
              .where(F.col("baseline_std") > 0)
              .withColumn("z", (F.col("cost") - F.col("baseline_mean")) / F.col("baseline_std")))
    return (scored.where(F.col("z") > threshold)
            .select("workspace_id", "usage_date", "cost", "baseline_mean", "baseline_std", "z"))
