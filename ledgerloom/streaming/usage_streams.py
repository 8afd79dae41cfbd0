"""Structured Streaming jobs over the live usage feed and the copy event log.

Sources are file streams read with the declared schema, in arrival order
(``maxFilesPerTrigger`` keeps micro-batches bounded). Every query keeps its
progress in a checkpoint folder, so a restart resumes at the next unfinished
micro-batch, and every sink write is idempotent per micro-batch, so a batch
replayed after a failure neither loses nor repeats rows:

* deduplication writes through Spark's exactly-once file sink;
* ``foreachBatch`` jobs write their batch's output into a partition named
  by the batch id with dynamic partition overwrite, so a replay replaces
  exactly what the failed attempt wrote.

Results are read back with the ``read_*`` functions.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import COST, TOTAL_QUANTITY, round_money
from ..functions.windows import global_running
from ..operators.intervals import merge_intervals
from ..operators.pricing import latest_prices
from ..operators.replication_log import with_outcome
from ..sources.schemas import COPY_EVENTS, USAGE_RECORDS

DEDUP_COLUMNS = ("record_id", "workspace_id", "sku_name", "usage_start_time", "usage_end_time",
                 "usage_quantity", "ingestion_time")


def read_usage_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The usage feed as a stream: files in arrival order, declared schema."""
    return (spark.readStream.schema(USAGE_RECORDS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def read_event_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(COPY_EVENTS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def drop_redelivered(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Drop re-delivered copies of a record.

    Copies are identical, arrival time included, so the key (record_id,
    ingestion_time) with a watermark on ``ingestion_time`` finds every copy
    while letting Spark evict keys once the feed has moved past them: the
    deduplication state stays bounded by the records of the last ``delay``.
    Records that come further behind the feed are dropped; ``late_records``
    tells how many.
    """
    return (stream.withWatermark("ingestion_time", delay)
            .dropDuplicates(["record_id", "ingestion_time"]))


def late_records(query: StreamingQuery) -> int:
    """Records that a stream dropped for coming too far behind the feed, over
    the micro-batches that Spark still reports (by default the last 100).

    A finished catch-up run should have none; otherwise run it again from the
    start with a longer ``delay``. For a stream that runs on, watch this number.
    """
    return sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress for state in progress["stateOperators"])


def _start(writer, spark: SparkSession, available_now: bool, state_partitions: int | None) -> StreamingQuery:
    """Start a stream whose state is shared out over ``state_partitions`` tasks.

    Every micro-batch runs and commits that many tasks per stateful step, also
    for a few rows. Spark takes the number from the session when a stream first
    starts and keeps it in the checkpoint; None leaves the session's setting.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    if state_partitions:
        spark.conf.set(setting, state_partitions)
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(setting, before)


# ------------------------------------------------------------------ dedup

def start_dedup_usage(stream: DataFrame, output: str, checkpoint: str,
                      available_now: bool = True, delay: str = "1 hour",
                      state_partitions: int | None = None) -> StreamingQuery:
    """Write each record once to a Parquet table at ``output``. See
    ``drop_redelivered`` for ``delay`` and records that exceed it."""
    deduped = drop_redelivered(stream.select(*DEDUP_COLUMNS), delay)
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    return _start(writer, stream.sparkSession, available_now, state_partitions)


# ----------------------------------------------------------- sliding usage

SLIDING_KEYS = ("workspace_id", "window_start")
SLIDING_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("records", T.LongType()),
    T.StructField("quantity", TOTAL_QUANTITY),
])


def start_sliding_usage(stream: DataFrame, output: str, checkpoint: str,
                        length: str = "24 hours", slide: str = "6 hours",
                        available_now: bool = True, compact_every: int = 50,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Rolling usage per workspace: windows of ``length`` starting every
    ``slide``. No record is too late: each micro-batch writes its own sums per
    workspace and window below ``output``, and ``read_sliding_usage`` adds up
    those of all micro-batches."""
    rows = (stream.where(F.col("usage_start_time").isNotNull() & F.col("workspace_id").isNotNull())
            .select("record_id", "ingestion_time", "workspace_id", "usage_start_time", "usage_quantity"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = (batch.groupBy("workspace_id", F.window("usage_start_time", length, slide).alias("w"))
                .agg(F.count(F.lit(1)).alias("records"),
                     F.sum("usage_quantity").cast(TOTAL_QUANTITY).alias("quantity"))
                .select("workspace_id", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "records", "quantity"))
        write_partials(sums, output, batch_id, SLIDING_SCHEMA, _add_up_windows, compact_every)

    writer = drop_redelivered(rows).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, stream.sparkSession, available_now, state_partitions)


def _add_up_windows(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*SLIDING_KEYS, "window_end").agg(
        F.sum("records").alias("records"), F.sum("quantity").cast(TOTAL_QUANTITY).alias("quantity"))


def read_sliding_usage(spark: SparkSession, output: str) -> DataFrame:
    """The current rolling usage per workspace and window."""
    return read_partials(spark, output, SLIDING_SCHEMA, _add_up_windows)


def publish_sliding_usage(spark: SparkSession, output: str) -> DataFrame:
    """Write the current rolling usage to ``<output>/current`` (replaced
    whole) and return it read back."""
    path = os.path.join(output, "current")
    read_sliding_usage(spark, output).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- sessions

SESSION_GAP = dt.timedelta(minutes=30)
SESSION_KEYS = ("cluster_id", "session_start")
SESSION_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("records", T.LongType()),
])
MICROSECOND = dt.timedelta(microseconds=1)


def start_cluster_sessions(stream: DataFrame, output: str, checkpoint: str,
                           gap: dt.timedelta = SESSION_GAP,
                           available_now: bool = True, compact_every: int = 50,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Sessions of cluster activity: a session continues while each record
    starts less than ``gap`` after the previous start, and ends ``gap`` after
    its last start.

    Each micro-batch writes the sessions of its own records below ``output``;
    ``read_cluster_sessions`` merges those of all micro-batches. So a late
    record may extend a session or join two.
    """
    # Session windows join starts up to and including their gap apart.
    gap_us = int(gap.total_seconds() * 1_000_000) - 1
    rows = (stream.select("record_id", "ingestion_time", F.col("usage_metadata.cluster_id").alias("cluster_id"), "usage_start_time")
            .where(F.col("cluster_id").isNotNull() & F.col("usage_start_time").isNotNull()))

    def write(batch: DataFrame, batch_id: int) -> None:
        sessions = (batch.groupBy("cluster_id", F.session_window("usage_start_time", f"{gap_us} microseconds").alias("s"))
                    .agg(F.count(F.lit(1)).alias("records"))
                    .select("cluster_id", F.col("s.start").alias("session_start"),
                            (F.col("s.end") + F.lit(MICROSECOND)).alias("session_end"), "records"))
        write_partials(sessions, output, batch_id, SESSION_SCHEMA, _merge_sessions, compact_every)

    writer = drop_redelivered(rows).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, stream.sparkSession, available_now, state_partitions)


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Join the sessions of each cluster that overlap, first within days, so
    that a cluster with most of the activity is spread over many tasks."""
    # Intervals that touch are merged, but a start exactly one gap later opens a new session.
    spans = sessions.select("cluster_id", F.col("session_start").alias("start"), (F.col("session_end") - F.lit(MICROSECOND)).alias("end"), "records")
    by_day = merge_intervals(spans.withColumn("day", F.to_date("start")), ["cluster_id", "day"]).drop("day")
    return merge_intervals(by_day, ["cluster_id"]).select(
        "cluster_id", F.col("start").alias("session_start"), (F.col("end") + F.lit(MICROSECOND)).alias("session_end"), "records")


def read_cluster_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The current sessions of all clusters."""
    return read_partials(spark, output, SESSION_SCHEMA, _merge_sessions)


def publish_cluster_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Write the current sessions to ``<output>/current`` (replaced whole) and
    return them read back."""
    path = os.path.join(output, "current")
    read_cluster_sessions(spark, output).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------- hourly cost

def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def write_partials(part: DataFrame, folder: str, batch_id: int, schema: T.StructType,
                   combine: Callable[[DataFrame], DataFrame], compact_every: int = 50) -> None:
    """Keep a micro-batch's own result at ``<folder>/partials/batch_id=N``
    (idempotent on replay). ``combine`` makes one result of those of several
    micro-batches; every ``compact_every`` batches all so far are combined into
    a snapshot ``<folder>/compacted/through=N``, so that reads stay bounded."""
    spark = part.sparkSession
    _write_batch(part, os.path.join(folder, "partials"), batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        (read_partials(spark, folder, schema, combine, through=batch_id)
         .write.mode("overwrite").parquet(os.path.join(folder, "compacted", f"through={batch_id}")))


def read_partials(spark: SparkSession, folder: str, schema: T.StructType,
                  combine: Callable[[DataFrame], DataFrame], through: int | None = None) -> DataFrame:
    """The combined result of all micro-batches (or those up to ``through``):
    the newest snapshot before them and the partial results after it."""
    snapshot = _latest_snapshot(spark, folder, before=through)
    partials = os.path.join(folder, "partials")
    paths = [os.path.join(partials, f"batch_id={k}") for k in _numbered_dirs(spark, partials, "batch_id=")
             if (snapshot is None or k > snapshot) and (through is None or k <= through)]
    if snapshot is not None:
        paths.append(os.path.join(folder, "compacted", f"through={snapshot}"))
    found = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return combine(found).select(*schema.fieldNames())


def write_keyed_updates(batch: DataFrame, folder: str, batch_id: int, keys,
                        compact_every: int = 50) -> None:
    """Sink for an update-mode stream whose rows replace earlier rows of the
    same ``keys``: the batch's rows go to ``<folder>/updates/batch_id=N``
    (idempotent on replay), and every ``compact_every`` batches the newest
    row per key so far is folded into a snapshot
    ``<folder>/compacted/through=N``."""
    spark = batch.sparkSession
    _write_batch(batch, os.path.join(folder, "updates"), batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        previous = _latest_snapshot(spark, folder, before=batch_id)
        first = 0 if previous is None else previous + 1
        ids = [k for k in range(first, batch_id + 1)
               if _path_exists(spark, os.path.join(folder, "updates", f"batch_id={k}"))]
        newest = _newest_per_key(spark, folder, keys, previous, ids)
        if newest is not None:
            (newest.write.mode("overwrite")
             .parquet(os.path.join(folder, "compacted", f"through={batch_id}")))


def _newest_per_key(spark: SparkSession, folder: str, keys, snapshot: int | None,
                    batch_ids: list[int]) -> DataFrame | None:
    """Newest row per key (largest ``batch_id``) of a snapshot plus the
    updates of the given batches; a key's rows are few (one per batch that
    changed it), so the window partitions stay small."""
    updates = os.path.join(folder, "updates")
    frames = []
    if snapshot is not None:
        frames.append(spark.read.parquet(os.path.join(folder, "compacted", f"through={snapshot}")))
    if batch_ids:
        paths = [os.path.join(updates, f"batch_id={k}") for k in batch_ids]
        frames.append(spark.read.option("basePath", updates).parquet(*paths))
    if not frames:
        return None
    union = frames[0].withColumn("batch_id", F.col("batch_id").cast("long"))
    for f in frames[1:]:
        union = union.unionByName(f.withColumn("batch_id", F.col("batch_id").cast("long")))
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return union.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")


def read_keyed_updates(spark: SparkSession, folder: str, keys, schema: T.StructType,
                       before: int | None = None) -> DataFrame:
    """Current rows of a ``write_keyed_updates`` sink: the newest committed
    snapshot and the updates after it, newest row per key. With ``before``,
    as they were before that micro-batch."""
    snapshot = _latest_snapshot(spark, folder, before)
    ids = [k for k in _numbered_dirs(spark, os.path.join(folder, "updates"), "batch_id=")
           if (snapshot is None or k > snapshot) and (before is None or k < before)]
    newest = _newest_per_key(spark, folder, keys, snapshot, ids)
    if newest is None:
        return spark.createDataFrame([], schema)
    return newest.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


HOURLY_KEYS = ("window_start", "billing_origin_product", "currency_code")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _numbered_dirs(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers K of the ``<prefix>K`` folders directly under ``path`` (one
    directory listing, names only)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names
                  if n.startswith(prefix) and n[len(prefix):].isdigit())


def _latest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """Batch id of the newest complete compacted snapshot (one whose write
    committed, leaving ``_SUCCESS``), optionally only those before a batch."""
    root = os.path.join(folder, "compacted")
    for k in reversed(_numbered_dirs(spark, root, "through=")):
        if before is not None and k >= before:
            continue
        fs, p = _fs(spark, os.path.join(root, f"through={k}", "_SUCCESS"))
        if fs.exists(p):
            return k
    return None


def _hourly_sums(spark: SparkSession, folder: str, snapshot: int | None,
                 batch_ids: list[int]) -> DataFrame:
    """Unrounded hourly sums of a snapshot plus the partials of the given
    batches (both as decimal(38, 6) quantity and cost)."""
    partials = os.path.join(folder, "partials")
    frames = []
    if snapshot is not None:
        frames.append(spark.read.parquet(os.path.join(folder, "compacted", f"through={snapshot}")))
    if batch_ids:
        paths = [os.path.join(partials, f"batch_id={k}") for k in batch_ids]
        frames.append(spark.read.option("basePath", partials).parquet(*paths).drop("batch_id"))
    if not frames:
        return spark.createDataFrame([], HOURLY_SUMS)
    cols = [*HOURLY_KEYS, F.col("quantity").cast("decimal(38,6)").alias("quantity"),
            F.col("cost").cast(COST).alias("cost")]
    union = frames[0].select(*cols)
    for f in frames[1:]:
        union = union.unionByName(f.select(*cols))
    return union.groupBy(*HOURLY_KEYS).agg(F.sum("quantity").cast("decimal(38,6)").alias("quantity"),
                                           F.sum("cost").cast(COST).alias("cost"))


HOURLY_SUMS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("billing_origin_product", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("quantity", T.DecimalType(38, 6)),
    T.StructField("cost", COST),
])


def compact_hourly_cost(spark: SparkSession, folder: str, through: int) -> None:
    """Fold the partial sums of every batch up to ``through`` into one
    snapshot ``<folder>/compacted/through=<through>``: the newest earlier
    snapshot plus the partials written since it.

    Readers then touch one snapshot (one row per hour, product and
    currency) and the few partials after it, however long the stream has
    run. Nothing is deleted: a snapshot whose write did not commit is
    ignored, and rerunning for the same batch rewrites the same rows.
    """
    previous = _latest_snapshot(spark, folder, before=through)
    partials = os.path.join(folder, "partials")
    first = 0 if previous is None else previous + 1
    ids = [k for k in range(first, through + 1)
           if _path_exists(spark, os.path.join(partials, f"batch_id={k}"))]
    (_hourly_sums(spark, folder, previous, ids)
     .write.mode("overwrite").parquet(os.path.join(folder, "compacted", f"through={through}")))


def start_hourly_cost(stream: DataFrame, prices: DataFrame, folder: str, checkpoint: str,
                      late_after: dt.timedelta = dt.timedelta(days=40),
                      available_now: bool = True, compact_every: int = 50,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Hourly quantity and cost per product and currency, kept current as
    records arrive, with late records merged into earlier hours.

    A record is too late, and left out, when its start lies more than
    ``late_after`` before the latest start of every record that arrived
    strictly before it. Each micro-batch computes that bound exactly: what
    earlier batches leave behind (kept per batch under ``<folder>/marks``)
    combined with a distributed running maximum over the batch in arrival
    order. Records of one arrival time may lie in several batches. The batch's hourly partial sums go to
    ``<folder>/partials``; every ``compact_every`` batches they are folded
    into a snapshot (``compact_hourly_cost``), and ``read_hourly_cost`` adds
    the newest snapshot and the partials after it.
    """
    spark = stream.sparkSession
    latest = latest_prices(prices).select("sku_name", "currency_code", "price")
    marks_path, partials_path = os.path.join(folder, "marks"), os.path.join(folder, "partials")
    late_us = int(late_after.total_seconds() * 1_000_000)

    # The last arrival time so far with the latest start before it and at it,
    # carried between batches; after a restart (or a replayed batch) it is read
    # back from the marks written per batch, so it never depends on this
    # process's memory.
    carried = {"through": None, "mark": None}

    def process(batch: DataFrame, batch_id: int) -> None:
        if carried["through"] == batch_id - 1:
            mark = carried["mark"]
        elif _path_exists(spark, marks_path):
            mark = (spark.read.parquet(marks_path)
                    .where((F.col("batch_id") < batch_id) & F.col("last_arrival").isNotNull())
                    .orderBy(F.col("batch_id").desc()).first())
        else:
            mark = None
        # The micro-batch feeds several branches (arrival bounds, sums,
        # mark); keep it in memory for the duration of this batch only.
        rows = batch.where(F.col("usage_start_time").isNotNull()).persist()
        try:
            per_arrival = (rows.groupBy("ingestion_time")
                           .agg(F.max(F.unix_micros("usage_start_time")).alias("_m")))
            bounds = global_running(per_arrival, "_m", [F.col("ingestion_time")], "_before",
                                    agg="max", inclusive=False)
            if mark is not None:
                start_before = F.lit(mark["start_before"]).cast("long")
                goes_on = F.unix_micros("ingestion_time") <= F.lit(mark["last_arrival"])
                bounds = bounds.withColumns({
                    "_before": F.greatest("_before", start_before,
                                          F.when(~goes_on, F.lit(mark["start_at"]))),
                    "_m": F.greatest("_m", F.when(goes_on, F.lit(mark["start_at"])))})
            kept = (rows.join(bounds.select("ingestion_time", "_before"), on="ingestion_time")
                    .where(F.col("_before").isNull()
                           | (F.unix_micros("usage_start_time")
                              >= F.col("_before") - F.lit(late_us))))
            priced = kept.join(latest, on="sku_name", how="left")
            partial = (priced.groupBy(F.date_trunc("hour", "usage_start_time").alias("window_start"),
                                      "billing_origin_product", "currency_code")
                       .agg(F.sum("usage_quantity").alias("quantity"),
                            F.sum((F.col("usage_quantity") * F.col("price")).cast(COST))
                            .alias("cost")))
            _write_batch(partial, partials_path, batch_id)
            latest_mark = bounds.agg(
                F.max(F.unix_micros("ingestion_time")).alias("last_arrival"),
                F.max_by("_before", "ingestion_time").alias("start_before"),
                F.max_by("_m", "ingestion_time").alias("start_at"))
            _write_batch(latest_mark, marks_path, batch_id)
            found = latest_mark.first()
            carried.update(through=batch_id,
                           mark=mark if found["last_arrival"] is None else found)
        finally:
            rows.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_hourly_cost(spark, folder, batch_id)

    rows = drop_redelivered(stream).select("ingestion_time", "usage_start_time", "sku_name", "billing_origin_product", "usage_quantity")
    writer = (rows.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return _start(writer, spark, available_now, state_partitions)


def read_hourly_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly cost result: the newest compacted snapshot plus the
    per-batch partial sums written after it, added up."""
    snapshot = _latest_snapshot(spark, folder)
    ids = [k for k in _numbered_dirs(spark, os.path.join(folder, "partials"), "batch_id=")
           if snapshot is None or k > snapshot]
    sums = _hourly_sums(spark, folder, snapshot, ids)
    return (sums.withColumnRenamed("quantity", "_q").withColumnRenamed("cost", "_c")
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                    .alias("window_end"), "billing_origin_product", "currency_code",
                    round_money("_q").alias("quantity"), round_money("_c").alias("cost")))


def publish_hourly_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current hourly cost result to ``<folder>/hourly`` (replaced
    whole; its size is one row per hour, product and currency) and return
    it read back. Safe to run at any time, also while the stream runs."""
    path = os.path.join(folder, "hourly")
    read_hourly_cost(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


# ----------------------------------------------------------- budget alerts

ALERT_SCHEMA = T.StructType([
    T.StructField("workspace_id", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("monthly_budget", T.DecimalType(18, 6)),
    T.StructField("alerted_at", T.TimestampType()),
    T.StructField("cost_at_alert", T.DecimalType(38, 2)),
])
THRESHOLDS = (0.8, 1.0)
BUDGET_KEYS = ["workspace_id", "month"]
BUDGET_STATE = T.StructType([
    *ALERT_SCHEMA.fields[:2],
    T.StructField("running", COST),
    T.StructField("alerted", T.ArrayType(T.DoubleType())),
    T.StructField("alerts", T.ArrayType(T.StructType(ALERT_SCHEMA.fields[2:]))),
])


def start_budget_alerts(stream: DataFrame, prices: DataFrame, workspaces: DataFrame,
                        output: str, checkpoint: str,
                        available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Alert when a budgeted workspace's month-to-date USD cost first
    reaches 80% and 100% of its monthly budget.

    A row's cost is its quantity times the sum of its SKU's latest USD
    prices (each tied latest price counts). Rows are added up in order of
    arrival, ties by record. Each micro-batch starts from the totals that the
    batches before it left per workspace and month, below ``checkpoint``.
    Alerts go to the table at ``output`` (see ``read_budget_alerts``), once each,
    also if a batch is repeated after a stop.
    """
    usd = (latest_prices(prices).where(F.col("currency_code") == "USD")
           .groupBy("sku_name").agg(F.sum("price").alias("usd_price")))
    budgeted = (workspaces.where(F.col("monthly_budget").isNotNull()
                                 & (F.col("budget_currency") == "USD"))
                .select("workspace_id", "monthly_budget"))
    needed = (stream.where(F.col("usage_start_time").isNotNull())
              .select("record_id", "ingestion_time", "workspace_id", "sku_name", "usage_start_time", "usage_quantity")
              .join(budgeted, on="workspace_id"))
    rows = (drop_redelivered(needed)
            .join(usd, on="sku_name", how="left")
            .select("workspace_id", F.trunc(F.to_date("usage_start_time"), "month").alias("month"),
                    "record_id", "ingestion_time", "monthly_budget",
                    F.coalesce((F.col("usage_quantity") * F.col("usd_price")).cast(COST),
                               F.lit(0).cast(COST)).alias("row_cost")))
    folder = os.path.join(checkpoint, "totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Read once: what the batch changes holds its alerts too.
        write_keyed_updates(_budget_totals(batch, read_keyed_updates(spark, folder, BUDGET_KEYS, BUDGET_STATE, before=batch_id)),
                            folder, batch_id, BUDGET_KEYS)
        written = os.path.join(folder, "updates", f"batch_id={batch_id}")
        totals = spark.read.schema(BUDGET_STATE).parquet(written) if _path_exists(spark, written) else spark.createDataFrame([], BUDGET_STATE)
        _write_batch(totals.select(*BUDGET_KEYS, F.explode("alerts").alias("alert")).select(*BUDGET_KEYS, "alert.*"), output, batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, stream.sparkSession, available_now, state_partitions)


def _budget_totals(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Running cost and alerts per workspace and month after a micro-batch."""
    narrow = "decimal(36,12)"
    arrival = Window.partitionBy(*BUDGET_KEYS).orderBy("ingestion_time", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    carried = before.select(*BUDGET_KEYS, F.col("running").cast(narrow).alias("carried"), F.col("alerted").alias("known"))
    added = rows.withColumn("added", F.sum(F.col("row_cost").cast("decimal(26,12)")).over(arrival)).join(carried, BUDGET_KEYS, "left")
    running = added.withColumn("running", (F.coalesce("carried", F.lit(0).cast(narrow)) + F.col("added")).cast(COST))
    state = F.struct("ingestion_time", "record_id", "running", "monthly_budget")
    reached = [F.min(F.when(F.col("running") >= F.lit(Decimal(str(t))) * F.col("monthly_budget"), state)).alias(f"reached{i}") for i, t in enumerate(THRESHOLDS)]
    per_key = running.groupBy(*BUDGET_KEYS).agg(
        F.max(state)["running"].alias("running"), F.coalesce(F.first("known"), F.array().cast("array<double>")).alias("known"), *reached)
    alerts = [F.when(F.col(f"reached{i}").isNotNull() & ~F.array_contains("known", t), F.struct(
        F.lit(t).alias("threshold"), F.col(f"reached{i}.monthly_budget").alias("monthly_budget"),
        F.col(f"reached{i}.ingestion_time").alias("alerted_at"), round_money(f"reached{i}.running").alias("cost_at_alert")))
        for i, t in enumerate(THRESHOLDS)]
    new = per_key.withColumn("alerts", F.array_compact(F.array(*alerts)))
    return new.select(*BUDGET_KEYS, "running", F.concat("known", F.col("alerts.threshold")).alias("alerted"), "alerts")


def read_budget_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(output).select(*ALERT_SCHEMA.fieldNames())


# ------------------------------------------------------------ copy monitor

RUN_STATE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    *[T.StructField(k, T.LongType()) for k in ("started", "copied", "failed", "skipped",
                                                  "rows_written")],
])


def start_copy_monitor(stream: DataFrame, folder: str, checkpoint: str,
                       available_now: bool = True, compact_every: int = 50,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Live status per replication run from the copy event stream.

    Repeated events count once. Run totals are streaming aggregation state;
    each micro-batch writes the runs it changed as keyed updates
    (``write_keyed_updates``), and ``read_copy_monitor`` keeps each run's
    newest row.
    """
    runs = (stream.dropDuplicates(["event_id"])
            .groupBy("run_id")
            .agg(F.min("job_name").alias("job_name"),
                 F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
                 *[F.count(F.when(F.col("event_type") == k, True)).alias(k)
                   for k in ("started", "copied", "failed", "skipped")],
                 F.coalesce(F.sum(F.when(F.col("event_type") == "copied", F.col("rows_written"))),
                            F.lit(0)).cast("long").alias("rows_written")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_keyed_updates(batch, folder, batch_id, ["run_id"], compact_every)

    writer = (runs.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _start(writer, stream.sparkSession, available_now, state_partitions)


def read_copy_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's newest state, with its outcome."""
    return with_outcome(read_keyed_updates(spark, folder, ["run_id"], RUN_STATE_SCHEMA))


def publish_copy_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current run status table to ``<folder>/status`` and return
    it read back."""
    path = os.path.join(folder, "status")
    read_copy_monitor(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
