"""Spark session settings and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that dates and report windows are the
# same everywhere, ANSI arithmetic so that decimal overflow raises instead of
# returning null, and adaptive execution for runtime re-planning (coalescing
# small shuffle partitions, splitting skewed join partitions). Streaming
# state (deduplication keys, window and session aggregates, budget state)
# lives in RocksDB, off the JVM heap and spilled to local disk, with
# changelog checkpoints so each micro-batch uploads only what changed to the
# checkpoint folder; a state store provider is fixed per checkpoint, so it is
# set before any stream starts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: report windows, days and months
    are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``, which a cluster points at shared
    storage. Jobs that cut lineage or keep streaming state write below it, so
    a lost executor never takes state with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return path


def new_state_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.setCheckpointDir`` matches the setting."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared folder, for small intermediate results that several later
    steps read (so the large input behind them is not scanned again)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
