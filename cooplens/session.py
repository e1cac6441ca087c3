"""Spark session settings the pipelines are tuned for.

The pipelines are declarative DataFrame plans; what they need from the
session is adaptive execution (runtime broadcast decisions behind a
measured size check, skew-join splitting, partition coalescing), UTC
time, ANSI semantics and a reliable checkpoint folder for lineage cuts.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`.  Adaptive execution decides
#: broadcast joins from the *measured* size of a shuffle stage, so a
#: dimension is broadcast only when it really is small; larger sides stay
#: sort-merge joins, and skewed partitions (one hot account can hold a
#: third of all movements) are split by the skew-join rule.  Runtime bloom
#: filters let a selective side (a week of movements) prune the scan of a
#: large one (a full account snapshot) before the join shuffles it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps every till number inside the lateness
    # allowance; RocksDB holds that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "cooplens",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied.

    ``master`` is left to the cluster manager when ``None``.  ``conf``
    overrides individual settings, e.g. ``spark.sql.shuffle.partitions``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def is_local(master: str) -> bool:
    """Whether a master runs everything in one process."""
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    On a cluster the folder is the shared one named by
    ``spark.checkpoint.dir``, and a missing setting is an error: executors
    would not find what the driver's own disk holds.  Only a local session, as
    in tests, gets a fresh private folder instead.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    if not is_local(spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="cooplens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"
