"""Session helpers: time zone, adaptive execution and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """All calendar logic (hours, dates, weekday labels) is defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


# Shuffled rows are first dealt into at least this many parts; adaptive execution joins small ones.
FINEST_PARTS = 1000
# What one task reads, unless the session has its own choice.  Numbers pack well: in memory they take ten times as much and more.
TASK_SIZES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m", "spark.sql.files.maxPartitionBytes": "32m"}


def tune(spark: SparkSession) -> None:
    """Turn on adaptive execution (skew splitting, partition coalescing) and lenient JSON.

    These are session settings a job may rely on; they are safe defaults on a
    cluster as well as in local mode.  Adaptive execution joins small parts of a
    shuffle but doesn't split large ones for an aggregate, so it starts from many:
    the memory of a task then stays the same however large the tables grow.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    chosen = spark.conf.get(parts, None) or spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(parts, str(max(int(chosen), FINEST_PARTS)))
    for setting, size in TASK_SIZES.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, size)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Devices may repeat a member of a JSON message; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed as changelogs).

    The live jobs hold up to two days of message keys for de-duplication and
    per-window aggregates; RocksDB keeps that off the JVM heap.  Only the
    default provider is replaced: a checkpoint must be resumed with the
    provider that wrote it, so a session that chose another keeps it.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a fresh folder of its
    own; on a cluster the setting is required, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = None
    try:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loam jobs")
    root = tempfile.mkdtemp(prefix="loam-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/loam/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared checkpoint root."""
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
