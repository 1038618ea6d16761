"""Configure the Spark session and the shared checkpoint directory that jobs use for intermediate data."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short, wide queries. Capturing call sites for every expression, formatting plans after every stage,
    # a per-session class loader and a small codegen cache would each cost more than query planning itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Performance settings that do not affect results. Jobs apply each one unless the session already sets it.
TUNING_DEFAULTS = {
    # The JVM does not JIT-compile methods above this size; wide tables run faster with smaller generated methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Numeric data is ten times larger in task memory than in Parquet, and files only split at row group boundaries.
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
    "parquet.block.size": str(16 << 20),
    # Streams have no watermark, so keep their unbounded state on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Jobs also accept externally created sessions."""
    builder = SparkSession.builder.appName("tabloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``TUNING_DEFAULTS`` that are not already set on the session."""
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the Spark context if it has none.

    Clusters must configure ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tabloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a full-table stage on this cluster."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    config_values = [spark.conf.get(key, None) or "" for key in config_keys]
    return max(
        [
            spark.sparkContext.defaultParallelism,
            *(int(value) for value in config_values if value.isdigit()),
        ]
    )
