"""Session settings and shared folders.

Jobs that write (document landing, ledgers, versioned tables, stream
checkpoints) put their output under the folder the cluster names in
``spark.checkpoint.dir``; a session only sets that folder when it is unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Streaming state in RocksDB: off-heap, spills to local disk, and holds several tables of state for one operator.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    **ROCKSDB_STATE,
    # Remove reliable-checkpoint files once the DataFrame that wrote them is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tributary",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the cluster has not set
    ``spark.checkpoint.dir`` already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder; where none is named, set ``fallback`` or a folder in the warehouse."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        # The warehouse is shared storage too.
        current = fallback or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder (not created here)."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "tributary", *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one decoded input feeds several branches of a plan (counts,
    joins and windows over the same rows), so the scan and decode run once.
    The files go to the shared checkpoint folder and survive executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
