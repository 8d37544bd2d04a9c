"""Session defaults and the shared work folder.

Jobs that write tables (publication, streaming sinks, lineage cuts) put them
under the folder named by ``spark.checkpoint.dir``; on a cluster that is a
shared file system, so any executor or a restarted driver can read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "demandlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    UTC session time zone (feed dates are UTC calendar dates), adaptive query
    execution with skew-join splitting (customer and category keys can be very
    hot), the RocksDB state store for streaming state, and the web UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (event IDs, open days, per-series models) lives in RocksDB on
        # local disk with incremental checkpoints, not in executor heap.
        STATE_STORE: ROCKSDB,
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder for job output")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        root = fallback
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/demandlens/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a fresh folder under the shared checkpoint folder and read it back.

    Parquet takes a fraction of a checkpoint's room, and later steps read only the columns that they use.
    """
    path = run_folder(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
