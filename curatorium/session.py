"""Session settings the jobs rely on, and the checkpoint folder they cut lineage with."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

# Settings every job expects: adaptive execution (runtime coalescing, skew-join splitting and
# broadcast conversion from measured sizes), UTC session time and Arrow for pandas UDFs.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "curatorium") -> SparkSession:
    """A local session for tests and single-machine runs (no UI server)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # Checkpoint files of intermediate results are removed once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when the session has none."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh local folder."""
    if checkpoint_dir(spark) is None:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curatorium-checkpoint-"))
    return checkpoint_dir(spark)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name where the driver and all executors can read and write."""
    return f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Cut a reused intermediate result's lineage with a reliable checkpoint.

    The rows are written once to the session's checkpoint folder (the cluster's shared folder in
    `spark.checkpoint.dir`), so every later branch reads them instead of recomputing and
    re-optimizing the whole plan, and a lost executor is recovered from the written files.  A
    session without a configured folder gets a fresh local one, which suits single-machine runs.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


BROADCAST_ROWS = 500_000  # narrow rows that every executor can hold, about 20 MB


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Narrow `rows` marked for a broadcast join if a count shows that they are few enough, else as they are.

    The planner can't tell the size of stored intermediate rows; without the mark it shuffles the other side whole.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
