"""Shared table access: reading corpus tables and storing intermediate results where every executor sees them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.session import checkpoint_dir, materialize


BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of 4 MB (or one text), unless the session sets a limit of its own.

    Spark's default of 64 MB costs each worker, and the JVM beside it, several times that for long texts.
    """
    if BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(BATCH_LIMIT, "4m")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table (`<folder>/<name>.parquet`) of a corpus folder."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the session's shared checkpoint folder."""
    root = checkpoint_dir(spark)
    if root is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as a Parquet table in the shared folder and read it back, which cuts its lineage."""
    bound_batches(df.sparkSession)
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores after it until `df` has no such column (names are compared without regard to case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


BROADCAST_ROWS = 500_000  # ids that every executor can hold, about 20 MB


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `docs` whose `doc_id` isn't among `ids`; rows with a null id stay.

    The ids are counted first: few are broadcast, so that texts needn't be shuffled, and many are joined.
    """
    ids = materialize(ids.select("doc_id").where("doc_id is not null").distinct())
    few = ids.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_anti").select(*docs.columns)


__all__ = ["free_name", "materialize", "read_table", "shared_folder", "stored", "without_ids"]
