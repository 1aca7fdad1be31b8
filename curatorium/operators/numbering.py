"""Gap-free numbering of rows that never sends a whole group, or the whole table, to one task.

`row_number()` over a window puts each window partition into one task, and a window without a
partition puts the whole table into one.  Here rows are range-partitioned on (group, order) so a
large group spreads over many tasks; each task numbers its rows locally, and a small table of
per-(group, partition) counts gives every partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from curatorium.session import materialize


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """Add `name` = 1, 2, ... within each `group`, by `order` (which must make rows unique in a group)."""
    group = list(group)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_cols = [F.col(c) for c in group] + order_cols
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    # The tagged rows are read twice (per-partition counts, then the rows).  They are written
    # once, so both reads see the same partition of every row even if recomputing the input
    # would deliver its rows in another order and sample other range bounds.
    tagged = materialize(
        ranged.withColumn("_pos", F.monotonically_increasing_id()).withColumn("_pid", F.spark_partition_id()))
    stats = tagged.groupBy(*group, "_pid").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy("_pid")
    stats = stats.withColumn(
        "_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    keys = group + ["_pid"]
    joined = tagged.join(stats, keys, "inner") if group else tagged.join(F.broadcast(stats), "_pid", "inner")
    return joined.withColumn(name, (F.col("_pos") - F.col("_first") + 1 + F.col("_before")).cast("bigint")).drop(
        "_pos", "_pid", "_first", "_before")


def assign_ids(df: DataFrame, existing_max: Column, order: Sequence[str | Column], name: str) -> DataFrame:
    """New surrogate keys above `existing_max` (a scalar column), gap-free in `order`."""
    numbered = number_rows(df, [], order, name="_seq")
    return numbered.withColumn(name, (F.coalesce(existing_max, F.lit(0)) + F.col("_seq")).cast("bigint")).drop("_seq")


def table_max(df: DataFrame, column: str) -> Column:
    """The largest value of `column` as a scalar subquery column."""
    return df.select(F.max(column)).scalar()
