"""Connected components of a link table, without gathering a component, or the links, in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from curatorium.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Per node, the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Alternates large-star and small-star steps: each node hands its larger, then its smaller,
    neighbours to the smallest one it knows, until all links point from a node to its component.
    Minima combine before the shuffle, so a node with a great many links doesn't load one task.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        nearest = _nearest(large)
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(small.unionByName(nearest.withColumnRenamed("least", "b")).where("a <> b").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
