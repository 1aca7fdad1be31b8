"""The file listing: one current row per path, scoped to roots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from curatorium.functions import paths as P

SIDECAR_NAMES = ("key.csv", "decoder_ring.tsv")


def under_root(files: DataFrame, root: str) -> DataFrame:
    """Rows whose path starts with `root` (pushed to the Parquet scan as a prefix filter)."""
    return files.filter(F.col("path").startswith(root))


def current_files(files: DataFrame, columns: Sequence[str] = ("length", "modified", "md5", "magic")) -> DataFrame:
    """One row per path, its values from the latest sighting.

    The latest `scanned_at` wins, then the larger length, then the later modification time; rows
    equal in all of these are told apart by the requested values themselves (a present value beats
    a missing one), so the choice never depends on row order.  A hash aggregate with partial
    aggregation, so repeated sightings collapse map-side before the shuffle.
    """
    columns = [c for c in columns if c != "path"]
    if not columns:
        return files.select("path").distinct()
    order = [F.col(c).alias(f"_r{i}") for i, c in enumerate(("scanned_at", "length", "modified", "md5"))]
    values = [F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)]
    agg = files.groupBy("path").agg(F.max(F.struct(*order, *values)).alias("_m"))
    return agg.select("path", *[F.col(f"_m._v{i}").alias(c) for i, c in enumerate(columns)])


def distinct_paths(files: DataFrame, root: str | None = None) -> DataFrame:
    """Distinct listed paths, optionally under one root."""
    scoped = under_root(files, root) if root else files
    return scoped.select("path").distinct()


def scan_files(files: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Current listing under several roots, skipping paths inside dot-directories.

    One row per path with its longest matching root and the latest length, modification time and md5.
    File names starting with '.' are kept; only folders between the root and the file are tested.
    """
    roots = sorted(set(roots), key=len, reverse=True)
    cond = None
    root_col = None
    for r in roots:
        hit = F.col("path").startswith(r)
        cond = hit if cond is None else (cond | hit)
        root_col = F.when(hit, F.lit(r)) if root_col is None else root_col.when(hit, F.lit(r))
    scoped = files.filter(cond).withColumn("root", root_col)
    rel = F.expr("substring(path, length(root) + 1)")
    inner_dirs = F.slice(F.split(rel, "/"), 1, F.greatest(F.size(F.split(rel, "/")) - 1, F.lit(0)))
    scoped = scoped.filter(~F.exists(inner_dirs, lambda d: d.startswith(".")))
    latest = current_files(scoped, ("root", "length", "modified", "md5"))
    return latest.select("path", "root", "length", "modified", "md5")


def is_sidecar(path_col=None):
    name = P.file_name(path_col if path_col is not None else F.col("path"))
    return name.isin(*SIDECAR_NAMES)
