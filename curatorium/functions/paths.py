"""Column expressions that take file paths apart."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MIME_BY_EXTENSION = {
    "tif": "image/tiff", "tiff": "image/tiff", "jpg": "image/jpeg", "jpeg": "image/jpeg",
    "gif": "image/gif", "png": "image/png", "pdf": "application/pdf",
}


def file_name(path: Column) -> Column:
    """The last path component."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """Everything before the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def stem_last_dot(name: Column) -> Column:
    """The name up to its last dot; the whole name when it has no dot."""
    return F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def stem_first_dot(name: Column) -> Column:
    """The name up to its first dot."""
    return F.substring_index(name, ".", 1)


def extension(name: Column) -> Column:
    """Lower-cased text after the last dot, null when there is no dot."""
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))


def tail(path: Column, n: int) -> Column:
    """The last `n` components joined with '/'."""
    return F.substring_index(path, "/", -n)


def mime_type(ext: Column) -> Column:
    """MIME type for a lower-cased extension, else null."""
    expr = None
    for key, value in MIME_BY_EXTENSION.items():
        expr = F.when(ext == key, value) if expr is None else expr.when(ext == key, value)
    return expr


def dir_components(path: Column) -> Column:
    """The directory components of an absolute path, without the leading empty one and the file name."""
    parts = F.split(path, "/")
    return F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))


def ancestors(path: Column) -> Column:
    """Every proper ancestor folder of an absolute path, from the top ('/' excluded)."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.when(
        n >= 3,
        F.transform(F.sequence(F.lit(2), n - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/")),
    ).otherwise(F.array().cast("array<string>"))
