"""Build a listing table from folders with Spark's binaryFile source.

Only the file metadata is read unless content hashes are asked for.  The source skips empty
files and names starting with '.' or '_', so a manifest table from the storage system is the
complete input; this listing suits folders known to hold no such files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.schemas import SCHEMAS


def read_folder_listing(spark: SparkSession, roots: Sequence[str], scanned_at: dt.datetime,
                        with_hashes: bool = False) -> DataFrame:
    """Rows shaped like the image_files table for every file under `roots`.

    `scanned_at` is the time the listing is taken (given, never read from the clock).  With
    `with_hashes`, md5 and the first bytes (magic) are computed from the content, which reads every
    file once; otherwise both stay null.
    """
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(roots)))
    path = F.regexp_replace(F.col("path"), r"^file:", "")
    cols = {
        "path": path, "length": F.col("length"), "modified": F.col("modificationTime").cast("timestamp_ntz"),
        "scanned_at": F.lit(scanned_at).cast("timestamp_ntz"),
        "magic": F.lower(F.hex(F.substring(F.col("content"), 1, 12))) if with_hashes else F.lit(None),
        "md5": F.md5(F.col("content")) if with_hashes else F.lit(None),
        "content": F.lit(None), "tags": F.lit(None),
    }
    schema = SCHEMAS["image_files"]
    return raw.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
