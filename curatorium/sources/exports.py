"""Text exports of catalog tables, as a database dump gives them, read back with their types.

An export is a folder with one sub-folder of JSON lines per table, in as many files as there were
partitions, so it is written and read in parallel.  Every column is written, null ones too, so null,
empty text and the text 'NULL' stay apart.  The row counts are written last.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.schemas import SCHEMAS

COUNTS = "row_counts"
FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"}


class DamagedExport(ValueError):
    """An export that lacks rows, or whose row counts were never written."""


def write_export(tables: dict[str, DataFrame], folder: str) -> None:
    """Write tables as text below `folder`, which must be new."""
    for name, df in tables.items():
        df.write.options(**FORMAT).mode("errorifexists").json(f"{folder}/{name}")
    spark = next(iter(tables.values())).sparkSession
    counts = [(name, spark.read.text(f"{folder}/{name}").count()) for name in tables]
    spark.createDataFrame(counts, "table_name string, n_rows long").coalesce(1).write.json(f"{folder}/{COUNTS}")


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One exported table with the catalog's column types.

    Missing lines or files raise `DamagedExport`; a line that can't be read by those types fails the job
    that reads it.
    """
    try:
        counts = spark.read.schema("table_name string, n_rows long").json(f"{folder}/{COUNTS}")
        path = f"{folder}/{table}"
        found = spark.read.text(path).count()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise DamagedExport(f"{folder} holds no whole export of {table}") from error
    expected = counts.where(F.col("table_name") == table).first()
    if expected is None or expected.n_rows != found:
        raise DamagedExport(f"{path} has {found} rows in place of {expected and expected.n_rows}")
    return spark.read.schema(SCHEMAS[table]).options(**FORMAT, mode="FAILFAST").json(path)
