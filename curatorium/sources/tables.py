"""Read catalog tables and raw inputs from a folder of Parquet tables, with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from curatorium.schemas import LEDGER, LINKS, SCHEMAS


class Catalog:
    """Lazy access to the tables of one catalog folder (`<base>/<name>.parquet`).

    Tables can be overridden in memory (`with_tables`), which is how a job's changes are applied
    before a rerun, or how a caller hands in tables from another source such as JDBC.  `versions`
    names the folders of tables that were written anew (see `curatorium.sources.versions`).
    """

    def __init__(self, spark: SparkSession, base: str | None, overrides: dict[str, DataFrame] | None = None,
                 versions: dict[str, list[str]] | None = None):
        self.spark = spark
        self.base = base
        # The ledger of loads and the links of shared attachments exist once a commit has written them.
        self.versions = {LEDGER: [], LINKS: []} | (versions or {})
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            self._cache[name] = self.read(name, self.folders(name))
        return self._cache[name]

    def read(self, name: str, folders: list[str]) -> DataFrame:
        """The rows of a table that lie in the given folders."""
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[name])
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(*folders)

    def folders(self, name: str) -> list[str] | None:
        """The Parquet folders that make up a table; None for a table that was handed in."""
        if name in self._overrides:
            return None
        if name in self.versions:
            return self.versions[name]
        if self.base is None:
            raise KeyError(f"table {name!r} is not available")
        return [os.path.join(self.base, f"{name}.parquet")]

    __getitem__ = table

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        merged = dict(self._overrides)
        merged.update(tables)
        return Catalog(self.spark, self.base, merged, self.versions)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a catalog folder."""
    return Catalog(spark, base).table(name)


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a catalog table from a database, split into `partitions` ranges of its integer key."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
