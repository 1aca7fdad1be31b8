"""Sinks: write new table versions, append rows, and write logs and archives."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from curatorium.operators.changes import Changes
from curatorium.sources.tables import Catalog


def write_table(df: DataFrame, out_dir: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write a table version as Parquet under `out_dir` (a new folder, never the one being read)."""
    target = os.path.join(out_dir, f"{table}.parquet")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def write_changes(changes: Changes, catalog: Catalog, out_dir: str, ledger: DataFrame | None = None) -> dict:
    """Write every table the job touched as a new version under `out_dir`.

    Writes to several tables are not atomic, so a batch ledger row, given or among the reports, is written last:
    readers trust only batches the ledger records.
    """
    written = {}
    for table in sorted(changes.tables()):
        written[table] = write_table(changes.new_table(catalog, table), out_dir, table)
    reports = dict(changes.reports)
    ledger = reports.pop("batches", None) if ledger is None else ledger
    for name, report in reports.items():
        written[name] = write_table(report, out_dir, name)
    if changes.rejects is not None:
        written["rejects"] = write_table(changes.rejects, out_dir, "rejects")
    if ledger is not None:
        written["batches"] = write_table(ledger, out_dir, "batches")
    return written


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table folder."""
    df.write.mode("append").parquet(path)


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Tab-separated text with a header line: one folder per run, its part files written in parallel.

    `single_file=True` funnels the log through one task; use it only for logs of bounded size.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("sep", "\t").option("header", True).csv(path)
