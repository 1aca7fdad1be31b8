"""Run reference SQL in DuckDB over a folder of tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("image_files", "image_registry", "attachment", "collectionobject", "collectingevent", "locality",
          "geography", "taxon", "determination", "agent", "label_records", "field_patches")


def run_sql(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    a = sorted((tuple(_norm(v) for v in r) for r in left), key=key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=key)
    return a == b
