"""Text exports give back every value, and damaged ones are refused."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from curatorium.schemas import SCHEMAS
from curatorium.sources.exports import DamagedExport, read_export, write_export


def localities(spark):
    """Invented rows with awkward values."""
    texts = [None, "", "NULL", "\\N", 'a "quoted", text\\', " \ttwo\nlines\r\n ", "é 中 🙂   \x01", "null"]
    detail = (5, "T1", None, "", Decimal("12345678901234567.89"), None, 10, "x")
    rows = [(2**62 + k, k, text, text, None, None, None, 0.1 + 0.2, -1e-300, None, None, None, None, None, None, None, text,
             detail if k % 2 else None, dt.datetime(2020, 1, 1, 1, 2, 3, 45 + k), None, None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMAS["locality"])


def test_damaged_exports_are_refused(spark, tmp_path):
    folder = tmp_path / "export"
    write_export({"locality": localities(spark).coalesce(1)}, str(folder))
    with pytest.raises(DamagedExport):
        read_export(spark, str(folder), "agent")
    part = next(Path(folder / "locality").glob("part-*"))
    lines = part.read_text().splitlines(keepends=True)
    checksum = part.with_name(f".{part.name}.crc")
    checksum.unlink()
    part.write_text("".join(lines[:-1] + [lines[-1][:40] + "\n"]))  # the last line is cut short
    with pytest.raises(Exception, match="MALFORMED"):
        read_export(spark, str(folder), "locality").collect()
    part.write_text("".join(lines[:-1]))
    with pytest.raises(DamagedExport):
        read_export(spark, str(folder), "locality")
