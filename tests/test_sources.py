"""Folder listings, table versions and batch archives: written, read back and compared."""

import datetime as dt
import hashlib
import os
from curatorium.operators.listing import scan_files
from curatorium.sources.listing import read_folder_listing
from curatorium.sources.tables import Catalog


def test_folder_listing_round_trip(spark, tmp_path):
    root = tmp_path / "images"
    files = {"a/CAS000000001.jpg": b"\xff\xd8\xff\xe0jpegbytes", "a/b/CAS000000002.tif": b"II*\x00tiff",
             "c/notes.txt": b"hello"}
    for rel, data in files.items():
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(data)
    when = dt.datetime(2025, 1, 1)
    listing = read_folder_listing(spark, [str(root)], when, with_hashes=True)
    rows = {r.path: r for r in listing.collect()}
    assert set(rows) == {str(root / rel) for rel in files}
    for rel, data in files.items():
        r = rows[str(root / rel)]
        assert r.length == len(data) and r.md5 == hashlib.md5(data).hexdigest() and r.scanned_at == when
    scanned = scan_files(listing, [str(root) + "/"])
    assert scanned.count() == len(files)


def test_audit_log_is_one_tab_separated_file(spark, sf001, tmp_path):
    from curatorium.plans.freeform import write_audit_log

    out = str(tmp_path / "audit")
    rows = write_audit_log(Catalog(spark, sf001), out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines()
    assert lines[0].split("\t") == ["ids", "file_name", "id_source", "copyright_source", "copyright", "rejection", "path"]
    assert len(lines) - 1 == rows.count()


def test_archive_is_partitioned_by_batch(spark, sf001, tmp_path):
    from curatorium.operators import records as R

    cat = Catalog(spark, sf001)
    archived = R.archive_batch(R.distinct_lines(cat["label_records"]), cat["collectionobject"])
    out = str(tmp_path / "archive")
    R.write_archive(archived, out)
    assert all(d.startswith("source_file=") for d in os.listdir(out) if not d.startswith(("_", ".")))
    back = spark.read.parquet(out)
    assert back.count() == archived.count()
    assert back.filter("barcode_present").count() == archived.filter("barcode_present").count()
