"""A load applied to the catalog and run again adds nothing; the odd tables are used on purpose."""

import pytest

from curatorium.plans.freeform import import_iz_images
from curatorium.plans.images import import_botany_images, import_fish_images
from curatorium.sources.tables import Catalog


@pytest.mark.parametrize("load", [import_botany_images, import_fish_images], ids=["botany", "fish"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_second_image_load_adds_nothing(spark, request, folder, load):
    cat = Catalog(spark, request.getfixturevalue(folder))
    first = load(cat)
    assert first.result.count() > 0
    again = load(first.applied(cat))
    assert again.result.count() == 0


def test_free_form_rerun_finds_everything_processed(spark, sf001):
    cat = Catalog(spark, sf001)
    first = import_iz_images(cat)
    done = {r.path for r in first.result.filter("status = 'success' AND specimen_ids IS NOT NULL").collect()}
    again = import_iz_images(first.applied(cat)).result
    statuses = {r.path: r.status for r in again.collect()}
    assert done and all(statuses[p] == "already_processed" for p in done)


def test_new_ordinals_are_contiguous_per_specimen(spark, sf001):
    cat = Catalog(spark, sf001)
    result = import_botany_images(cat).result.collect()
    highest = {}
    for r in cat["attachment"].collect():
        if r.CollectionObjectID is not None and r.Ordinal is not None:
            highest[r.CollectionObjectID] = max(highest.get(r.CollectionObjectID, -1), r.Ordinal)
    by = {}
    for r in result:
        by.setdefault(r.CollectionObjectID, []).append((r.path, r.ordinal))
    for sid, items in by.items():
        items.sort()
        start = highest.get(sid, -1) + 1
        assert [o for _, o in items] == list(range(start, start + len(items)))


def test_second_record_load_adds_nothing(spark, sf001):
    from curatorium.plans.records import import_label_records

    cat = Catalog(spark, sf001)
    first = import_label_records(cat)
    n = first.result.count()
    assert n > 0 and first.inserts["collectionobject"].count() == n
    again = import_label_records(first.applied(cat))
    assert again.result.count() == 0 and again.inserts["collectionobject"].count() == 0


def test_undo_keeps_the_ledger_unless_catalog_rows_went(spark):
    import datetime as dt

    from curatorium.operators.maintenance import undone_ledger_rows

    # An invented ledger with one batch of agent 2.
    ledger = spark.createDataFrame(
        [("f.csv", 2, dt.datetime(2025, 1, 1, 11, 59, 45), dt.datetime(2025, 1, 1, 12, 10, 15))],
        "source_file string, CreatedByAgentID long, StartTimeStamp timestamp_ntz, EndTimeStamp timestamp_ntz")
    start, end = dt.datetime(2025, 1, 1, 12, 0), dt.datetime(2025, 1, 1, 12, 10)
    some = spark.createDataFrame([("collectionobject", 5)], "table_name string, row_id long")
    only_registry = spark.createDataFrame([("image_registry", 5)], "table_name string, row_id long")
    assert undone_ledger_rows(ledger, some, 2, start, end).count() == 1
    assert undone_ledger_rows(ledger, only_registry, 2, start, end).count() == 0
