"""Curators' reports on small hand-made catalogs."""

from __future__ import annotations

import datetime as dt
import re

from curatorium.operators import curation as C
from curatorium.operators import maintenance as M
from curatorium.plans import curation as plans

DETERMINATION = "DeterminationID bigint, CollectionObjectID bigint, TaxonID bigint, PreferredTaxonID bigint, IsCurrent boolean"
TAXON = "TaxonID bigint, ParentID bigint, FullName string, RankID int, RedactLocality boolean"
SPECIMEN = "CollectionObjectID bigint, CollectionID bigint, CatalogNumber string, CollectingEventID bigint, YesNo1 boolean, YesNo2 boolean"
EVENT = "CollectingEventID bigint, LocalityID bigint, StartDate date, collectors array<struct<AgentID bigint, OrderNumber int, IsPrimary boolean>>"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_changed_images_follow_the_newest_listing(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2)]
    registry = spark.createDataFrame(
        [(1, "/a.jpg", "AA"), (2, "/B.jpg", "aa"), (3, "/gone.jpg", "aa"), (4, None, "aa"), (5, "/a.jpg", None), (6, "/n.jpg", "aa")],
        "id bigint, original_path string, orig_md5 string")
    files = spark.createDataFrame(
        [("/a.jpg", day[0], "bb"), ("/A.jpg", day[1], "aa"), ("/a.jpg", day[1], "ab"), ("/b.jpg", day[0], "cc"), ("/n.jpg", day[0], None)],
        "path string, scanned_at timestamp, md5 string")
    assert rows(C.find_changed_images(registry, files)) == [
        (1, "/a.jpg", "unchanged", "aa"), (2, "/B.jpg", "changed", "cc"), (3, "/gone.jpg", "missing", None),
        (4, None, "missing", None), (5, "/a.jpg", "unknown", "aa"), (6, "/n.jpg", "unknown", None)]


def test_duplicate_agents_are_chained_by_single_letters(spark):
    agents = spark.createDataFrame(
        [(10, "Ann", None, "Smith"), (11, " ann", "", "Smyth"), (12, "Ann", " ", "Smyths"), (13, "Ann", "B", "Smith"),
         (14, "", None, "Smith"), (15, "Bo", None, "Lee"), (16, "bo", None, "LEE "), (17, "Bo", None, "Leeds"), (18, "Ann", None, None)],
        "AgentID bigint, FirstName string, MiddleInitial string, LastName string")
    events = spark.createDataFrame(
        [(1, None, None, [(10, 1, True), (10, 2, False), (16, 3, False)]), (2, None, None, [(10, 1, True)]), (3, None, None, None)], EVENT)
    assert rows(C.find_duplicate_agents(agents, events)) == [(10, 10, 2), (11, 10, 0), (12, 10, 0), (15, 15, 0), (16, 15, 1)]


def test_duplicate_agents_equal_a_comparison_of_all_pairs(spark, sf001):
    def plain(x):
        return (x or "").strip().lower()

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
        return len(b) - len(a) <= 1 and (a[same:] == b[same + 1:] or a[same + 1:] == b[same + 1:])

    people = [(r.AgentID, plain(r.FirstName), plain(r.MiddleInitial), plain(r.LastName))
              for r in spark.read.parquet(f"{sf001}/agent.parquet").collect()]
    people = [p for p in people if p[1] and p[3]]
    alike = {p[0]: {q[0] for q in people if p[1:3] == q[1:3] and near(p[3], q[3])} for p in people}
    expected = set()
    for start in alike:
        group, todo = {start}, [start]
        while todo:
            new = alike[todo.pop()] - group
            group |= new
            todo += new
        if len(group) > 1:
            expected.add((start, min(group)))
    assert {(r.AgentID, r.keep_id) for r in plans.run_find_duplicate_agents(spark, sf001).collect()} == expected


def test_zoology_sync_uses_the_rule_of_the_registry_and_settles(spark):
    registry = spark.createDataFrame(
        [(1, "iz", "a", None), (2, "IZ", "b", True), (3, "Ichthyology", "c", False), (4, "Ichthyology", "none", True),
         (5, "Botany", "a", None), (6, "IZ", "d", None)], "id bigint, collection string, internal_filename string, redacted boolean")
    attachments = spark.createDataFrame([("a", 1, None), ("b", 2, True), ("c", 3, True), ("d", 2, False), ("none", 99, False)],
                                        "AttachmentLocation string, CollectionObjectID bigint, IsPublic boolean")
    specimens = spark.createDataFrame([(1, 6, "1", 1, True, None), (2, 6, "2", 2, None, True), (3, 5, "3", 3, None, None)], SPECIMEN)
    determinations = spark.createDataFrame([(1, 3, None, 7, True), (2, 2, 7, None, True)], DETERMINATION)
    taxa = spark.createDataFrame([(7, None, "Rara avis", 220, True)], TAXON)
    changes, unlinked = C.sync_zoology_redaction(registry, attachments, specimens, determinations, taxa)
    assert rows(changes) == [(1, "IZ", "a", False, True), (2, "IZ", "b", True, False), (3, "Ichthyology", "c", False, True), (6, "IZ", "d", False, True)]
    assert rows(unlinked) == [(4, "Ichthyology", "none")]
    again, _ = C.sync_zoology_redaction(C.with_new_flags(registry, changes), attachments, specimens, determinations, taxa)
    assert again.isEmpty()


def test_exported_specimens_withhold_redacted_places(spark):
    day = dt.date(2020, 5, 1)
    tables = {
        "collectionobject": spark.createDataFrame(
            [(1, 4, "001", 1, None, None), (2, 5, "002", 2, None, True), (3, 9, "003", None, True, True)], SPECIMEN),
        "collectingevent": spark.createDataFrame(
            [(1, 1, day, [(2, None, None), (1, 2, None), (3, 1, None), (3, 5, None), (4, 0, None), (99, 0, None)]), (2, 1, day, [])], EVENT),
        "locality": spark.createDataFrame([(1, 5, "Creek", 1.5, 2.5)],
                                          "LocalityID bigint, GeographyID bigint, LocalityName string, Latitude1 double, Longitude1 double"),
        "geography": spark.createDataFrame([(5, "Marin, California")], "GeographyID bigint, FullName string"),
        "determination": spark.createDataFrame([(9, 1, 1, None, True), (8, 1, 3, None, True), (1, 1, 1, None, False)], DETERMINATION),
        "taxon": spark.createDataFrame([(1, None, "Rosaceae", 140, None), (2, 1, "Rosa", 180, None), (3, 2, "Rosa alba", 220, None)], TAXON),
        "agent": spark.createDataFrame([(1, " Lee "), (2, "Moss"), (3, "Abe"), (4, " ")], "AgentID bigint, LastName string"),
        "attachment": spark.createDataFrame([(1, None), (1, True), (1, False), (2, True), (None, True)], "CollectionObjectID bigint, IsPublic boolean"),
    }
    assert rows(C.export_specimens(tables)) == [
        (1, 4, "001", "Rosa alba", "Rosaceae", "Marin, California", "Creek", 1.5, 2.5, day, "Abe; Lee; Moss", 2, False),
        (2, 5, "002", None, None, "Marin, California", None, None, None, day, None, 0, True),
        (3, 9, "003", None, None, None, None, None, None, None, None, 0, False)]


def test_related_attachments_are_found_without_shuffling_pairs(spark):
    registry = spark.createDataFrame([(1, "a.jpg", "CAS00012_2.jpg"), (2, "b.jpg", "scan.jpg"), (3, "c.jpg", "77-0.jpg"), (4, "d.jpg", "12.jpg")],
                                     "id long, internal_filename string, original_filename string")
    attachment = spark.createDataFrame([(10, "d.jpg", "/x/9/CAS00012 2.tif"), (11, "e.jpg", "/x/2/7.tif"), (12, "f.jpg", "/x/0_2_2.tif")],
                                       "AttachmentID long, AttachmentLocation string, OrigFilename string")
    found = M.find_related_attachments(attachment, registry)
    assert not re.search(r"keys?=\[id#\d+L?, AttachmentID", found._jdf.queryExecution().executedPlan().toString())
    assert {tuple(r) for r in found.collect()} == {(1, 10, "00012"), (1, 12, "2"), (3, 12, "0")}
    assert found.count() == 3


def test_texts_of_related_attachments_are_made_from_few_pairs(spark, monkeypatch):
    pairs, find = [], M.find_related_attachments
    monkeypatch.setattr(M, "find_related_attachments", lambda *tables: pairs.append(find(*tables)) or pairs[-1])
    images = [(k, f"r{k}.jpg", f"CAS{k:05}_2.jpg", None) for k in range(700)]
    images += [(700, "r700.jpg", "scan.jpg", None), (701, None, "2.jpg", None), (702, "a1.jpg", "2.jpg", None), (703, "r703.jpg", "8.jpg", None)]
    registry = spark.createDataFrame(images, "id long, internal_filename string, original_filename string, original_path string")
    attachment = spark.createDataFrame([(k, f"a{k}.jpg", f"/x/{k}/CAS{k:05}_{k % 3}.tif", 1) for k in range(1, 60)],
                                       "AttachmentID long, AttachmentLocation string, OrigFilename string, CollectionObjectID long")
    broken, _ = M.repair_incomplete_attachments(attachment, registry)
    found = {r.row_id: r.related for r in broken.where("kind = 'registry_only'").collect()}
    twos = set(range(2, 60, 3))
    related = {k: twos | {k} if 0 < k < 60 else twos for k in range(700)}
    assert found == {k: ",".join(map(str, sorted(ids))) for k, ids in related.items()} | {700: None, 701: None, 703: None}
    assert sum(p.count() for p in pairs) == len(twos) + 59
