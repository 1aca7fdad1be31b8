"""The free-form collections' file analysis on made-up listings, sidecars and tags."""

import pytest

from curatorium.operators import freeform as FF

ROOT = "/data/iz/"
# (path, sidecar content, tags, when seen); all invented for these tests.
LISTING = [
    ("/data/iz/a/key.csv", b"CopyrightHolder,Museum\nremarks, first \nRemarks,second\nunknown,x\nCREATOR,Ann Bee\nIsPublic, True ", None, 1),
    ("/data/iz/a/decoder_ring.tsv", None, None, 1),
    ("/data/iz/a/b/key.csv", "Credit,René\nCopyrightHolder, \nremove,TRUE\nerase_exif_fields,true".encode("latin-1"), None, 1),
    ("/data/iz/a/CASIZ 123456.jpg", None, [("EXIF:Copyright", "Someone"), ("EXIF:CreateDate", "2001:02:03")], 1),
    ("/data/iz/a/CASIZ 123456.jpg", None, [("EXIF:Copyright", "Old"), ("EXIF:Copyright", " ÂSomeone else ")], 2),
    ("/data/iz/a/b/CASIZ 234567.JPG", None, None, 1),
    ("/data/iz/c/copyright Old/© Kim_2/CASIZ 345678.png", None, [("EXIF:Copyright", "Copyright"), ("IPTC:CopyrightNotice", "Unread")], 1),
    ("/data/iz/c/CASIZ 456789 © Lee .tif", None, None, 1),
    ("/data/iz/c/plain.dng", None, None, 1),
    ("/data/iz/c/.CASIZ 567890.jpg", None, None, 1),
    ("/data/iz/CRRF/CASIZ 678901.jpg", None, None, 1),
    ("/data/iz/c/CASIZ 789012.txt", None, None, 1),
    ("/data/iz/c/CASIZ 890123.jpg", None, None, 1),
    ("/data/iz/c/CASIZ 901234.jpg", None, None, 1),
    ("/data/botany/key.csv", b"Credit,elsewhere", None, 1),
]


def test_tags_name_a_holder(spark):
    rows = [(1, [("EXIF:Copyright", " ÂSomeone else ")]), (2, [("IPTC:CopyrightNotice", "abc")]), (3, [("EXIF:Copyright", "ab")]), (4, None)]
    tags = spark.createDataFrame(rows, "id int, tags array<struct<tag:string,value:string>>").selectExpr("id", "map_from_entries(tags) as tags")
    assert [r[0] for r in tags.orderBy("id").select(FF.copyright_from_tags(tags["tags"])).collect()] == ["Someone else", "abc", None, None]


def test_catalog_numbers_come_from_names_then_folders_then_tags(spark):
    files = spark.createDataFrame([("/x/CASIZ 111111/CASIZ 222222.jpg",), ("/x/CASIZ 111111/CASIZ 333333/n.jpg",), ("/x/n.jpg",), ("/x/m.jpg",)], "path string")
    tags = spark.createDataFrame([("/x/n.jpg", {"XMP:Title": "CASIZ 555555", "IPTC:Keywords": "CASIZ 444444", "EXIF:Make": "CASIZ 666666"})],
                                 "path string, tags map<string,string>")
    assert {r.path: (r.ids, r.source) for r in FF.resolve_catalog_ids(files, tags).collect()} == {
        "/x/CASIZ 111111/CASIZ 222222.jpg": ([222222], "Filename"), "/x/CASIZ 111111/CASIZ 333333/n.jpg": ([111111, 333333], "Directory"),
        "/x/n.jpg": ([444444], "EXIF"), "/x/m.jpg": (None, None)}


def test_creator_names_are_not_gathered_by_their_length(spark):
    # Invented people; one is named exactly, one with a typing error, one not at all.
    agents = spark.createDataFrame([(1, "Annabel", "Marchetti"), (2, "Annabell", "Marchetto"), (3, "Bo", "Lindqvist")],
                                   "AgentID long, FirstName string, LastName string")
    names = spark.createDataFrame([("Annabel Marchetti",), ("Bo Lindquist",), ("Cy Abbot",), ("Annabel",)], "name string")
    found = FF.fuzzy_match_agents(names, agents)
    assert "hashpartitioning(_len" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.name: r.AgentID for r in found.collect()} == {"Annabel Marchetti": 1, "Bo Lindquist": 3, "Cy Abbot": None, "Annabel": None}
