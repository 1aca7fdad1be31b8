"""Name composition, rank classification and tree lookups on small invented rows."""

from pyspark.sql import functions as F

from curatorium.operators import records as R
from curatorium.operators import taxonomy as TX
from curatorium.schemas import SCHEMAS

COLS = ("Family", "Genus", "Species", "Rank1", "Epithet1", "Rank2", "Epithet2", "Hybrid")


def records(spark, rows):
    # Invented taxon columns of a transcription batch.
    data = [dict(zip(COLS, r)) for r in rows]
    df = spark.createDataFrame(
        [tuple([f"f{i}.csv", i] + [d.get(c) for c in SCHEMAS["label_records"].fieldNames()[2:]])
         for i, d in enumerate(data)], SCHEMAS["label_records"])
    return R.normalize_values(df)


def test_hybrid_names_are_cut_to_their_parent(spark):
    rows = [
        ("Fagaceae", "Quercus", "alba x rubra", None, None, None, None, "True"),
        ("Rosaceae", "Rosa", "canina", "var.", "x alba", None, None, "t"),
        ("Salicaceae", "Salix", None, None, None, None, None, "TRUE"),
        ("Rosaceae", "Rosa", "canina", "subsp.", "a", "var.", "x b", "true"),
        ("Rosaceae", "Rosa", "canina", None, "dumalis", None, None, "False"),
        ("Rosaceae", "Rosa", "cf. canina", None, None, None, None, None),
    ]
    got = TX.compose_taxon_names(records(spark, rows)).orderBy("line_no").select(
        "fullname", "hybrid_base", "gen_spec", "first_intra", "taxname").collect()
    assert [tuple(r) for r in got] == [
        ("Quercus", "Quercus alba x rubra", "Quercus alba x rubra", "Quercus alba x rubra", "alba x rubra"),
        ("Rosa canina", "Rosa canina var. x alba", "Rosa canina", "Rosa canina var. x alba", "x alba"),
        ("Salix", "Salix", "Salix", "Salix", "Salix"),
        ("Rosa canina subsp. a", "Rosa canina subsp. a var. x b", "Rosa canina", "Rosa canina subsp. a", "x b"),
        ("Rosa canina subsp. dumalis", None, "Rosa canina", "Rosa canina subsp. dumalis", "dumalis"),
        ("Rosa cf. canina", None, "Rosa cf. canina", "Rosa cf. canina", "canina"),
    ]


def test_rank_classes(spark):
    names = ["Rosaceae", "Rosa", "Rosa canina", "Rosa canina subsp. a", "Rosa canina subsp. a var. b",
             "Rosa canina f. alba", "Rosa canina subf. x", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rank, item, epithet = TX.classify_ranks(F.col("n"))
    got = [tuple(r) for r in df.select(rank, item, epithet).collect()]
    assert got == [(140, 11, None), (180, 12, None), (220, 13, "canina"), (230, 14, "a"), (240, 15, "b"),
                   (260, 17, "alba"), (270, 21, "x"), (None, None, None)]


def test_lookup_swaps_rank_and_falls_back_to_family(spark):
    # An invented three-node tree.
    taxon = spark.createDataFrame([(1, "Rosaceae"), (2, "Rosa"), (3, "Rosa canina var. dumalis")],
                                  "TaxonID long, FullName string")
    rows = [("Rosaceae", "Rosa", "canina", "subsp.", "dumalis", None, None, None),
            ("Rosaceae", None, None, None, None, None, None, None),
            ("Rosaceae", "Nova", "gen", None, None, None, None, None),
            ("Rosaceae", "Rosa", "nova", None, None, None, None, None)]
    composed = TX.compose_taxon_names(records(spark, rows))
    got = TX.lookup_taxa(composed, taxon).orderBy("line_no").select("TaxonID", "new_genus").collect()
    assert [tuple(r) for r in got] == [(3, False), (1, False), (None, True), (None, False)]


def test_header_variants_become_standard_columns(spark):
    # An invented names-only batch with irregular headers and no catalog numbers.
    df = spark.createDataFrame([(1, "Rosaceae", "Rosa", "canina", "var.", "alba", "YES"),
                                (2, "Pinaceae", "Pinus", None, None, None, "n")],
                               "pos long, FAMILY string, genus string, Species string, `Rank 1` string, "
                               "epithet1 string, isHybrid string")
    out = TX.normalize_columns(df, order=["pos"]).orderBy("pos")
    cols = set(out.columns)
    assert {"Family", "Genus", "Species", "qualifier", "Rank1", "Epithet1", "Rank2", "Epithet2", "Hybrid",
            "CatalogNumber", "CSV_batch"} <= cols
    rows = out.select("Family", "Rank1", "Epithet1", "Rank2", "Hybrid", "CatalogNumber", "CSV_batch").collect()
    assert [tuple(r) for r in rows] == [("Rosaceae", "var.", "alba", "", True, "000000000", "batch_1"),
                                        ("Pinaceae", None, None, "", False, "000000001", "batch_1")]


def test_strict_names_load_fails_on_violations_and_weak_matches(spark, sf001):
    import pytest

    from curatorium.plans.taxonomy import import_taxonomy
    from curatorium.sources.tables import Catalog

    cat = Catalog(spark, sf001)
    assert import_taxonomy(cat).result.count() >= 0
    weak = TX.flag_weak_matches(TX.compose_taxon_names(R.normalize_values(R.distinct_lines(cat["label_records"]))))
    if weak.count():
        with pytest.raises(TX.WeakMatches):
            import_taxonomy(cat, ignore_weak=False)
    violations = TX.validate_taxa(R.normalize_values(R.distinct_lines(cat["label_records"])))
    if violations.count():
        with pytest.raises(TX.TaxonRuleViolations):
            import_taxonomy(cat, strict=True)


def test_a_hybrid_hangs_below_its_parents(spark):
    """Invented names; a hybrid's own name is cut back to its parent, so it repeats one further up."""
    lines = spark.createDataFrame(
        [("F", "Nova", "Nova alba", "Nova alba var. x rubra", "Nova alba"), ("F", "Novus", "Novus x albus", "Novus x albus", "Novus"),
         ("F", "Nova", None, None, None)], "_Family string, _Genus string, gen_spec string, first_intra string, fullname string")
    rows = {(r.node, r.level, r.depth, r.parent_name) for r in TX.lineage(lines).collect()}
    assert rows == {("Nova", "genus", 0, "F"), ("Nova alba", "full", 1, "Nova"), ("Nova alba var. x rubra", "first_intra", 2, "Nova alba"),
                    ("Novus", "full", 0, "F"), ("Novus x albus", "first_intra", 1, "Novus")}


def test_hybrids_keep_their_name_whatever_the_name_service_says(spark, sf001):
    from curatorium.sources.tables import Catalog

    names = spark.createDataFrame(
        [(h, "Nova alba subsp. rubra", "Nova alba subsp. rubens", "1.0", True, "Nova alba subsp. rubra", "F") for h in (True, False)],
        "Hybrid boolean, fullname string, name_matched string, overall_score string, rank1_defaulted boolean, hybrid_base string, _Family string")
    found = {r.Hybrid: r.fullname for r in TX.apply_name_matches(names, Catalog(spark, sf001)["taxon"]).collect()}
    assert found == {True: "Nova alba subsp. rubra", False: "Nova alba var. rubens"}


def test_names_pick_their_match_without_sorting_all_pairs(spark):
    taxa = spark.createDataFrame(
        [(1, "Rosa canina", "L."), (2, "Rosa gallica", None), (3, "Quercus alba", "Mill."), (4, "Rosa canine", None)],
        "TaxonID long, FullName string, Author string")
    names = spark.createDataFrame([("Rosa caninu",), ("Quercus albo",), ("Zzz",), (None,)], "fullname string")
    best = TX.best_matches(names, taxa)
    assert "SortAggregate" not in best._jdf.queryExecution().executedPlan().toString()
    found = {r.fullname: (r.name_matched, r.author, r.score) for r in best.collect()}
    assert found == {"Rosa caninu": ("Rosa canina", "L.", 0.9091), "Quercus albo": ("Quercus alba", "Mill.", 0.9167),
                     "Zzz": ("Quercus alba", "Mill.", 0.0)}
