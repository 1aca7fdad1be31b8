"""Taxonomy jobs: compose, check and resolve names, and grow or prune the tree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.operators import taxonomy as TX
from curatorium.operators import tree
from curatorium.operators.changes import Changes
from curatorium.plans import RUN_TIME
from curatorium.plans.records import KEY, LOADER, prepared
from curatorium.session import materialize
from curatorium.sources.tables import Catalog

# Window of the tree nodes the record loader added, for pruning; all time by default.
ALL_TIME = (dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1))


def composed(cat: Catalog) -> DataFrame:
    """Normalized lines with their composed names."""
    return TX.compose_taxon_names(prepared(cat))


def import_taxonomy(cat: Catalog, actor: int = LOADER, run_time: dt.datetime = RUN_TIME, strict: bool = False,
                    ignore_weak: bool = True) -> Changes:
    """Names-only load: drop rule violations and weak matches, apply name-service results, and add
    every missing lineage node once.  Result: (FullName, Name, RankID, parent_fullname, IsHybrid).

    `strict` fails on any rule violation instead of leaving those lines out; `ignore_weak=False`
    fails when a name matched the name service weakly instead of leaving it out.
    """
    recs = materialize(prepared(cat))
    violations = TX.validate_taxa(recs)
    if strict:
        TX.require_valid_taxa(violations)
    valid = recs.join(TX.violating_lines(recs).select(*KEY), KEY, "left_anti")
    names = materialize(TX.compose_taxon_names(valid))
    weak = TX.flag_weak_matches(names)
    if not ignore_weak:
        TX.require_no_weak_matches(weak)
    matched = materialize(TX.apply_name_matches(names, cat["taxon"]))
    weak_names = weak.select(F.col("fullname").alias("_w")).distinct()
    strong = matched.join(names.select(*KEY, F.col("fullname").alias("_orig")), KEY).join(
        weak_names, F.col("_orig") == F.col("_w"), "left_anti").drop("_orig")
    new = TX.insert_taxa(strong, cat["taxon"], actor, run_time)
    rows = TX.taxon_rows(new, cat["taxon"], actor, run_time)
    result = new.select("FullName", "Name", "RankID", "parent_fullname", "IsHybrid")
    return Changes(result=result, inserts={"taxon": rows}, reports={"violations": violations, "weak_matches": weak})


def run_import_taxonomy(spark: SparkSession, base: str) -> DataFrame:
    return import_taxonomy(Catalog(spark, base)).result


def run_compose_taxon_names(spark: SparkSession, base: str) -> DataFrame:
    return composed(Catalog(spark, base)).select(*KEY, "gen_spec", "first_intra", "fullname", "taxname", "hybrid_base")


def run_split_qualifiers(spark: SparkSession, base: str) -> DataFrame:
    return TX.split_qualifiers(prepared(Catalog(spark, base)), "Species").select(*KEY, "name", "qualifier")


def run_classify_ranks(spark: SparkSession, base: str) -> DataFrame:
    c = composed(Catalog(spark, base))
    rank, item, epithet = TX.classify_ranks(F.col("fullname"))
    return c.select(*KEY, "fullname", rank.alias("rank_id"), item.alias("item_id"), epithet.alias("epithet"))


def run_lookup_taxa(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return TX.lookup_taxa(composed(cat), cat["taxon"]).select(*KEY, "fullname", "TaxonID", "new_genus")


def run_lookup_hybrids(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return TX.lookup_hybrids(composed(cat), cat["taxon"])


def run_resolve_names(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return TX.resolve_names(composed(cat).select("fullname"), cat["taxon"])


def run_pick_best_matches(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return TX.pick_best_matches(composed(cat).select("fullname"), cat["taxon"])


def run_apply_name_matches(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return TX.apply_name_matches(composed(cat), cat["taxon"]).select(*KEY, "fullname", "TaxonID")


def run_flag_weak_matches(spark: SparkSession, base: str) -> DataFrame:
    return TX.flag_weak_matches(composed(Catalog(spark, base)))


def run_validate_taxa(spark: SparkSession, base: str) -> DataFrame:
    return TX.validate_taxa(prepared(Catalog(spark, base)))


def _looked_up(cat: Catalog) -> DataFrame:
    """Names with their taxon, and what a new taxon takes from its line; written once, as every lineage level reads it."""
    names = composed(cat).select(*KEY, "_Family", "_Genus", "gen_spec", "first_intra", "fullname", "taxname", "Hybrid",
                                 "matched_name_author", "overall_score")
    return TX.lookup_taxa(materialize(names), cat["taxon"])


def run_find_missing_taxa(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return TX.find_missing_taxa(_looked_up(cat), cat["taxon"])


def run_insert_taxa(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    new = TX.insert_taxa(_looked_up(cat), cat["taxon"], LOADER, RUN_TIME)
    return new.drop("_depth")


def run_index_distinct_names(spark: SparkSession, base: str) -> DataFrame:
    return TX.index_distinct_names(composed(Catalog(spark, base)))


def run_taxon_lineage(spark: SparkSession, base: str) -> DataFrame:
    return tree.taxon_lineage(Catalog(spark, base)["taxon"])


def prune_tree(taxon: DataFrame, agent_id: int = LOADER, start: dt.datetime = ALL_TIME[0],
               end: dt.datetime = ALL_TIME[1]) -> DataFrame:
    """Batch nodes (made by `agent_id` in [start, end]) with no descendant outside the batch."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    in_batch = (F.col("CreatedByAgentID") == agent_id) & F.col("TimestampCreated").between(lo, hi)
    return tree.prune_batch(taxon, in_batch)


def run_prune_tree(spark: SparkSession, base: str) -> DataFrame:
    return prune_tree(Catalog(spark, base)["taxon"])


# Reference SQL (DuckDB) for the lineage walk: follow ParentID up to 101 steps from every taxon.
TAXON_LINEAGE_SQL = """
WITH RECURSIVE walk(TaxonID, node, parent, step) AS (
    SELECT TaxonID, TaxonID, ParentID, 0 FROM taxon
    UNION ALL
    SELECT w.TaxonID, t.TaxonID, t.ParentID, w.step + 1 FROM walk w JOIN taxon t ON t.TaxonID = w.parent
    WHERE w.step <= 100)
SELECT w.TaxonID,
       CASE WHEN max(w.step) <= 100 THEN max(w.step) END::INT AS depth,
       CASE WHEN max(w.step) <= 100 THEN arg_max(w.node, w.step) END::BIGINT AS root_id,
       CASE WHEN max(w.step) <= 100 THEN string_agg(coalesce(t.FullName, ''), ' > ' ORDER BY w.step DESC) END AS path,
       (max(w.step) > 100 OR arg_max_null(w.parent, w.step) IS NOT NULL) AS broken
FROM walk w LEFT JOIN taxon t ON t.TaxonID = w.node
GROUP BY w.TaxonID
"""
