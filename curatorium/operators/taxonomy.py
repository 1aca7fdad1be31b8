"""Scientific names: compose them from record columns, classify ranks, look them up in the tree,
resolve unknown ones against a checklist by similarity, and grow the tree with missing nodes.

Work is done once per distinct name wherever a name repeats across records, then joined back.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from curatorium.functions import text as X
from curatorium.functions.edit_distance import nearest
from curatorium.operators.numbering import assign_ids, number_rows, table_max
from curatorium.session import materialize

RECORD_KEY = ("source_file", "line_no")

# Rank markers with their rank id and tree item id; the highest rank present wins.
RANK_MARKERS = (("subsp.", 230, 14), ("var.", 240, 15), ("subvar.", 250, 16), ("f.", 260, 17), ("subf.", 270, 21))
FAMILY_RANK, GENUS_RANK, SPECIES_RANK = (140, 11), (180, 12), (220, 13)
HYBRID_MARKERS = ("var.", "subsp.", "f.", "subf.")
CONFIDENT_SCORE = 0.99
AUTHOR_SCORE = 0.90


def compose_taxon_names(records: DataFrame) -> DataFrame:
    """Add trimmed name parts and gen_spec, first_intra, fullname, taxname, hybrid_base.

    Expects normalized records.  A missing Rank1 next to an Epithet1 becomes 'subsp.'
    (`rank1_defaulted` says so).  Hybrid names are cut back to their parent as the rank rules say,
    keeping the whole name in hybrid_base.
    """
    parts = {c: X.blank_to_null(c) for c in ("Family", "Genus", "Species", "Rank1", "Epithet1", "Rank2", "Epithet2")}
    df = records.select("*", *[v.alias(f"_{k}") for k, v in parts.items()])
    defaulted = F.col("_Epithet1").isNotNull() & F.col("_Rank1").isNull()
    df = df.withColumn("rank1_defaulted", defaulted).withColumn(
        "_Rank1", F.when(defaulted, F.lit("subsp.")).otherwise(F.col("_Rank1")))
    gen_spec = X.join_nonnull("_Genus", "_Species")
    first_intra = X.join_nonnull("_Genus", "_Species", "_Rank1", "_Epithet1")
    full = X.join_nonnull("_Genus", "_Species", "_Rank1", "_Epithet1", "_Rank2", "_Epithet2")
    taxname = X.strip_qualifiers(F.coalesce("_Epithet2", "_Epithet1", "_Species", "_Genus"))
    df = df.select("*", gen_spec.alias("gen_spec"), first_intra.alias("first_intra"), full.alias("_full"),
                   F.when(taxname != "", taxname).alias("taxname"))
    words = X.tokens(X.strip_qualifiers("_full"))
    marked = F.arrays_overlap(words, F.array(*map(F.lit, HYBRID_MARKERS)))
    second_rank = F.col("_Rank2").isNotNull()
    below_species = F.coalesce("_Rank1", "_Epithet1", "_Epithet2").isNotNull()
    # How many words of its name lead a hybrid to its parent; null where the rules name none.
    kept = (F.when(marked, F.when(second_rank, 4).otherwise(2))
            .when(~second_rank & ~below_species & F.col("_Genus").isNotNull(), F.when(F.col("_Species").isNotNull(), 1).otherwise(F.size(words))))
    cut = F.array_join(F.slice(words, 1, kept), " ")
    hybrid = F.coalesce(F.col("Hybrid").cast("boolean"), F.lit(False))
    df = df.withColumn("hybrid_base", F.when(hybrid & kept.isNotNull(), F.col("_full")))
    df = df.withColumn("fullname", F.when(F.col("hybrid_base").isNotNull(), cut).otherwise(F.col("_full")))
    return df.drop("_full")


def classify_ranks(name: Column) -> tuple[Column, Column, Column]:
    """(rank_id, item_id, epithet) of a composed name, from its rank markers."""
    toks = X.tokens(name)
    n = F.size(toks)
    rank = item = marker = None
    for m, r, i in RANK_MARKERS:
        present = F.array_contains(toks, m)
        rank = F.when(present, F.lit(r)) if rank is None else F.when(present, F.lit(r)).otherwise(rank)
        item = F.when(present, F.lit(i)) if item is None else F.when(present, F.lit(i)).otherwise(item)
        marker = F.when(present, F.lit(m)) if marker is None else F.when(present, F.lit(m)).otherwise(marker)
    last_pos = n - F.array_position(F.reverse(toks), marker) + 1
    after = F.array_join(F.slice(toks, (last_pos + 1).cast("int"), F.greatest(n - last_pos, F.lit(1)).cast("int")), " ")
    after = F.when(last_pos < n, after)
    single = n == 1
    family = single & F.coalesce(F.get(toks, 0).endswith("aceae"), F.lit(False))
    species_epithet = F.when(n > 1, F.array_join(F.slice(toks, 2, F.greatest(n - 1, F.lit(1))), " "))
    rank_id = (F.when(marker.isNotNull(), rank).when(family, F.lit(FAMILY_RANK[0]))
               .when(single, F.lit(GENUS_RANK[0])).when(n > 1, F.lit(SPECIES_RANK[0])))
    item_id = (F.when(marker.isNotNull(), item).when(family, F.lit(FAMILY_RANK[1]))
               .when(single, F.lit(GENUS_RANK[1])).when(n > 1, F.lit(SPECIES_RANK[1])))
    epithet = F.when(marker.isNotNull(), after).when(n > 1, species_epithet)
    return rank_id.cast("int"), item_id.cast("int"), epithet


def split_qualifiers(df: DataFrame, column: str = "Species") -> DataFrame:
    """Add `name` (qualifiers removed) and `qualifier` (the last of cf., aff., vel aff., sec. present)."""
    return df.withColumn("name", F.when(F.col(column).isNotNull(), X.strip_qualifiers(column))).withColumn(
        "qualifier", X.qualifier_of(column))


def taxa_by_name(taxon: DataFrame) -> DataFrame:
    """(_lname, _tid): the lowest TaxonID of each lower-cased FullName."""
    return (taxon.filter(F.col("FullName").isNotNull())
            .groupBy(F.lower("FullName").alias("_lname")).agg(F.min("TaxonID").alias("_tid")))


def _swap_rank(name: Column) -> Column:
    return (F.when(name.contains(" subsp. "), F.replace(name, F.lit(" subsp. "), F.lit(" var. ")))
            .when(name.contains(" var. "), F.replace(name, F.lit(" var. "), F.lit(" subsp. "))))


def lookup_taxa(df: DataFrame, taxon: DataFrame, name_col: str = "fullname", family_col: str = "_Family") -> DataFrame:
    """Add TaxonID and new_genus: the name, else its subsp./var. swap, else (empty name) the family."""
    names = taxa_by_name(taxon)
    name = F.col(name_col)
    probe = F.lower(F.when(name.isNotNull() & (name != ""), name).otherwise(F.col(family_col)))
    out = df.withColumn("_p1", probe).withColumn("_p2", F.lower(_swap_rank(name))).withColumn(
        "_p3", F.lower(F.get(X.tokens(name), 0)))
    for i in (1, 2, 3):
        n = names.select(F.col("_lname").alias(f"_n{i}"), F.col("_tid").alias(f"_t{i}"))
        out = out.join(n, out[f"_p{i}"] == n[f"_n{i}"], "left").drop(f"_n{i}")
    found = F.coalesce("_t1", "_t2")
    new_genus = name.isNotNull() & found.isNull() & F.col("_t3").isNull()
    return out.withColumn("TaxonID", found.cast("bigint")).withColumn(
        "new_genus", F.coalesce(new_genus, F.lit(False))).drop("_p1", "_p2", "_p3", "_t1", "_t2", "_t3")


def _grams(text: Column) -> Column:
    """Distinct strings of three characters in a text; a shorter text is its own."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda k: F.substr(text, k, F.lit(3))))


def holding_all(patterns: DataFrame, taxa: DataFrame) -> DataFrame:
    """(_g, _ep, TaxonID): the lowest taxon of genus `_g` whose name `_ln` contains every token of `_ep`.

    An index of the names' trigrams (and, for short tokens, of single characters and pairs) gives the
    candidates: those that hold the pattern's rarest one within the genus.  Only they are searched.
    """
    patterns = patterns.select("_g", "_ep").distinct()
    wanted = patterns.select("_g", "_ep", F.explode(F.array_distinct(F.flatten(F.transform("_ep", _grams)))).alias("_gram"))
    starts = F.sequence(F.lit(1), F.length("_ln"))
    grams = F.array_distinct(F.flatten(F.transform(starts, lambda k: F.array(*[F.substr("_ln", k, F.lit(n)) for n in (1, 2, 3)]))))
    index = taxa.filter(F.length("_ln") > 0).select("TaxonID", "_ln", F.col("_tg").alias("_g"), F.explode(grams).alias("_gram"))
    index = index.join(wanted.select("_g", "_gram").distinct(), ["_g", "_gram"], "left_semi")
    held = index.groupBy("_g", "_gram").agg(F.count(F.lit(1)).alias("_n"))
    # A gram that no name of the genus holds counts 0 and leaves the pattern without candidates.
    rarest = (wanted.join(held, ["_g", "_gram"], "left").groupBy("_g", "_ep")
              .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("_n"), "_gram"))["_gram"].alias("_gram")))
    found = rarest.join(index, ["_g", "_gram"]).filter(F.forall("_ep", lambda t: F.col("_ln").contains(t)))
    return found.groupBy("_g", "_ep").agg(F.min("TaxonID").alias("TaxonID"))


def lookup_hybrids(composed: DataFrame, taxon: DataFrame) -> DataFrame:
    """TaxonID of each Hybrid record: three-token epithets ('a x b') match a taxon of the same genus
    holding all three tokens in any order; one or two tokens must equal the full name."""
    hyb = composed.filter(F.coalesce(F.col("Hybrid").cast("boolean"), F.lit(False)))
    toks = X.tokens("hybrid_base")
    ep = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(1)))
    hyb = hyb.select(*RECORD_KEY, F.lower(F.col("_Genus")).alias("_g"),
                     F.when(F.size(toks) > 1, F.transform(ep, lambda t: F.lower(t))).alias("_ep"))
    tx = taxon.filter(F.col("FullName").isNotNull()).select(
        "TaxonID", F.lower("FullName").alias("_ln"), F.lower(F.get(X.tokens("FullName"), 0)).alias("_tg"))
    three = holding_all(hyb.filter(F.size("_ep") == 3), tx)
    few = hyb.filter(F.size("_ep").isin(1, 2)).select("_g", "_ep").distinct()
    few = few.join(tx, F.concat_ws(" ", "_g", F.array_join("_ep", " ")) == tx["_ln"]).groupBy("_g", "_ep").agg(F.min("TaxonID").alias("TaxonID"))
    return hyb.join(three.unionByName(few), ["_g", "_ep"], "left").select(*RECORD_KEY, F.col("TaxonID").cast("bigint"))


def checklist_of(taxon: DataFrame) -> DataFrame:
    """The checklist a name resolves against: distinct FullName with the Author of its lowest id."""
    return (taxon.filter(F.col("FullName").isNotNull())
            .groupBy("FullName").agg(F.min_by("Author", "TaxonID").alias("author"))
            .select(F.col("FullName").alias("name_matched"), "author",
                    F.lower("FullName").alias("_lc"), F.length(F.lower("FullName")).alias("_len")))


KEY_SCALE = 2 ** 31  # scores of names up to 46,000 characters stay apart at this scale
CHUNK = 1_000  # names that are compared at once with the checklist entries of one length


def _nearest_entries(names: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    found = names[["fullname", "_ql", "_len"]]
    if found.empty or entries.empty:
        return found.head(0).assign(_rank=0, _distance=0)
    entries = entries.sort_values("_rank")
    distance, place = nearest(names["_q"].tolist(), entries["_lc"].tolist())
    return found.assign(_rank=entries["_rank"].to_numpy()[place], _distance=distance)


def nearest_by_length(names: DataFrame, entries: DataFrame) -> DataFrame:
    """(fullname, _ql, _len, _rank, _distance): each name's nearest checklist entry of every length, the first on ties.

    Chunks of names meet the entries of one length in a co-group.  They are few bytes but much work, so a fixed
    number of partitions keeps them spread.
    """
    chunks = names.count() // CHUNK + 1
    spread = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lengths = [r["_len"] for r in entries.select("_len").distinct().collect()]
    keys = ["_chunk", "_len"]
    probe = names.select("fullname", "_q", "_ql", F.pmod(F.xxhash64("fullname"), F.lit(chunks)).cast("int").alias("_chunk"),
                         F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("_len"))
    copies = entries.select("_rank", "_lc", "_len", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_chunk"))
    return probe.repartition(spread, *keys).groupBy(*keys).cogroup(copies.repartition(spread, *keys).groupBy(*keys)).applyInPandas(
        _nearest_entries, "fullname string, _ql int, _len int, _rank long, _distance long")


def _score(distance: Column, length: Column, other: Column) -> Column:
    return 1 - distance / F.greatest(length, other, F.lit(1))


def _ordered(score: Column) -> Column:
    """A score as the high part of a whole-number key; numbers aggregate without sorting the pairs."""
    return F.floor(score * KEY_SCALE).cast("bigint") * KEY_SCALE


def best_matches(names: DataFrame, taxon: DataFrame) -> DataFrame:
    """(fullname, name_matched, author, score): the highest-scoring checklist name for each name.

    score = 1 - levenshtein / longer length on lower-cased text; ties go to the smaller name.  Every name is
    compared with every entry, many at a time.
    """
    checklist = materialize(number_rows(checklist_of(taxon), [], ["name_matched"], "_rank"))
    n = materialize(names.select("fullname").filter(F.col("fullname").isNotNull()).distinct().select(
        "fullname", F.lower("fullname").alias("_q"), F.length(F.lower("fullname")).alias("_ql")))
    distance = F.levenshtein("_q", "_lc")
    best = nearest_by_length(n, checklist).groupBy("fullname").agg(
        F.max(_ordered(_score(F.col("_distance"), F.col("_ql"), F.col("_len"))) + (KEY_SCALE - 1 - F.col("_rank"))).alias("_key"))
    best = best.select("fullname", (KEY_SCALE - 1 - F.col("_key") % KEY_SCALE).alias("_rank")).join(checklist, "_rank")
    return n.select("fullname", "_q", "_ql").join(best, "fullname", "left").select(
        "fullname", "name_matched", "author",
        F.round(F.coalesce(_score(distance, F.col("_ql"), F.col("_len")), F.lit(0.0)), 4).cast("double").alias("score"))


def unmatched_terms(name: Column, matched: Column) -> Column:
    mt = F.transform(X.tokens(matched), lambda t: F.lower(t))
    return F.array_join(F.filter(X.tokens(name), lambda t: ~F.array_contains(mt, F.lower(t))), " ")


def resolve_names(names: DataFrame, taxon: DataFrame) -> DataFrame:
    """Resolve distinct names without an exact checklist match (case ignored) by similarity."""
    exact = taxa_by_name(taxon).select(F.col("_lname"))
    todo = names.select("fullname").filter(F.col("fullname").isNotNull()).distinct()
    todo = todo.join(exact, F.lower(todo["fullname"]) == exact["_lname"], "left_anti")
    best = best_matches(todo, taxon)
    return best.select("fullname", "name_matched", "author",
                       unmatched_terms(F.col("fullname"), F.col("name_matched")).alias("unmatched_terms"), "score")


def pick_best_matches(names: DataFrame, taxon: DataFrame) -> DataFrame:
    """Retry names scoring at most 0.99 with subsp./var. swapped; keep the better try (first on ties)."""
    first = materialize(best_matches(names, taxon))
    retry = first.filter(F.col("score") <= CONFIDENT_SCORE).select(
        F.col("fullname").alias("_orig"), _swap_rank(F.col("fullname")).alias("fullname")).filter(
        F.col("fullname").isNotNull())
    second = best_matches(retry.select("fullname"), taxon)
    second = retry.join(second, "fullname").select(
        F.col("_orig").alias("fullname"), F.col("name_matched").alias("_m2"), F.col("author").alias("_a2"),
        F.col("score").alias("_s2"))
    j = first.join(second, "fullname", "left")
    take2 = F.coalesce(F.col("_s2") > F.col("score"), F.lit(False))
    return j.select("fullname",
                    F.when(take2, F.col("_m2")).otherwise(F.col("name_matched")).alias("name_matched"),
                    F.when(take2, F.col("_a2")).otherwise(F.col("author")).alias("author"),
                    F.when(take2, F.col("_s2")).otherwise(F.col("score")).alias("score"),
                    F.when(take2, F.lit(2)).otherwise(F.lit(1)).alias("attempt"))


def apply_name_matches(composed: DataFrame, taxon: DataFrame) -> DataFrame:
    """Final fullname and TaxonID per record from the name-service columns.

    Hybrids get their whole name back; elsewhere a confident (>= 0.99) different match for a defaulted
    rank is adopted with ' subsp. ' written ' var. '; qualifiers are stripped; then lookup_taxa.
    """
    score = X.to_number("overall_score")
    matched = X.blank_to_null("name_matched")
    hybrid = F.coalesce(F.col("Hybrid").cast("boolean"), F.lit(False))
    restored = F.when(hybrid, F.coalesce(F.col("hybrid_base"), F.col("fullname"))).otherwise(F.col("fullname"))
    adopt = (~hybrid & F.col("rank1_defaulted") & matched.isNotNull() & ~matched.eqNullSafe(restored)
             & F.coalesce(score >= CONFIDENT_SCORE, F.lit(False)))
    name = F.when(adopt, F.replace(matched, F.lit(" subsp. "), F.lit(" var. "))).otherwise(restored)
    stripped = X.strip_qualifiers(name)
    out = composed.withColumn("fullname", F.when(stripped != "", stripped))
    return lookup_taxa(out, taxon)


def flag_weak_matches(composed: DataFrame) -> DataFrame:
    """Distinct (fullname, name_matched) with 0 < score < 0.99, with the pair's lowest score."""
    score = X.to_number("overall_score")
    weak = composed.withColumn("_s", score).filter((F.col("_s") > 0) & (F.col("_s") < CONFIDENT_SCORE))
    return weak.groupBy("fullname", "name_matched").agg(F.min("_s").alias("score"))


class WeakMatches(ValueError):
    pass


class TaxonRuleViolations(ValueError):
    pass


def require_no_weak_matches(weak: DataFrame) -> None:
    """Fail the load when any name matched the name service weakly (a few examples are named)."""
    rows = weak.orderBy("fullname").limit(5).collect()
    if rows:
        raise WeakMatches(f"names below the match threshold: {[(r.fullname, r.name_matched, r.score) for r in rows]}")


def require_valid_taxa(violations: DataFrame) -> None:
    """Strict mode: fail the load when any line breaks a taxon rule."""
    rows = violations.collect()
    if rows:
        raise TaxonRuleViolations(f"taxon rule violations: {[(r.rule, r.n_rows, r.batches) for r in rows]}")


def validate_taxa(records: DataFrame) -> DataFrame:
    """One row per violated rule: n_rows, the folders and batches affected."""
    no_family = X.is_blank("Family")
    missing_rank = (~X.is_blank("Epithet1") & ~X.is_blank("Epithet2") & X.is_blank("Rank1") & X.is_blank("Rank2"))
    rules = F.filter(F.array(F.when(no_family, F.lit("no_family")), F.when(missing_rank, F.lit("missing_rank"))),
                     lambda r: r.isNotNull())
    v = records.select("source_file", X.blank_to_null("folder_barcode").alias("_folder"),
                       F.explode(rules).alias("rule"))
    return v.groupBy("rule").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_join(F.array_sort(F.collect_set("_folder")), ",").alias("folders"),
        F.array_join(F.array_sort(F.collect_set("source_file")), ",").alias("batches"))


def violating_lines(records: DataFrame) -> DataFrame:
    no_family = X.is_blank("Family")
    missing_rank = (~X.is_blank("Epithet1") & ~X.is_blank("Epithet2") & X.is_blank("Rank1") & X.is_blank("Rank2"))
    return records.filter(no_family | missing_rank)


LEVELS = ("genus", "species", "first_intra", "full")


def lineage(df: DataFrame) -> DataFrame:
    """Explode each line's lineage (Genus, gen_spec, first_intra, fullname; nulls dropped) into
    (node, level, depth, parent_name).  A repeated name keeps its first place and takes its lowest level."""
    items = F.array(*[F.struct(F.col(c).alias("name"), F.lit(lv).alias("level"))
                      for c, lv in zip(("_Genus", "gen_spec", "first_intra", "fullname"), LEVELS)])
    present = F.filter(items, lambda x: x["name"].isNotNull())
    first = F.filter(present, lambda x, i: ~F.exists(F.slice(present, F.lit(1), i), lambda y: y["name"] == x["name"]))
    unique = F.transform(first, lambda x: F.try_element_at(F.filter(present, lambda y: y["name"] == x["name"]), F.lit(-1)))
    out = df.withColumn("_lin", unique).select("*", F.posexplode("_lin").alias("depth", "_n"))
    parent = F.when(F.col("depth") == 0, F.col("_Family")).otherwise(
        F.get(F.col("_lin"), (F.col("depth") - 1).cast("int"))["name"])
    return out.select("*", F.col("_n.name").alias("node"), F.col("_n.level").alias("level"),
                      parent.alias("parent_name")).drop("_lin", "_n")


def find_missing_taxa(lines: DataFrame, taxon: DataFrame) -> DataFrame:
    """(fullname, node, level, depth) absent from the tree for lines without a TaxonID, plus error
    rows (level 'family') for family-only lines whose family is unknown."""
    unknown = lines.filter(F.col("TaxonID").isNull())
    names = taxa_by_name(taxon).select("_lname")
    nodes = lineage(unknown.filter(F.col("fullname").isNotNull()))
    missing = nodes.join(names, F.lower(nodes["node"]) == names["_lname"], "left_anti")
    rows = missing.groupBy("fullname", "node").agg(
        F.max_by("level", F.array_position(F.array(*map(F.lit, LEVELS)), F.col("level"))).alias("level"), F.min("depth").alias("depth"))
    families = (unknown.filter(F.col("fullname").isNull() & F.col("_Family").isNotNull())
                .select(F.lit(None).cast("string").alias("fullname"), F.col("_Family").alias("node"),
                        F.lit("family").alias("level"), F.lit(0).alias("depth")).distinct())
    return rows.unionByName(families).select("fullname", "node", "level", F.col("depth").cast("int"))


def insert_taxa(lines: DataFrame, taxon: DataFrame, actor: int, run_time: dt.datetime) -> DataFrame:
    """New taxon rows for every missing lineage node, once each, decided by its first line.

    Parents are the next name up the lineage (old or new), a genus hanging under the line's
    family; new TaxonIDs follow the table's largest and ParentID joins old and new by name.
    """
    unknown = lines.filter(F.col("TaxonID").isNull() & F.col("fullname").isNotNull())
    names = taxa_by_name(taxon).select("_lname")
    nodes = lineage(unknown)
    missing = nodes.join(names, F.lower(nodes["node"]) == names["_lname"], "left_anti")
    score = X.to_number("overall_score")
    hybrid = F.coalesce(F.col("Hybrid").cast("boolean"), F.lit(False))
    info = F.struct(
        F.col("node").alias("node"), F.col("parent_name").alias("parent"), (F.col("node") == F.col("fullname")).alias("own"),
        F.col("taxname").alias("taxname"), X.blank_to_null("matched_name_author").alias("author"),
        score.alias("score"), hybrid.alias("hybrid"), F.col("depth").alias("depth"))
    first = missing.groupBy("node").agg(F.min_by(info, F.struct("source_file", "line_no")).alias("_i"))
    rank_id, item_id, _ = classify_ranks(F.col("node"))
    last_token = F.try_element_at(X.tokens("node"), F.lit(-1))
    name = F.when(F.col("_i.own"), F.coalesce(F.col("_i.taxname"), last_token)).otherwise(last_token)
    author = (F.when(F.col("_i.hybrid"), F.lit(None))
              .when(rank_id < SPECIES_RANK[0], F.lit(None))
              .when(F.col("_i.own") & F.coalesce(F.col("_i.score") < AUTHOR_SCORE, F.lit(False)), F.lit(None))
              .otherwise(F.col("_i.author")))
    return first.select(
        F.col("node").alias("FullName"), name.alias("Name"), rank_id.alias("RankID"),
        item_id.alias("TaxonTreeDefItemID"), F.col("_i.parent").alias("parent_fullname"),
        author.cast("string").alias("Author"), F.col("_i.hybrid").alias("IsHybrid"), F.lit(True).alias("IsAccepted"),
        F.col("_i.depth").alias("_depth"))


def taxon_rows(new: DataFrame, taxon: DataFrame, actor: int, run_time: dt.datetime) -> DataFrame:
    """Taxon-table rows for `insert_taxa` output: new ids, and ParentID from old or new names."""
    with_ids = assign_ids(new, table_max(taxon, "TaxonID"), ["_depth", "FullName"], "TaxonID")
    pool = (taxon.select(F.lower("FullName").alias("_pl"), "TaxonID")
            .unionByName(with_ids.select(F.lower("FullName").alias("_pl"), "TaxonID"))
            .groupBy("_pl").agg(F.min("TaxonID").alias("ParentID")))
    out = with_ids.join(pool, F.lower(with_ids["parent_fullname"]) == pool["_pl"], "left").drop("_pl")
    return out.select(
        "TaxonID", "ParentID", "FullName", "Name", "Author", "RankID", "TaxonTreeDefItemID", "IsAccepted", "IsHybrid",
        F.lit(run_time).cast("timestamp_ntz").alias("TimestampCreated"), F.lit(actor).cast("bigint").alias("CreatedByAgentID"),
        F.md5(F.concat(F.lit("taxon\u0001"), F.col("FullName"))).alias("GUID"))


def index_distinct_names(composed: DataFrame) -> DataFrame:
    """One row per distinct fullname: first non-null hybrid flag, taxname and genus, and its
    position in byte order from 0 (numbered without sending all names to one task)."""
    named = composed.filter(F.col("fullname").isNotNull() & (F.col("fullname") != ""))
    order = F.struct("source_file", "line_no")

    def first(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    grouped = named.groupBy("fullname").agg(first("Hybrid").alias("hybrid"), first("taxname").alias("taxname"),
                                            first("_Genus").alias("genus"))
    numbered = number_rows(grouped, [], ["fullname"], name="_n")
    return numbered.select("fullname", F.col("hybrid").cast("boolean"), "taxname", "genus",
                           (F.col("_n") - 1).cast("bigint").alias("idx"))


# Columns that a names-only batch has once its headers are read.
TAXON_COLUMNS = ("Family", "Genus", "Species", "qualifier", "Rank1", "Epithet1", "Rank2", "Epithet2", "Hybrid")


def normalize_columns(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """A names-only batch with its taxon columns under their standard names, whatever its headers' spelling.

    Headers are compared without case, spaces and a leading "is".  Taxon columns that the batch lacks
    hold empty text, and Hybrid is read as a boolean.  Lines without a CatalogNumber column are numbered
    from 0 by `order`, and those without a CSV_batch column form 'batch_1'.
    """
    plain = {c.lower().replace(" ", "").removeprefix("is"): c for c in df.columns}
    headers = {name: plain.get(name.lower()) for name in TAXON_COLUMNS}
    taxa = {name: F.col(f"`{header}`") if header else F.lit("") for name, header in headers.items()}
    taxa["Hybrid"] = F.coalesce(F.lower(X.strip_ws(taxa["Hybrid"].cast("string"))).isin(*X.TRUE_WORDS), F.lit(False))
    others = [F.col(f"`{c}`") for c in df.columns if c not in headers.values()]
    if "CSV_batch" not in df.columns:
        others.append(F.lit("batch_1").alias("CSV_batch"))
    named = df.select(*others, *[value.alias(name) for name, value in taxa.items()])
    if "CatalogNumber" in df.columns:
        return named
    if not order:
        raise ValueError("a row order is needed to number rows without a CatalogNumber")
    numbered = number_rows(named, [], order, name="_row")
    return numbered.withColumn("CatalogNumber", F.lpad((F.col("_row") - 1).cast("string"), 9, "0")).drop("_row")
