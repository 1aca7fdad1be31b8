"""Jobs without a plain-SQL form, checked against brute-force Python over the same rows."""

import difflib
import random

from pyspark.sql import functions as F

from curatorium.functions.edit_distance import nearest
from curatorium.operators import freeform as FF
from curatorium.operators import taxonomy as TX
from curatorium.operators.numbering import number_rows
from curatorium.plans import taxonomy
from curatorium.sources.tables import Catalog


def test_lineage_matches_a_python_walk(spark, sf001):
    taxon = Catalog(spark, sf001)["taxon"]
    rows = {r.TaxonID: (r.ParentID, r.FullName) for r in taxon.select("TaxonID", "ParentID", "FullName").collect()}
    got = {r.TaxonID: r for r in taxonomy.run_taxon_lineage(spark, sf001).collect()}
    assert set(got) == set(rows)
    for tid, (parent, _) in list(rows.items())[:500]:
        chain, node, broken = [tid], tid, False
        while rows[node][0] is not None:
            if rows[node][0] not in rows:
                broken = True
                break
            node = rows[node][0]
            chain.append(node)
        r = got[tid]
        assert r.depth == len(chain) - 1 and r.root_id == chain[-1] and r.broken == broken
        assert r.path == " > ".join(rows[n][1] or "" for n in reversed(chain))


def test_pruning_matches_repeated_leaf_deletion(spark, sf001):
    taxon = Catalog(spark, sf001)["taxon"]
    rows = taxon.select("TaxonID", "ParentID", "CreatedByAgentID").collect()
    batch = {r.TaxonID for r in rows if r.CreatedByAgentID == 2}
    alive = {r.TaxonID: r.ParentID for r in rows}
    deleted = set()
    while True:
        parents = {p for p in alive.values() if p is not None}
        leaves = {t for t in alive if t in batch and t not in parents}
        if not leaves:
            break
        for t in leaves:
            del alive[t]
        deleted |= leaves
    got = {r.TaxonID for r in taxonomy.prune_tree(taxon).collect()}
    assert got == deleted


def test_numbering_is_gap_free_per_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), F.col("id").cast("string").alias("k"))
    out = number_rows(df, ["g"], ["k"], name="n", partitions=13).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.k, r.n))
    for items in by_group.values():
        items.sort()
        assert [n for _, n in items] == list(range(1, len(items) + 1))


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_best_matches_equal_a_full_scan(spark):
    # Invented names and a small invented checklist; the last name has no close entry at all.
    taxa = spark.createDataFrame(
        [(1, "Quercus alba", "L."), (2, "Quercus rubra", "L."), (3, "Pinus ponderosa", "Douglas"),
         (4, "Abies", None), (5, "Quercus alba var. alba", "X"), (6, "Zz", None)],
        "TaxonID long, FullName string, Author string")
    names = spark.createDataFrame([("Quercus albus",), ("Pinus ponderossa",), ("Abie",), ("Mmmmmmmmmmmmmmmmmm",)],
                                  "fullname string")
    got = {r.fullname: (r.name_matched, r.score) for r in TX.best_matches(names, taxa).collect()}
    checklist = [r.FullName for r in taxa.collect()]
    for (name,) in [tuple(r) for r in names.collect()]:
        scored = [(1 - _lev(name.lower(), c.lower()) / max(len(name), len(c)), c) for c in checklist]
        best = max(scored, key=lambda s: (s[0], [-ord(ch) for ch in s[1]]))
        assert got[name][0] == best[1] and abs(got[name][1] - round(best[0], 4)) < 1e-9


def test_distances_of_many_texts_at_once():
    # Invented texts of few letters, one outside the basic plane; two are longer than a machine word has bits.
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcé𝄞 ") for _ in range(n))
    texts = [word(n) for n in (0, 1, 2, 7, 7, 20, 63, 64, 65, 90)]
    for length in (0, 1, 6, 21, 64, 70):
        others = [word(length) for _ in range(12)]
        want = [[_lev(t, o) for o in others] for t in texts]
        distance, place = nearest(texts, others)
        assert distance.tolist() == [min(row) for row in want]
        assert place.tolist() == [row.index(min(row)) for row in want]


def test_fuzzy_agents_equal_get_close_matches(spark):
    # Invented agents and creator names.
    agents = spark.createDataFrame(
        [(10, "Maria", "Lopez"), (11, "Mario", "Lopes"), (12, "Ann", "Smith"), (13, "Maria", "Lopes")],
        "AgentID long, FirstName string, LastName string")
    names = spark.createDataFrame([("Maria Lopez",), ("Marie Lopez",), ("Ann Smyth",), ("Cher",), ("Bob Brown",)],
                                  "name string")
    got = {r.name: r.AgentID for r in FF.fuzzy_match_agents(names, agents).collect()}
    firsts = ["Maria", "Mario", "Ann"]
    lasts = ["Lopez", "Lopes", "Smith"]
    people = {}
    for r in agents.collect():
        people.setdefault((r.FirstName, r.LastName), r.AgentID)
        people[(r.FirstName, r.LastName)] = min(people[(r.FirstName, r.LastName)], r.AgentID)
    for name in ["Maria Lopez", "Marie Lopez", "Ann Smyth", "Cher", "Bob Brown"]:
        toks = name.split()
        want = None
        if len(toks) >= 2:
            f = difflib.get_close_matches(toks[0], firsts, n=1, cutoff=0.8)
            la = difflib.get_close_matches(toks[-1], lasts, n=1, cutoff=0.8)
            if f and la:
                want = people.get((f[0], la[0]))
        assert got[name] == want, name


def test_resolved_names_equal_a_full_scan_of_the_tree(spark, sf001):
    cat = Catalog(spark, sf001)
    got = {r.fullname: r for r in taxonomy.run_resolve_names(spark, sf001).collect()}
    checklist = {}
    for r in cat["taxon"].select("TaxonID", "FullName", "Author").collect():
        if r.FullName is not None and (r.FullName not in checklist or r.TaxonID < checklist[r.FullName][0]):
            checklist[r.FullName] = (r.TaxonID, r.Author)
    assert got
    for name, row in got.items():
        best = None
        for cand in checklist:
            score = 1 - _lev(name.lower(), cand.lower()) / max(len(name), len(cand))
            if best is None or score > best[0] or (score == best[0] and cand < best[1]):
                best = (score, cand)
        assert row.name_matched == best[1] and abs(row.score - round(best[0], 4)) < 1e-9
        assert row.author == checklist[best[1]][1]


def test_only_pairs_that_share_enough_characters_are_scored(spark):
    # Invented names of few letters, so that many come close to the cutoff.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    tokens, cands = {word() for _ in range(80)}, {word() for _ in range(80)}
    pairs = spark.createDataFrame([(a, b) for a in tokens for b in cands], "a string, b string")
    bounds = pairs.withColumns({"x": FF.numbered_characters(F.col("a")), "y": FF.numbered_characters(F.col("b"))}).select(
        "a", "b", FF.ratio_bound("x", "y").alias("bound")).collect()
    assert all(difflib.SequenceMatcher(None, r.b, r.a).ratio() <= r.bound for r in bounds)
    assert sum(r.bound >= 0.8 for r in bounds) < len(bounds) / 8
    agents = spark.createDataFrame([(k, c, c) for k, c in enumerate(sorted(cands))] + [(999, None, "ab")], "AgentID long, FirstName string, LastName string")
    names = spark.createDataFrame([(f"{t} {t}",) for t in tokens] + [(None,), ("",)], "name string")
    want = {}
    for t in tokens:
        close = max((difflib.SequenceMatcher(None, c, t).ratio(), c) for c in cands)
        want[f"{t} {t}"] = sorted(cands).index(close[1]) if close[0] >= 0.8 else None
    got = {r.name: r.AgentID for r in FF.fuzzy_match_agents(names, agents).collect()}
    assert {k: v for k, v in got.items() if k} == want and any(v is not None for v in want.values())


def test_names_alike_meet_without_comparing_all_pairs(spark):
    # Invented names, some longer than those that are shortened.
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeghilmnorstué") for _ in range(rng.choice((3, 5, 7, 9, 12, 13, 16))))
    cands = sorted({word() for _ in range(400)})
    tokens = sorted({c[:k] + rng.choice("aeiou") + c[k + rng.randint(0, 2):] for c in cands for k in (1, len(c) // 2)} - set(cands))
    left, right = spark.createDataFrame([(t,) for t in tokens], "_tok string"), spark.createDataFrame([(c,) for c in cands], "_cand string")
    short = set(map(tuple, FF.pairs_of_short(left, right, 0.8).collect()))
    long = set(map(tuple, FF.pairs_with_long(left, right, 0.8).collect()))
    close = {(t, c) for t in tokens for c in cands if difflib.SequenceMatcher(None, c, t).ratio() >= 0.8}
    assert close <= short | long and not short & long and close & short and close & long
    assert len(short) < 2 * len(close & short)


def test_hybrids_match_names_that_hold_all_three_tokens(spark):
    # Invented names over few letters, with short and repeated tokens.
    rng = random.Random(9)
    word = lambda n: "".join(rng.choice("abc") for _ in range(n))
    taxa = [(k, f"{rng.choice(['Qa', 'Qb'])} {word(6)} x {word(4)}" if k % 9 else None) for k in range(300)] + [(900, ""), (901, "Qa")]
    records = [("f", k, True, rng.choice(["Qa", "Qb", None]), [word(rng.randint(1, 4)), rng.choice("xab"), word(rng.randint(1, 4))]) for k in range(120)]
    records += [("f", 200, True, "Qa", ["ab", "ab", "ab"]), ("f", 201, True, "Qa", []), ("f", 202, False, "Qa", ["a", "x", "b"]),
                ("f", 203, True, "Qa", ["a", "x", "b", "c"]), ("f", 204, None, "Qa", ["a"])]
    rows = [(f, k, h, g, " ".join([g or "Qa", *t])) for f, k, h, g, t in records]
    composed = spark.createDataFrame(rows, "source_file string, line_no long, Hybrid boolean, _Genus string, hybrid_base string")
    want = {}
    for _, k, hybrid, genus, tokens in records:
        if hybrid:
            fits = [i for i, name in taxa if name and genus and len(tokens) == 3 and name.split()[0] == genus and all(t in name.lower() for t in tokens)]
            want[k] = min(fits, default=None)
    got = {r.line_no: r.TaxonID for r in TX.lookup_hybrids(composed, spark.createDataFrame(taxa, "TaxonID long, FullName string")).collect()}
    assert got == want and len({v for v in want.values() if v is not None}) > 10
