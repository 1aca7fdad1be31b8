"""Ranked search against brute force."""

import math
import re

import numpy as np

from curatorium.llm import lexical_search
from curatorium.llm.lexical_search import search_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lowered(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top=10):
    bags = [(i, lowered(t)) for i, t in docs]
    number, length = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    holding = {}
    for _, b in bags:
        for t in set(b):
            holding[t] = holding.get(t, 0) + 1
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, b in bags:
            m = 10 + 90 * len(b) * number // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (10**9 * b.count(t) // (1000 * b.count(t) + 8 * m)) for t in set(lowered(text)) if t in holding)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(found)


def test_matches_brute_force(spark):
    random = np.random.default_rng(5)
    words = ["tea", "Été", "été", "b2", "x", "longer", "rare", "İ", "ß", "Ω", "one", "two", "THREE"]
    text = lambda n: " ".join(random.choice(words, n, p=np.array([*range(1, 14)]) / 91))
    docs = [(k, text(random.integers(1, 12))) for k in range(300)]
    docs += [(1000 + k, "rare tea, rare tea") for k in range(30)]  # one large class, with ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "tea " * 300_000), (None, "rare"), (5, docs[5][1])]
    items = [(7, "rare TEA"), (3, "ß Ω two"), (4, "absent"), (5, None), (6, ""), (9, " ".join(words)), (10, "rare TEA")]
    found = search_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n int"),
                             spark.createDataFrame([(*i, "x") for i in items] + [(None, "tea", "x")], "item_id long, text string, words string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "tea")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "tea")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in search_documents(docs, items).collect()] == [1]


def test_blocks_of_items_give_the_same_ranks(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "tea " * (k % 5) + "green") for k in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([(k, t) for k, t in enumerate(["tea", "green", "green tea", "tea"])], "item_id long, text string")
    once = sorted(map(tuple, search_documents(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 1)
    assert sorted(map(tuple, search_documents(docs, items).collect())) == once
