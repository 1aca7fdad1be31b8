"""Similar documents against a comparison of all pairs."""

import re

import numpy as np

from curatorium.llm import similarity_join
from curatorium.llm.similarity_join import similar_documents


def ngrams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_pairs(docs):
    """(doc_id, size, smallest linked id) per row, as the rows come."""
    sets = [ngrams(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    named = {}
    for (doc_id, _), g in zip(docs, group):
        named[g] = min((x for x in (named.get(g), doc_id) if x is not None), default=None)
    return sorted(((d, len(s), named[g]) for (d, _), s, g in zip(docs, sets, group)), key=str)


def made_up(random, number, words=400):
    return [f"w{k}" for k in random.integers(0, words, number)]


def documents():
    random = np.random.default_rng(11)
    base, docs = made_up(random, 120), []
    for k in range(70):  # a chain of copies, some of them below the limit with most others
        copy = list(base)
        for place in random.integers(0, 120, k % 7):
            copy[place] = "new%d" % random.integers(1000)
        docs.append(" ".join(copy))
    passage = " ".join(made_up(random, 60))
    docs += [passage + " " + " ".join(made_up(random, random.integers(5, 90))) for _ in range(60)]
    docs += [" ".join(made_up(random, random.integers(1, 30), 3)) for _ in range(60)]
    docs += [None, "", " \n", "one", "ONE", "one two", "a b c d e", "A b\tc d  e", docs[0], docs[0].upper(), "É b c d e f", "é b c d e f"]
    docs += [" ".join(base * 300), " ".join(base * 300 + ["end"])]
    rows = [(1000 - k, t) for k, t in enumerate(docs)]
    return rows + [rows[3], (None, docs[0]), (None, "a text of its own without an id"), (None, None)]


def test_matches_all_pairs(spark):
    docs = documents()
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, size string")
    assert sorted(map(tuple, similar_documents(table).collect()), key=str) == all_pairs(docs)


def test_common_ngrams_and_star_rounds_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "COMMON", 3)
    monkeypatch.setattr(similarity_join, "CROWDED", 1)
    docs = documents()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(table).collect()), key=str) == all_pairs(docs)


def test_a_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    random = np.random.default_rng(5)
    base = made_up(random, 150, 10_000)
    docs = [" ".join(base[:k + 60] + [f"new{k}"] + base[k + 61:]) for k in range(19)]  # made-up texts, each with a word of its own
    compared, similar_pairs = [], similarity_join.similar_pairs

    def counted(pairs, *others):
        compared.append(pairs.distinct().count())
        return similar_pairs(pairs, *others)

    monkeypatch.setattr(similarity_join, "similar_pairs", counted)
    docs = list(enumerate(docs))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(table).collect()), key=str) == all_pairs(docs)
    assert sum(compared) < 100  # of 171 pairs


def test_long_texts_that_share_too_little_are_not_brought_together(spark, monkeypatch):
    random = np.random.default_rng(7)
    shared, one, other = (" ".join(made_up(random, n, 100_000)) for n in (1500, 500, 500))  # made-up texts
    docs = list(enumerate([f"{shared} {one}", f"{shared} {other}", one, one, other, other]))  # what differs is more common than what is shared
    found, stored = {}, similarity_join.stored

    def counted(df, purpose):
        kept = stored(df, purpose)
        found[purpose] = found.get(purpose, 0) + kept.count()
        return kept

    monkeypatch.setattr(similarity_join, "stored", counted)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(table).collect()), key=str) == all_pairs(docs)
    assert (found["candidate-pairs"], found["close-pairs"]) == (1, 0)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
