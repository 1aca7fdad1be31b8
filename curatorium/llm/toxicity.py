"""Toxicity by a classifier chain: each category's model also sees the categories before it.

Labels say whether a document is toxic; the categories come from words that name the kind of abuse.  A
linear model per category is trained in turn on the words and word stems that tell it apart best and on
the probabilities of the earlier categories.  For training rows those are out-of-fold predictions, so
later models see them as uncertain as they will be for new documents.  Toxicity itself is the last link.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.llm.features import chunks, hash_word, word_and_stem_hashes
from curatorium.llm.tables import read_table

# Kinds of abuse and words that show them.
CATEGORIES = {
    "insult": ("idiot", "moron", "clown", "stupid", "loser"),
    "contempt": ("worthless", "trash", "scum"),
    "disgust": ("disgusting", "pathetic"),
}
EXAMPLES = 8_000  # labelled documents that the chain is trained on, at most
WORDS = 128  # words each model looks at
FOLDS = 4
REJECTED = 0.5


class Link(NamedTuple):
    """One linear model: the columns of the word matrix it reads, its weights for them and for earlier links."""

    name: str
    columns: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights and bias (last) of a logistic regression with an L2 penalty, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def telling_columns(x: np.ndarray, y: np.ndarray, number: int) -> np.ndarray:
    """The columns whose presence depends most on `y` (chi-squared)."""
    n, inside, positive = len(y), x.sum(axis=0), y.sum()
    expected = inside * positive / max(n, 1)
    score = (x[y > 0].sum(axis=0) - expected) ** 2 / np.maximum(expected * (1 - positive / max(n, 1)), 1e-9)
    return np.sort(np.argsort(-score, kind="stable")[:number])


def fit_chain(x: np.ndarray, targets: Mapping[str, np.ndarray], folds: int = FOLDS, words: int = WORDS) -> list[Link]:
    """Fit one link per target, in order, on word presence `x`."""
    earlier, links, fold = np.zeros((len(x), 0)), [], np.arange(len(x)) % folds

    def fit(rows: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns = telling_columns(x[rows], y[rows], words)
        return columns, fit_linear(np.column_stack([x[rows][:, columns], earlier[rows]]), y[rows])

    for name, y in targets.items():
        held_out = np.zeros(len(x))
        for k in range(folds):
            columns, w = fit(fold != k, y)
            rows = fold == k
            held_out[rows] = _sigmoid(np.column_stack([x[rows][:, columns], earlier[rows]]) @ w[:-1] + w[-1])
        columns, w = fit(np.ones(len(x), dtype=bool), y)
        links.append(Link(name, columns, w[:len(columns)], w[len(columns):-1], float(w[-1])))
        earlier = np.column_stack([earlier, held_out])
    return links


def predict_chain(x: np.ndarray, links: Sequence[Link]) -> np.ndarray:
    """Probabilities, one column per link."""
    found = np.zeros((len(x), 0))
    for link in links:
        p = _sigmoid(x[:, link.columns] @ link.weights + found @ link.earlier + link.bias)
        found = np.column_stack([found, p])
    return found


def word_presence(texts: Sequence[str | None], words: np.ndarray) -> np.ndarray:
    """Which of the sorted word hashes `words` each whole text holds."""
    rows, maybe = [], np.zeros(1 << 16, dtype=bool)
    maybe[words & np.uint64(0xFFFF)] = True
    for data, starts in chunks(texts):
        hashes, text = word_and_stem_hashes(data, starts)
        likely = maybe[hashes & np.uint64(0xFFFF)]
        hashes, text = hashes[likely], text[likely]
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        known = words[at] == hashes
        there = np.zeros((len(starts) - 1, len(words)), dtype=np.float32)
        there[text[known], at[known]] = 1
        rows.append(there)
    return np.concatenate(rows) if rows else np.zeros((0, len(words)), np.float32)


class Model(NamedTuple):
    words: np.ndarray
    links: list[Link]


def train(docs: DataFrame, labels: DataFrame, categories: Mapping[str, Sequence[str]] = CATEGORIES, examples: int = EXAMPLES) -> Model | None:
    """Train the chain on at most `examples` labelled documents, those with the smallest id hashes.

    None if no document is labelled toxic, none is labelled clean, or they share no words.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)

    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for data, starts in chunks(batch["text"].tolist()):
                hashes, text = word_and_stem_hashes(data, starts)
                order = np.argsort(text, kind="stable")
                edges = np.searchsorted(text[order], np.arange(len(starts)))
                found += [np.unique(hashes[order[a:b]]).tobytes() for a, b in zip(edges, edges[1:])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "words": found})

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").mapInPandas(words_of, "doc_id bigint, toxic int, words binary").toPandas()
    rows = rows.sort_values(["doc_id", "words"]).reset_index(drop=True)
    toxic = rows["toxic"].to_numpy(dtype=float) if len(rows) else np.zeros(0)
    if not 0 < toxic.sum() < len(toxic):
        return None
    sets = [np.frombuffer(w, np.uint64) for w in rows["words"]]
    # Only words that some toxic share of documents holds can speak for toxicity; keep the most telling.
    ordered = np.sort(np.concatenate(sets))
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    inside = np.diff(first, append=len(ordered))
    words, inside = ordered[first[inside > 2]], inside[inside > 2]
    del ordered, first
    if not len(words):
        return None
    abusive = np.zeros(len(words))
    for k in np.flatnonzero(toxic):
        at = np.minimum(np.searchsorted(words, sets[k]), len(words) - 1)
        abusive[at[words[at] == sets[k]]] += 1
    expected = inside * toxic.mean()
    telling = words[np.sort(np.argsort(-(abusive - expected) ** 2 / expected, kind="stable")[:4 * WORDS])]
    x = np.array([np.isin(telling, s, assume_unique=True) for s in sets], dtype=np.float32)
    targets = {}
    for name, seeds in categories.items():
        hashes = np.array([hash_word(w) for w in seeds], dtype=np.uint64)
        targets[name] = toxic * np.array([np.isin(hashes, s).any() for s in sets])
    return Model(telling, fit_chain(x, {**targets, "toxic": toxic}))


def probabilities(model: Model):
    """A column function from texts to the probabilities of all links."""

    @F.pandas_udf("array<double>")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(list(predict_chain(word_presence(texts.tolist(), model.words), model.links)), dtype=object)

    return scores


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """Per document, a probability per category, `toxic_score` and `is_toxic`; all 0 and false without a model.

    Null and empty texts hold no words and are scored as such; repeated rows are scored each.  Only `doc_id`
    and `text` are read, so other columns can have any name.
    """
    if not model:
        return docs.select("doc_id", F.create_map().cast("map<string,double>").alias("toxicity"), F.lit(0.0).alias("toxic_score"), F.lit(False).alias("is_toxic"))
    names = F.array(*[F.lit(link.name) for link in model.links])
    scored = docs.select("doc_id", probabilities(model)("text").alias("scores"))
    last = F.element_at("scores", -1)
    return scored.select("doc_id", F.map_from_arrays(names, "scores").alias("toxicity"), last.alias("toxic_score"), (last >= REJECTED).alias("is_toxic"))


def without_toxic(docs: DataFrame, model: Model | None) -> DataFrame:
    """The documents that don't count as toxic, with all their columns as they are."""
    return docs.where(F.element_at(probabilities(model)("text"), -1) < REJECTED) if model else docs


def find_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: probabilities of every category and whether it counts as toxic."""
    return score_toxicity(docs, train(docs, labels))


def run_find_toxic(spark: SparkSession, folder: str) -> DataFrame:
    return find_toxic(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
