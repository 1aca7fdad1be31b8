"""Ranked lexical search of a query set over all documents, scoring equal bags of words once.

A document is cut down to the words that the items ask for.  Documents with the same counts of these
words and the same length weight can't differ in any score, so each such class is scored once and its
members take their places by ascending id afterwards.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from curatorium.llm.tables import read_table, stored

TOP = 10
ITEM_BLOCK, BLOCK_CHARS = 2_000, 8_000_000  # items, and characters of their texts, searched in one pass
CELLS = 2_000_000  # scores held at once in a task

# ASCII letters and digits and all bytes beyond ASCII make up terms; anything else parts them.
_FOLD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, with A-Z lower-cased; none for null."""
    return text.encode().translate(_FOLD).split() if text else []


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: `doc_id`, the number `n` of all its terms, and the `words` of the vocabulary in it with their `counts`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = terms(text)
                known = sorted((vocabulary[t], k) for t, k in Counter(found).items() if t in vocabulary)
                rows.append((len(found), [w for w, _ in known], [k for _, k in known]))
            yield pd.DataFrame({"doc_id": batch["doc_id"]} | dict(zip(("n", "words", "counts"), map(list, zip(*rows)) if rows else ([], [], []))))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {id_type}, n long, words array<int>, counts array<int>")


def term_weights(found: DataFrame, documents: int, size: int) -> np.ndarray:
    """The weight of every vocabulary word by the number of documents that hold it."""
    weights = np.full(size, math.floor(1000 * math.log(2 * documents + 2)), np.int64)
    for word, holding in found.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    return weights


def _best(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    rows = rows.sort_values(["item", "score", "first_id"], ascending=[True, False, True], kind="stable")
    return rows[rows.groupby("item").cumcount() < top]


def best_classes(classes: DataFrame, asked: list[list[int]], weights: np.ndarray, top: int) -> DataFrame:
    """The `top` classes of each item that one task has seen: (item, score) and the class's own columns.

    `asked` lists the words of each item.  A task holds the scores of a few classes at a time and the
    best classes so far.
    """
    holders = [[] for _ in weights]
    for item, words in enumerate(asked):
        for word in words:
            holders[word].append(item)
    ends = np.cumsum([0, *map(len, holders)])
    items_of = np.array([i for held in holders for i in held], np.int64)
    step = max(1, CELLS // max(len(asked), 1))

    def scores(words: list[np.ndarray], counts: list[np.ndarray], m: np.ndarray) -> np.ndarray:
        row = np.repeat(np.arange(len(words)), [len(w) for w in words])
        word, count = np.concatenate(words).astype(np.int64), np.concatenate(counts).astype(np.int64)
        part = weights[word] * ((1_000_000_000 * count) // (1000 * count + 8 * m[row]))
        number = ends[word + 1] - ends[word]
        place = np.repeat(ends[word] - (np.cumsum(number) - number), number) + np.arange(number.sum())
        total = np.zeros(len(words) * len(asked), np.int64)
        np.add.at(total, np.repeat(row, number) * len(asked) + items_of[place], np.repeat(part, number))
        return total.reshape(len(words), len(asked))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, least = None, np.ones(len(asked), np.int64)
        for batch in batches:
            for k in range(0, len(batch), step):
                some = batch.iloc[k:k + step]
                score = scores(list(some["words"]), list(some["counts"]), some["m"].to_numpy())
                row, item = np.nonzero(score >= least)
                if not len(row):
                    continue
                found = some.iloc[row].assign(item=item, score=score[row, item])
                best = _best(found if best is None else pd.concat([best, found]), top)
                full = best.groupby("item")["score"].agg(["size", "min"])
                full = full[full["size"] == top]
                least[full.index] = full["min"]
        if best is not None:
            yield best[["item", "score", "first_id", "m", "words", "counts"]]

    id_type = classes.schema["first_id"].dataType.simpleString()
    return classes.mapInPandas(search, f"item int, score long, first_id {id_type}, m long, words array<int>, counts array<int>")


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    asked: dict = {}
    for item_id, text in items.collect():
        asked.setdefault(item_id, set()).update(terms(text))
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*asked.values())))}

    found = stored(bags(docs, vocabulary), "bags")
    total = found.agg(F.count_if(F.col("n") > 0).alias("N"), F.coalesce(F.sum("n"), F.lit(0)).alias("L")).first()
    weights = term_weights(found, total.N, len(vocabulary))
    weighted = found.where("doc_id is not null and size(words) > 0").select(
        "doc_id", "words", "counts", F.expr(f"10L + (90L * n * {total.N}L) div {max(total.L, 1)}L").alias("m"))
    bag = ["m", "words", "counts"]
    classes = weighted.groupBy(*bag).agg(F.min("doc_id").alias("first_id"))
    best = best_classes(classes, [[vocabulary[t] for t in words] for words in asked.values()], weights, top)

    # The best classes hold the best documents: each has a member that no document of a later class precedes.
    place = Window.partitionBy("item").orderBy(F.desc("score"), "first_id")
    best = stored(best.withColumn("place", F.row_number().over(place)).where(f"place <= {top}"), "best-classes")
    hashes = best.select(F.xxhash64(*bag).alias("hash")).distinct()  # at most `top` for each item of the block
    members = weighted.withColumn("hash", F.xxhash64(*bag)).join(F.broadcast(hashes), "hash", "left_semi").drop("hash")
    members = members.withColumn("place", F.row_number().over(Window.partitionBy(*bag).orderBy("doc_id"))).where(f"place <= {top}")
    ranked = best.drop("place", "first_id").join(members.drop("place"), bag).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(f"rank <= {top}")

    ids = docs.sparkSession.createDataFrame([(k, i) for k, i in enumerate(asked)],
                                            f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` documents of each item: (`item_id`, `rank`, `doc_id`, `score`), equal scores by ascending `doc_id`.

    A score sums, over the item's distinct terms, the term's rarity times its saturated frequency in the
    document, damped by the document's length; all but the logarithm is integer arithmetic.  Documents
    scoring 0 aren't listed, so an item without terms, or an empty table, gives no rows.  Null and
    empty texts have no terms.  Every row counts as a document, repeated ones too; rows without a
    `doc_id` count in the statistics but aren't listed.  Rows of one `item_id` are one item, and items
    without an id are left out.  Items are searched in blocks of bounded size, each in one pass over
    the documents.
    """
    items = items.select("item_id", "text").where("item_id is not null")
    size = items.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    blocks = max(1, -(-size.n // ITEM_BLOCK), -(-size.chars // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(docs, items.where(block == k), top) for k in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def run_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
