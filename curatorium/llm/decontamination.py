"""Find documents that hold benchmark passages, copied or reworded, by latent semantic retrieval.

1. Benchmark texts are cut into passages, weighted by TF-IDF with frequencies from all documents.
2. A randomised SVD of the passage matrix, summed up by Spark, gives the latent space.  It is fitted on
   the benchmark, not the corpus: a space of corpus topics would lose a passage that occurs once.
3. Every window of every document is projected; the cosine with each passage selects candidates.
4. A candidate counts if passage and document share a long enough common subsequence of words.  Where
   that is moderate (a paraphrase), the document must also hold the words of the passage's last
   sentence, where a benchmark text has its answer.
5. An unbroken run of `RUN` words in common is a copy too, however little of the passage it is.  Runs are
   looked up in every document, whether its windows are candidates or not.

Benchmarks are taken in blocks of `BLOCK` texts, so what a task holds is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.llm.features import chunks, word_hashes
from curatorium.llm.tables import materialize, read_table

BLOCK = 1_000
RANK = 96
CELL, CELLS = 16, 3  # a window is three cells of 16 words and starts at every cell
PASSAGE = 64  # words
COSINE = 0.5
HELD = 0.25  # share of the passage's vector that the window must hold
COPIED, REWORDED, ANSWERED = 0.7, 0.4, 0.75  # shares of the passage's, and of its last sentence's, telling words

RUN = 13  # words in a row that don't agree by chance


class Passage(NamedTuple):
    item_id: int
    words: np.ndarray  # hashes, in order
    answer: np.ndarray  # hashes of the last sentence
    runs: np.ndarray  # hashes of the runs of `RUN` words that begin in it


def run_hashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for the `RUN` words from each of `starts` on."""
    total = np.zeros(len(starts), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(RUN):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[starts + k]
    return total ^ (total >> np.uint64(32))


def passages(items: list[tuple[int, str]]) -> list[Passage]:
    """Cut each benchmark text into passages of at most `PASSAGE` words."""
    found = []
    for item_id, text in items:
        sentences = [s for s in text.replace("!", ".").replace("?", ".").split(".") if s.strip()]
        for data, starts in chunks([text]):
            words = word_hashes(data, starts)[0]
        answer = np.concatenate([word_hashes(d, s)[0] for d, s in chunks(sentences[-1:])] or [words[:0]])
        parts = max(1, round(len(words) / PASSAGE))
        runs, at = run_hashes(words, np.arange(max(0, len(words) - RUN + 1))), 0
        for k, w in enumerate(np.array_split(words, parts)):
            if len(w):
                found.append(Passage(item_id, w, answer if k == parts - 1 else answer[:0], np.unique(runs[at:at + len(w)])))
            at += len(w)
    return found


class Vocabulary:
    """Sorted word hashes with a fast way to find them in a text."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._maybe = np.zeros(1 << 16, dtype=bool)
        self._maybe[words & np.uint64(0xFFFF)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `hashes` of known words, and their numbers."""
        at = np.flatnonzero(self._maybe[hashes & np.uint64(0xFFFF)])
        number = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        known = self.words[number] == hashes[at]
        return at[known], number[known]


def document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """How many of all documents hold each word, and the number of documents."""
    size = len(vocabulary.words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for data, starts in chunks(batch["text"].tolist()):
                hashes, text = word_hashes(data, starts)
                at, number = vocabulary.find(hashes)
                total[:size] += np.bincount(np.unique(text[at] * size + number) % size, minlength=size)
                total[size] += len(starts) - 1
        yield pd.DataFrame({"word": np.flatnonzero(total), "n": total[total > 0]})

    found = np.zeros(size + 1, dtype=np.int64)
    for word, n in docs.select("text").mapInPandas(count, "word int, n bigint").groupBy("word").agg(F.sum("n")).collect():
        found[word] = n
    return found[:size], int(found[size])


def latent_space(spark: SparkSession, rows: list[tuple[np.ndarray, np.ndarray]], size: int, rank: int = RANK) -> np.ndarray:
    """An orthonormal basis (words x rank) of the strongest directions of a sparse matrix.

    Randomised SVD: with A the matrix and R random, the columns of A'(A R) span its leading right singular
    vectors.  Tasks sum their rows' share; the driver gets one row per word of the block.
    """
    rank = min(rank, len(rows), size)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng(7).standard_normal((size, rank))
        total = np.zeros((size, rank))
        for batch in batches:
            for words, weights in zip(batch["words"], batch["weights"]):
                total[words] += np.outer(weights, np.asarray(weights) @ random[words])
        there = np.flatnonzero(np.abs(total).sum(axis=1))
        yield pd.DataFrame({"word": there, "row": pd.Series(total[there].tolist(), dtype=object)})

    table = spark.createDataFrame([(w.tolist(), x.tolist()) for w, x in rows], "words array<int>, weights array<double>")
    sums = table.mapInPandas(sketch, "word int, row array<double>").groupBy("word").agg(F.array(*[F.sum(F.col("row")[k]) for k in range(rank)]))
    found = np.zeros((size, rank))
    for word, row in sums.collect():
        found[word] = row
    return np.linalg.qr(found)[0].astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one machine step per word of `b` and 64 words of `a`."""
    places: dict[int, int] = {}
    for k, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << k
    free = full = (1 << len(a)) - 1
    for x in b.tolist():
        matched = free & places.get(x, 0)
        free = ((free + matched) | (free - matched)) & full
    return len(a) - free.bit_count()


class Index:
    """Everything a task needs to search documents for one block of passages."""

    def __init__(self, block: list[Passage], vocabulary: Vocabulary, weights: np.ndarray, basis: np.ndarray):
        self.vocabulary, self.weights = vocabulary, weights
        self.terms = (basis * weights[:, None]).astype(np.float32)
        self.item_ids = [p.item_id for p in block]
        self.sequences = [self._telling(p.words) for p in block]
        self.answers = [self._telling(p.answer) for p in block]
        vectors = np.array([self.terms[s].sum(axis=0) for s in self.sequences])
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self.vectors = vectors / self.lengths[:, None]
        runs = np.concatenate([p.runs for p in block])
        order = np.argsort(runs, kind="stable")
        self.run_passages = np.repeat(np.arange(len(block)), [len(p.runs) for p in block])[order]
        unique, first = np.unique(runs[order], return_index=True)
        self.runs, self.run_edges = Vocabulary(unique), np.append(first, len(runs))
        self.sizes = [len(p.words) for p in block]
        self.least = 0.25 * min((float((weights[s] ** 2).sum()) for s in self.sequences if len(s)), default=0.0)

    def _telling(self, hashes: np.ndarray) -> np.ndarray:
        number = self.vocabulary.find(hashes)[1]
        return number[self.weights[number] > 0]

    def _copied_runs(self, hashes: np.ndarray, text: np.ndarray, at: np.ndarray) -> dict[tuple[int, int], float]:
        """(text, passage) with a run in common, and the share of the passage's words in such runs; `at` are known words."""
        if not len(self.runs.words) or len(at) < RUN:
            return {}
        starts = at[:1 - RUN][(at[RUN - 1:] - at[:1 - RUN] == RUN - 1) & (text[at[RUN - 1:]] == text[at[:1 - RUN]])]
        place, number = self.runs.find(run_hashes(hashes, starts))
        common: dict[tuple[int, int], set[int]] = {}
        for of, k in zip(text[starts[place]].tolist(), number.tolist()):
            for p in self.run_passages[self.run_edges[k]:self.run_edges[k + 1]].tolist():
                common.setdefault((of, p), set()).add(k)
        return {(of, p): min(1.0, (len(x) + RUN - 1) / self.sizes[p]) for (of, p), x in common.items()}

    def search(self, data: np.ndarray, starts: np.ndarray) -> set[tuple[int, int, float]]:
        """(text, passage, share of its words in common) for every confirmed passage."""
        hashes, text = word_hashes(data, starts)
        at, number = self.vocabulary.find(hashes)
        found = self._copied_runs(hashes, text, at)
        telling = self.weights[number] > 0
        at, number = at[telling], number[telling]
        if not len(at):
            return {(t, p, share) for (t, p), share in found.items()}
        first = np.searchsorted(text, np.arange(len(starts)))  # each text's first word
        cells = -(-np.diff(first) // CELL) + CELLS - 1  # empty cells keep texts apart
        offset = np.concatenate([[0], np.cumsum(cells)])
        cell = offset[text[at]] + (at - first[text[at]]) // CELL
        edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        energy = np.bincount(cell, weights=self.weights[number] ** 2, minlength=offset[-1] + CELLS)
        window_energy = sum(energy[k:len(energy) - CELLS + 1 + k] for k in range(CELLS))
        rows = np.zeros((len(energy), self.terms.shape[1]), dtype=np.float32)
        rows[cell[edges]] = np.add.reduceat(self.terms[number], edges, axis=0)
        windows = np.flatnonzero(window_energy >= self.least)
        vectors = sum(rows[windows + k] for k in range(CELLS))
        along = vectors @ self.vectors.T
        near = (along >= COSINE * np.linalg.norm(vectors, axis=1)[:, None]) & (along >= HELD * self.lengths)
        for w, p in zip(*np.nonzero(near)):
            of = int(np.searchsorted(offset, windows[w] + CELLS - 1, side="right") - 1)
            of = min(of, len(starts) - 2)
            begin = first[of] + (windows[w] - offset[of]) * CELL
            low, high = np.searchsorted(at, [max(begin - PASSAGE, first[of]), min(begin + CELL * CELLS + PASSAGE, first[of + 1])])
            share = self._confirmed(int(p), number[low:high])
            if share > found.get((of, int(p)), 0):
                found[of, int(p)] = share
        return {(t, p, share) for (t, p), share in found.items()}

    def _confirmed(self, passage: int, there: np.ndarray) -> float:
        """Share of the passage's telling words that `there` has in order; 0 if that isn't enough."""
        sequence, answer = self.sequences[passage], self.answers[passage]
        share = common_subsequence(sequence, there) / len(sequence)
        if share >= COPIED:
            return share
        return share if share >= REWORDED and len(answer) and np.isin(answer, there).mean() >= ANSWERED else 0.0


def build_index(docs: DataFrame, items: list[tuple[int, str]]) -> Index | None:
    """Index one block of benchmark texts; None if they have no words."""
    block = passages(items)
    if not block:
        return None
    vocabulary = Vocabulary(np.unique(np.concatenate([p.words for p in block])))
    frequency, number = document_frequencies(docs, vocabulary)
    weights = np.log((number + 1) / (frequency + 1)) + 0.1
    # Function words tell nothing: common in documents and in the benchmark.  A word that only one copied passage spreads stays.
    spread = np.bincount(np.concatenate([np.unique(vocabulary.find(p.words)[1]) for p in block]), minlength=len(weights))
    weights[(frequency > 0.1 * number) & (spread > max(3, 0.03 * len(block)))] = 0
    rows = []
    for p in block:
        words, times = np.unique(vocabulary.find(p.words)[1], return_counts=True)
        rows.append((words, times * weights[words]))
    if not weights.any():
        return None
    return Index(block, vocabulary, weights, latent_space(docs.sparkSession, rows, len(weights)))


def find_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share): documents that hold a passage of a benchmark text, and how much of its wording.

    Null and empty texts hold none, and benchmark texts without words are in none.  A repeated document
    is reported once.
    """
    spark, found = docs.sparkSession, None
    schema = "doc_id bigint, item_id bigint, share double"
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // BLOCK))
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).orderBy("item_id", "text").collect()
        index = build_index(docs, [(r.item_id, r.text) for r in block])
        if index is None:
            continue

        def search(batches: Iterator[pd.DataFrame], index: Index = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                k, rows, ids = 0, [], batch["doc_id"].astype("Int64")
                for data, starts in chunks(batch["text"].tolist()):
                    rows += [(ids.iloc[k + t], index.item_ids[p], share) for t, p, share in index.search(data, starts)]
                    k += len(starts) - 1
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "share"]).astype({"doc_id": "Int64", "item_id": "int64", "share": float})

        hits = materialize(docs.select("doc_id", "text").mapInPandas(search, schema))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return spark.createDataFrame([], schema)
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def run_find_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    return find_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
