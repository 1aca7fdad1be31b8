"""Text quality learned from trusted good documents and unlabelled ones (positive-unlabelled learning).

Unlabelled web text mixes good and bad.  With the share of good text in it (the class prior), the
error on bad text can be estimated without a bad example: what the unlabelled text costs, less what its
good part costs.  That difference can turn negative when a model overfits, so training keeps it at
zero or above (the non-negative risk).  The model is logistic over measures of style.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.llm.features import chunks, style
from curatorium.llm.tables import read_table, stored

EXAMPLES = 10_000  # trusted documents, and as many unlabelled ones, that weights are fitted on, at most
GOOD = 0.3


class Model(NamedTuple):
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # the last is the bias
    prior: float


def _inputs(x: np.ndarray, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    z = np.clip((x - center) / spread, -8, 8)
    return np.column_stack([z, np.abs(z), np.ones(len(z))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def minimise_risk(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = 1500, rate: float = 0.02, penalty: float = 1e-4) -> np.ndarray:
    """Weights of least non-negative risk; with `prior` None, those that tell `good` from `mixed`."""
    w, first, second, total, late = np.zeros(good.shape[1]), 0.0, 0.0, 0.0, 2 * steps // 3
    for step in range(1, steps + 1):
        p, u = _sigmoid(good @ w), _sigmoid(mixed @ w)
        as_good, good_as_bad, mixed_as_bad = -(1 - p) @ good / len(good), p @ good / len(good), u @ mixed / len(mixed)
        if prior is None:
            gradient = as_good + mixed_as_bad
        else:
            bad_risk = np.logaddexp(0, mixed @ w).mean() - prior * np.logaddexp(0, good @ w).mean()
            gradient = prior * as_good + (mixed_as_bad - prior * good_as_bad if bad_risk >= 0 else 0)
        gradient = gradient + penalty * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        total = total + (w if step > late else 0)
    return total / (steps - late)  # the last steps move to and fro where the estimated risk meets zero


def estimate_prior(good: np.ndarray, cutoffs: np.ndarray, mixed_shares: np.ndarray) -> float:
    """Share of good text in unlabelled text, from scores that are higher for good text.

    `mixed_shares` tells which share of the unlabelled text scores at least each cutoff.  That is no less
    than its good part does, so the least ratio of the two tails bounds the share of good text.
    """
    ratios = [share / (good >= c).mean() for c, share in zip(cutoffs, mixed_shares)]
    return float(np.clip(min(ratios), 0.05, 0.98))


def shares_above(styles: DataFrame, score: Callable[[np.ndarray], np.ndarray], cutoffs: np.ndarray) -> np.ndarray:
    """Which share of all documents scores at least each cutoff, counted where the documents are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(cutoffs) + 1, dtype=np.int64)
        for batch in batches:
            if len(batch):
                scores = score(np.stack(batch["style"]))
                total += [len(scores), *((scores >= c).sum() for c in cutoffs)]
        yield pd.DataFrame({"cutoff": range(len(total)), "n": total})

    rows = styles.select("style").mapInPandas(count, "cutoff int, n bigint").groupBy("cutoff").agg(F.sum("n").alias("n")).orderBy("cutoff").collect()
    number = np.array([r.n for r in rows], dtype=float)
    return number[1:] / number[0]


def measured(docs: DataFrame) -> DataFrame:
    """`doc_id` and the style measures of every text."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, (data, starts) in _numbered(batch["text"].tolist()):
                rows = style(data, starts)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[k:k + len(rows)].astype("Int64"), "style": list(rows)})

    return docs.select("doc_id", "text").mapInPandas(measure, "doc_id bigint, style array<double>")


def _numbered(texts: list[str | None]) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    k = 0
    for data, starts in chunks(texts):
        yield k, (data, starts)
        k += len(starts) - 1


def train(styles: DataFrame, trusted: DataFrame, examples: int = EXAMPLES) -> Model | None:
    """Learn from `trusted` document ids and from documents of no known quality; None without trusted ones.

    Weights are fitted on at most `examples` of each, those with the smallest id hashes.  The class prior
    comes from the scores of all documents.
    """

    def some(rows: DataFrame) -> np.ndarray:
        ids = rows.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
        found = styles.join(ids, "doc_id", "left_semi").toPandas().sort_values("doc_id")
        return np.array(found["style"].tolist())

    good, mixed = some(trusted), some(styles)
    if not len(good) or not len(mixed):
        return None
    center, spread = np.median(good, axis=0), np.maximum(good.std(axis=0), 0.02)
    a, b = _inputs(good, center, spread), _inputs(mixed, center, spread)
    w = minimise_risk(a, b, None, steps=500)
    # Tails hold at least half of the good text, so that chance doesn't decide.
    cutoffs = np.quantile(a @ w, np.linspace(0, 0.5, 51))
    prior = estimate_prior(a @ w, cutoffs, shares_above(styles, lambda x: _inputs(x, center, spread) @ w, cutoffs))
    return Model(center, spread, minimise_risk(a, b, prior), prior)


def held_out(doc_id="doc_id"):
    """Every fifth document by the checksum of its id is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A quality score for every whole text, and whether it is at least `GOOD`.

    Null and empty texts are scored like any other text without words; every score is 0 if nothing is trusted.
    """
    styles = stored(measured(docs), "style")
    model = train(styles.where(~held_out()), labels.where((F.col("quality") == 1) & ~held_out()))
    if model is None:
        scored = styles.select("doc_id", F.lit(0.0).alias("score"))
    else:
        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            return pd.Series(_sigmoid(_inputs(np.stack(rows), model.center, model.spread) @ model.weights) if len(rows) else [], dtype=float)

        scored = styles.select("doc_id", score("style").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
