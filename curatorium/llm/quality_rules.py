"""Quality rules whose cutoffs are chosen with a guarantee: few good documents are rejected.

A rule rejects a document when one of its measures exceeds a cutoff.  Labelled documents are a holdout
that tells how many good ones a cutoff would reject.  For each stratum (language) and measure, the
strictest cutoff is taken for which an exact binomial test shows, with Bonferroni's correction for all
tests made, that the rule rejects less than its share of `MOST_REJECTED` of good documents.  Where the
holdout is too small to show that, the rule stays off.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from curatorium.llm.columns import bound
from curatorium.llm.tables import read_table, stored

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MOST_REJECTED = 0.05  # share of good documents that all rules together may reject, in every stratum
ERROR = 0.05  # probability that some chosen cutoff breaks that
# Cutoffs tried, strictest first.
CUTOFFS = {
    "symbol_share": (0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3),
    "capital_share": (0.05, 0.08, 0.12, 0.2, 0.3, 0.5, 0.7),
    "repeat_share": (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4),
    "dup_line_share": (0.05, 0.1, 0.2, 0.3, 0.5),
    "word_length": (6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0),
}


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in `words`."""
    windows = F.arrays_zip(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), F.slice(words, 3, F.greatest(F.size(words), F.lit(1))))
    windows = F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashed = F.sort_array(F.transform(windows, lambda x, k: F.struct(F.xxhash64(x).alias("h"), k.alias("k"))))
    again = bound(hashed, lambda s: F.filter(s, lambda x, i: F.coalesce(
        (x["h"] == F.get(s, i + 1)["h"]) | (x["h"] == F.get(s, i - 1)["h"]),
        x["h"] == F.get(s, i + 1)["h"], x["h"] == F.get(s, i - 1)["h"], F.lit(False))))
    places = F.sort_array(F.transform(again, lambda x: x["k"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(places, start, lambda a, k: F.struct(
        k.alias("last"), (a["n"] + F.least(F.lit(3), k - a["last"])).alias("n")), lambda a: a["n"])


def measures(docs: DataFrame) -> DataFrame:
    """Counts and shares of every whole text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", text.alias("text"), F.array_remove(F.split(text, WHITE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    counted = split.select(
        "doc_id", "lang", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        bound(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup"))).alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"))
    part = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", F.col("lines.dup").alias("n_dup_lines"), "n_repeat_words",
        part(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        part(F.col("capitals"), F.col("word_chars")).alias("capital_share"),
        part(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
        part(F.col("lines.dup"), F.col("lines.all")).alias("dup_line_share"),
        part(F.col("word_chars"), F.col("n_words")).alias("word_length"))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, shifted by eight so that small numbers are exact to ten digits."""
    x = n.cast("double") + 9
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    for k in range(1, 9):
        series = series - F.log(n + k)
    return series


def at_most(k: Column, n: Column, p: float) -> Column:
    """Exact probability of at most `k` successes in `n` trials of chance `p`; 1 where `k` isn't below the mean.

    Sums the terms from k downwards; those over 40 standard deviations away add nothing to a double.
    """
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.least(F.greatest(k, F.lit(1)), (40 * F.sqrt(n * p) + 60).cast("bigint"))
    total = F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), terms), F.struct(first.alias("term"), first.alias("sum")),
        lambda a, j: bound(a["term"] * (k - j + 1) / (n - k + j) * ((1 - p) / p), lambda t: F.struct(t.alias("term"), (a["sum"] + t).alias("sum"))),
        lambda a: a["sum"])
    return F.when(k < n * p, total).otherwise(F.lit(1.0))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, most_rejected: float = MOST_REJECTED, error: float = ERROR) -> DataFrame:
    """One row per language with a cutoff for each measure, null where none is shown to be safe; no row if none is."""
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
    tried = [F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff"), F.count_if(F.col(m) > c).alias("rejected"))
             for m, cs in CUTOFFS.items() for c in cs]
    tests = good.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.array(*tried).alias("tried")).select("lang", "n", F.inline("tried"))
    allowed = error / (len(tried) * F.greatest(good.select(F.count_distinct("lang")).scalar(), F.lit(1)))
    safe = tests.where(at_most(F.col("rejected"), F.col("n"), most_rejected / len(CUTOFFS)) <= allowed)
    return safe.groupBy("lang").agg(*[F.min(F.when(F.col("measure") == m, F.col("cutoff"))).alias(f"most_{m}") for m in CUTOFFS])


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every document, whether it fails the fixed base rules, and whether it is kept.

    Documents of a language without labelled good ones, null included, only meet the base rules.
    """
    measured = stored(measures(docs), "measures")
    cutoffs = choose_cutoffs(measured, labels).withColumnRenamed("lang", "_lang")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    exceeds = [F.coalesce(F.col(m) > F.col(f"most_{m}"), F.lit(False)) for m in CUTOFFS]
    rejected = exceeds[0]
    for x in exceeds[1:]:
        rejected = rejected | x
    return measured.join(cutoffs, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    return apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
