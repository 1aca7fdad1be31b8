"""SimHash near-duplicate groups by the generalised pigeonhole principle.

If two fingerprints differ in at most `distance` bits, and thresholds t1..tm of m bit partitions sum
to `distance - m + 1`, then in some partition i they differ in at most ti bits.  Partitions hold
correlated bits, so some tell fingerprints apart much better than others, and dynamic programming
gives the thresholds that leave the fewest candidates.  The plan changes the work, never the result:
each partition is probed with every value within its threshold, and each candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.operators.components import connected_components
from curatorium.llm.fingerprints import signed, simhash_column
from curatorium.llm.tables import materialize, read_table, stored, without_ids

SHINGLE, DISTANCE = 3, 3
SAMPLED = 20_000  # fingerprints that candidate counts are estimated from


class Partition(NamedTuple):
    bits: tuple[int, ...]
    threshold: int  # -1: not probed


def bit_agreement(fingerprints: DataFrame) -> np.ndarray:
    """64 x 64 correlations of the bits over all fingerprints (4,096 sums, whatever the number of rows)."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((65, 65))
        for batch in batches:
            values = batch["fp"].to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            bits = np.column_stack([bits, np.ones(len(bits), np.float32)])
            total += bits.T @ bits
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel()})

    rows = fingerprints.mapInPandas(sums, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).collect()
    total = np.zeros((65, 65))
    for i, j, n in rows:
        total[i, j] = n
    number = max(total[64, 64], 1)
    mean = total[64, :64] / number
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return (total[:64, :64] / number - np.outer(mean, mean)) / np.outer(spread, spread)


def correlated_partitions(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Cut the 64 bits into equally wide partitions of bits that vary together."""
    left, found = set(range(64)), []
    strength = np.abs(correlation) - np.eye(64)
    for k in range(parts):
        width = (64 * (k + 1)) // parts - (64 * k) // parts
        group = [max(left, key=lambda b: (strength[b, list(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < width:
            group.append(max(left, key=lambda b: (strength[b, group].sum(), -b)))
            left.remove(group[-1])
        found.append(tuple(sorted(group)))
    return found


def _mask(bits: tuple[int, ...]) -> int:
    return sum(1 << b for b in bits)


def _flips(bits: tuple[int, ...], threshold: int) -> list[int]:
    """Masks that change up to `threshold` of the bits."""
    return [_mask(c) for k in range(threshold + 1) for c in combinations(bits, k)]


def estimated_candidates(sample: np.ndarray, number: int, bits: tuple[int, ...], threshold: int) -> float:
    """Pairs of `number` fingerprints that differ in at most `threshold` of `bits`, judged from a sample."""
    if threshold < 0:
        return 0.0
    values, counts = np.unique(sample & np.uint64(_mask(bits)), return_counts=True)
    flips, pairs = _flips(bits, threshold), 0.0
    for flip in flips:
        other = values ^ np.uint64(flip)
        at = np.minimum(np.searchsorted(values, other), len(values) - 1)
        pairs += float((counts * counts[at] * (values[at] == other)).sum())
    pairs -= len(sample)  # each with itself
    even = number * number * len(flips) / 2.0 ** len(bits)
    return max(pairs * (number / max(len(sample), 1)) ** 2, even) / 2


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost that sum to `distance - m + 1`; `costs[i][t + 1]` is partition i's cost at t."""
    best = {0: (0.0, [])}
    for cost in costs:
        best_now: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for t, c in enumerate(cost, start=-1):
                entry = (total + c, chosen + [t])
                if spent + t not in best_now or entry[0] < best_now[spent + t][0]:
                    best_now[spent + t] = entry
        best = best_now
    return best[distance - len(costs) + 1]


def plan_partitions(fingerprints: DataFrame, distance: int = DISTANCE) -> list[Partition]:
    """The number of partitions, their bits and thresholds with the least estimated work."""
    number = fingerprints.count()
    share = min(1.0, 1.2 * SAMPLED / max(number, 1))
    sample = np.array([r.fp for r in fingerprints.sample(share, seed=1).limit(SAMPLED).collect()], dtype=np.int64).view(np.uint64)
    if not len(sample):
        return [Partition(bits, 0) for bits in correlated_partitions(np.eye(64), distance + 1)]
    correlation, plans = bit_agreement(fingerprints), []
    for parts in range(2, distance + 2):
        groups = correlated_partitions(correlation, parts)
        costs = [[0.0] + [estimated_candidates(sample, number, g, t) + 4.0 * number * len(_flips(g, t)) for t in range(min(distance - parts + 1, 1) + 1)] for g in groups]
        if distance - parts + 1 <= sum(len(c) - 2 for c in costs):
            total, thresholds = allocate(costs, distance)
            plans.append((total, [Partition(g, t) for g, t in zip(groups, thresholds)]))
    return min(plans, key=lambda p: p[0])[1]


def fingerprint_links(fingerprints: DataFrame, partitions: list[Partition], distance: int = DISTANCE) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in at most `distance` bits."""

    def keyed(name: str, probes: bool) -> DataFrame:
        keys = [F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(signed(_mask(p.bits)))).bitwiseXOR(F.lit(signed(flip))).alias("value"))
                for k, p in enumerate(partitions) if p.threshold >= 0
                for flip in (_flips(p.bits, p.threshold) if probes else [0])]
        return fingerprints.select(F.col("fp").alias(name), F.inline(F.array(*keys)))

    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    pairs = keyed("a", True).join(keyed("b", False), ["part", "value"]).where(near)
    return pairs.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per document: `fingerprint` (16 hex digits) and `component_id`, the smallest id among all it is linked to.

    Equal fingerprints are linked too.  Null and empty texts have fingerprint zero and are linked like
    any other.  Every row of a repeated document is returned; null ids never name a component unless
    the whole component has no other.
    """
    marked = stored(docs.select("doc_id", simhash_column(shingle)("text").alias("fp")), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = fingerprint_links(distinct.select("fp"), plan_partitions(distinct.select("fp"), distance), distance)
    linked = distinct.join(connected_components(links).withColumnRenamed("node", "fp"), "fp", "left")
    linked = linked.withColumn("component", F.coalesce("component", "fp"))
    named = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(named, "component").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each near-duplicate group: the one with the smallest id.

    Repeated rows of one id count as copies.  Rows without an id can't be named, and stay.
    """
    groups = materialize(near_duplicates(docs).select("doc_id", "component_id"))
    kept = without_ids(docs, groups.where("doc_id <> component_id"))
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return without_ids(kept, repeated).unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_table(spark, folder, "documents"))
