"""Documents that share most of their word n-grams, by a rare-first prefix join.

Two sets of size p and q are similar if they share 80 % of their union.  Ordered from the rarest n-gram
on, such sets share one within their first fifth, so only these prefixes are joined.  What is left are
candidates that three filters thin out before any set is read: their lengths must agree, enough n-grams
must follow the shared one (position), and parity bits of both sets bound what they don't share
(suffix).  Each pair that remains is compared once, on whole sets.

Within a large group of copies nearly every pair is similar, and the group is known long before all of
its pairs are compared.  So where many documents have an n-gram, they are first compared with a central one, and only
n-grams that still lead from one group to another are joined in full.  This changes the work, not the
groups: every pair between different groups that could be similar is compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from curatorium.llm.tables import BROADCAST_ROWS, read_table, stored
from curatorium.operators.components import connected_components
from curatorium.session import broadcast_if_few

NGRAM, PERCENT = 5, 80
SLOT_BITS = 20  # n-grams are counted in 2^20 slots, whatever the size of the corpus
COMMON = 10_000  # n-grams counted this much above the average are joined without being sorted together first
STAR_ROUNDS = 3
SHARED_BY_MANY = 8  # n-grams of more classes than this are first compared with a central document only
CROWDED = 20  # pairs for each row from which on that is done again, with other central documents
PARITY = 512
FINE_PARITY = 4096  # bits of the few sets that are read; in sets of over a thousand n-grams, PARITY bits tell little
_REST = np.uint64(64 - SLOT_BITS)
_LOW = np.uint64((1 << (64 - SLOT_BITS)) - 1)
_SIGN = np.uint64(1 << 63)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PARTS = 256
_CHUNK = 1 << 20


class _WordHashes(dict):
    """Hashes of the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def ngram_hashes(text: str | None, size: int, hashes: dict) -> np.ndarray:
    """64-bit hashes of all word n-grams of a text, repeats included; a shorter text is one n-gram, an empty one none.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    taken = min(size, len(words))
    mixed = np.full(len(words) - taken + 1, taken, np.uint64)
    for k in range(taken):
        mixed = (mixed ^ values[k:k + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return mixed


def slot_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many n-grams of all documents fall into each slot."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, hashes, held, number = np.zeros(1 << SLOT_BITS, np.int64), _WordHashes(), [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append((ngram_hashes(text, size, hashes) >> _REST).astype(np.int64))
                number += len(held[-1])
                if number >= _CHUNK:
                    total += np.bincount(np.concatenate(held), minlength=len(total))
                    held, number = [], 0
        if held:
            total += np.bincount(np.concatenate(held), minlength=len(total))
        yield pd.DataFrame({"part": range(_PARTS), "counts": [zlib.compress(p.tobytes(), 1) for p in np.split(total, _PARTS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        yield pd.DataFrame({"part": list(sums), "counts": [zlib.compress(s.tobytes(), 1) for s in sums.values()]})

    schema = "part int, counts binary"
    rows = docs.select("text").mapInPandas(count, schema).repartition("part").mapInPandas(add, schema).collect()
    total = np.zeros((_PARTS, (1 << SLOT_BITS) // _PARTS), np.int64)
    for part, counts in rows:
        total[part] = np.frombuffer(zlib.decompress(counts), np.int64)
    return total.ravel()


class RareFirst:
    """Turns n-gram hashes into numbers that sort from the rarest slot to the most common one."""

    def __init__(self, counts: np.ndarray):
        order = np.argsort(counts, kind="stable")
        self.place = np.empty(len(counts), np.uint32)
        self.place[order] = np.arange(len(counts), dtype=np.uint32)
        common = int(np.searchsorted(counts[order], counts.mean() + COMMON))
        self.common_from = (common << int(_REST)) - (1 << 63)  # as a signed number; beyond all if none is common

    def ordered_set(self, hashes: np.ndarray) -> np.ndarray:
        return np.unique((self.place[hashes >> _REST].astype(np.uint64) << _REST) | (hashes & _LOW))


def _signed(values: np.ndarray) -> np.ndarray:
    """The same order in Spark's signed longs."""
    return (values ^ _SIGN).view(np.int64)


def _parity(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """Whether each of `bits` slots has an odd number of the n-grams, 64 slots to a number."""
    odd = np.bincount((ngrams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _key(ordered: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(ordered.tobytes())


def signatures(docs: DataFrame, order: RareFirst, size: int, percent: int) -> DataFrame:
    """Per document: a key that equal sets share, the set's size, its rarest n-grams and its parity bits."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = order.ordered_set(ngram_hashes(text, size, hashes))
                number = len(found)
                prefix = found[:number - -(-percent * number // 100) + 1]
                rows.append((_key(found), number, _signed(prefix), _parity(found, PARITY)))
            key, number, prefix, parity = map(list, zip(*rows)) if rows else ([], [], [], [])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": key, "n_shingles": number, "prefix": prefix, "parity": parity})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        sign, f"doc_id {id_type}, key binary, n_shingles long, prefix array<long>, parity array<long>")


def ngram_sets(docs: DataFrame, classes: DataFrame, order: RareFirst, size: int) -> DataFrame:
    """(class, size, parity, ngrams) of the given classes (class, key, doc_id), each read from one of its documents."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [order.ordered_set(ngram_hashes(text, size, hashes)) for text in batch["text"]]
            right = [_key(s) == key for s, key in zip(sets, batch["key"])]  # ids may repeat with other texts
            yield pd.DataFrame({"class": batch["class"], "size": [len(s) for s in sets], "parity": [_parity(s, FINE_PARITY) for s in sets],
                                "ngrams": [_signed(s) for s in sets]})[right]

    few = classes.count() <= BROADCAST_ROWS
    named = classes.select("class", "key", F.col("doc_id").alias("named_id"))
    texts = docs.select("doc_id", "text").join(F.broadcast(named) if few else named, F.col("doc_id").eqNullSafe(F.col("named_id")))
    return texts.select("class", "key", "text").mapInPandas(read, "class long, size long, parity array<long>, ngrams array<long>")


def _may_match(a: str, b: str, percent: int) -> Column:
    """Lengths agree, and enough n-grams follow the shared one in both sets."""
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    after = F.least(F.col(f"{a}.size") - F.col(f"{a}.pos"), F.col(f"{b}.size") - F.col(f"{b}.pos"))
    lengths = 100 * F.least(f"{a}.size", f"{b}.size") >= percent * F.greatest(f"{a}.size", f"{b}.size")
    return lengths & ((100 + percent) * after >= percent * sizes)


def _close_pairs(pairs: DataFrame, classes: DataFrame, bits: int, percent: int) -> DataFrame:
    """The pairs (a, b) that the sizes and the parity bits of `classes` allow to be similar."""
    left, right = (classes.select(*(F.col(c).alias(f"{c}_{s}") for c in ("class", "size", "parity"))) for s in "ab")
    differ = sum((F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(bits // 64)), F.lit(0))
    sizes = F.col("size_a") + F.col("size_b")
    return pairs.join(left, F.col("a") == F.col("class_a")).join(right, F.col("b") == F.col("class_b")).where(
        (100 + percent) * (sizes - differ) >= 2 * percent * sizes).select("a", "b")


def similar_pairs(pairs: DataFrame, classes: DataFrame, read_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar, each compared once.

    Only sets that the parity bits leave in are read, and of these only pairs that finer bits leave in are brought together.
    """
    close = stored(_close_pairs(pairs.distinct(), classes, PARITY, percent), "candidate-pairs")
    wanted = close.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    sets = stored(read_sets(classes.join(wanted, "class", "left_semi")), "ngram-sets")
    close = stored(_close_pairs(close, sets, FINE_PARITY, percent).distinct(), "close-pairs")
    first = sets.select(F.col("class").alias("a"), F.col("ngrams").alias("of_a")).join(close.select("a").distinct(), "a", "left_semi")
    whole = close.join(sets.select(F.col("class").alias("b"), F.col("ngrams").alias("of_b")), "b").join(first, "a")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return whole.where((100 + percent) * common >= percent * (F.size("of_a") + F.size("of_b"))).select("a", "b")


def _between_groups(rows: DataFrame, links: DataFrame) -> DataFrame:
    """`rows` with the group that `links` put each class in, without n-grams found in one group only."""
    groups = broadcast_if_few(connected_components(links).withColumnRenamed("node", "class"))
    rows = rows.drop("group").join(groups, "class", "left").withColumn("group", F.coalesce("component", "class")).drop("component")
    across = rows.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return stored(rows.join(across.select("token"), "token", "left_semi"), "shared-ngrams")


def _crowded(rows: DataFrame) -> bool:
    """Whether joining all rows of each n-gram would give many times more pairs than there are rows."""
    left = rows.groupBy("token").count().agg(F.sum("count").alias("rows"), F.sum(F.col("count").cast("double") ** 2).alias("pairs")).first()
    return (left.pairs or 0) > CROWDED * (left.rows or 0)


def _centres(rows: DataFrame, number: int) -> DataFrame:
    """One row for each n-gram that many classes have: where it stands first, and another one in each later round."""
    order = F.col("pos") if number == 0 else F.xxhash64("class", F.lit(number))
    centre = F.min(F.struct(order.alias("order"), "class", "pos", "size", "group")).alias("c")
    return rows.groupBy("token").agg(F.count(F.lit(1)).alias("classes"), centre).where(F.col("classes") > SHARED_BY_MANY).select("token", "c.*")


def similarity_links(shared: DataFrame, classes: DataFrame, read_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) that connect exactly the classes which similar pairs connect.

    `shared` holds the prefix n-grams (token, class, size, pos) that several classes may have.
    """
    links = None
    rows = shared.withColumn("group", F.col("class"))
    for number in range(STAR_ROUNDS):
        if number and not _crowded(rows):
            break
        centre = stored(_centres(rows, number), "central-documents")
        if centre.isEmpty():
            break
        star = rows.alias("x").join(centre.alias("y"), "token").where((F.col("x.group") != F.col("y.group")) & _may_match("x", "y", percent))
        ends = F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")
        found = stored(similar_pairs(star.select(*ends), classes, read_sets, percent), "similar-pairs")
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        rows = _between_groups(rows, links)
    rest = rows.alias("x").join(rows.alias("y"), "token").where(
        (F.col("x.class") < F.col("y.class")) & (F.col("x.group") != F.col("y.group")) & _may_match("x", "y", percent))
    found = similar_pairs(rest.select(F.col("x.class").alias("a"), F.col("y.class").alias("b")), classes, read_sets, percent)
    return found if links is None else links.unionByName(found)


def similar_documents(docs: DataFrame, size: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_shingles` and `component_id`.

    `n_shingles` counts the distinct word n-grams (`size` words; a shorter text is one n-gram).  Two
    documents are linked if they share at least `percent` of all n-grams that either has, and
    `component_id` is the smallest id among those that links lead to, the document's own included.
    Null, empty and blank texts have no n-grams and are linked with nothing, not even each other.
    Repeated rows are returned as often as given; a row without an id is linked like any other but never
    names a group unless no member has an id.
    """
    order = RareFirst(slot_counts(docs, size))
    signed = stored(signatures(docs, order, size, percent).withColumn("row", F.monotonically_increasing_id()), "ngram-signatures")
    classes = signed.where("n_shingles > 0").groupBy("key").agg(
        F.min("row").alias("class"), F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"),
        F.first("parity").alias("parity"), F.first("prefix").alias("prefix"))
    tokens = classes.select("class", "size", F.posexplode("prefix").alias("pos", "token"))
    classes = stored(classes.drop("prefix"), "ngram-classes")

    common = F.col("token") >= F.lit(order.common_from) if order.common_from < 1 << 63 else F.lit(False)
    seen = tokens.where(~common).withColumn("seen", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("seen > 1").drop("seen")
    shared = stored(seen.unionByName(tokens.where(common)), "shared-ngrams")

    links = similarity_links(shared, classes, lambda wanted: ngram_sets(docs, wanted, order, size), percent)
    groups = connected_components(links).withColumnRenamed("node", "class")

    labelled = classes.select("key", "class", "doc_id").join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    named = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members = labelled.join(named, "component").select("key", "component_id")
    with_text = signed.where("n_shingles > 0").join(members, "key").select("doc_id", "n_shingles", "component_id")
    return with_text.unionByName(signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return similar_documents(read_table(spark, folder, "documents"))
