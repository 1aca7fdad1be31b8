"""Pack tokenized documents into as few fixed-length training sequences as possible.

The plan needs only how many pieces there are of each length, at most `capacity` numbers, so it is
made on the driver whatever the corpus size.  It follows the linear grouping scheme for bin packing:

1. Large lengths are sorted and cut into groups of equal cardinality; each group counts as its largest length.
2. With so few sizes left, a linear program over whole-sequence configurations, solved by column
   generation, says how often each configuration is used.
3. Actual pieces take the slots: the longest left that fit a slot and the room earlier slots spared.
4. What rounding left over, and all small pieces, fill the gaps by best fit, longest first.

Pieces of one length are interchangeable.  The plan is a list of runs ("pieces 1000 to 1499 of
length 700 go to sequences 80 to 579 at offset 512"), and Spark looks up each piece's run.  The ids
themselves are written once, and join their places at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.llm.tables import read_table, stored
from curatorium.llm.tokens import default_tokenizer_file, encoder
from curatorium.operators.numbering import number_rows

CAPACITY = 2048
SEPARATOR_ID = 0
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, separator: int = SEPARATOR_ID) -> DataFrame:
    """Tokenize each document, end it with `separator`, and cut it into pieces of at most `capacity` ids.

    Only a document longer than `capacity` is cut; all its pieces but the first are full.  A null or
    empty text is one piece holding the separator.  `ids` are little-endian unsigned 32-bit numbers.
    """
    end = np.array([separator], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], tokenizer.encode_all(batch["text"].tolist())):
                ids += end
                total = len(ids) // 4
                edge, start, piece = total % capacity or capacity, 0, 0
                while start < total:
                    part = ids[4 * start:4 * edge]
                    rows.append((doc_id, piece, start, edge - start, zlib.crc32(part), part))
                    start, edge, piece = edge, edge + capacity, piece + 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


class Plan:
    """Runs of equal pieces: which sequences, and which offset there, the pieces of a length go to."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self._next = np.zeros(capacity + 1, dtype=np.int64)
        self._open: dict[int, list[tuple[int, int]]] = {}  # free ids -> [(first sequence, number of sequences)]

    def place(self, length: int, first: int, number: int, offset: int) -> None:
        """The next `number` pieces of `length` go to as many sequences, from `first` on, at `offset`."""
        self.runs.append((length, int(self._next[length]), first, offset))
        self._next[length] += number

    def open(self, free: int, first: int, number: int) -> None:
        if free and number:
            self._open.setdefault(free, []).append((first, number))

    def best_fit(self, length: int, number: int) -> None:
        """Put `number` pieces of `length` where they leave the least room, in new sequences if nowhere."""
        while number:
            free = min((f for f in self._open if f >= length), default=None)
            if free is None:
                free, first = self.capacity, self.sequences
                there = -(-number // (free // length))
                self.sequences += there
            else:
                first, there = self._open[free].pop()
                if not self._open[free]:
                    del self._open[free]
            each = min(free // length, number)
            taken = min(there, number // each)
            for k in range(each):
                self.place(length, first, taken, self.capacity - free + k * length)
            self.open(free - each * length, first, taken)
            self.open(free, first + taken, there - taken)
            number -= each * taken


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of sizes that fits (unbounded knapsack)."""
    worth = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        gains = np.where(sizes <= room, values + worth[np.maximum(room - sizes, 0)], -1.0)
        k = int(gains.argmax())
        worth[room], choice[room] = (gains[k], k) if gains[k] > worth[room - 1] else (worth[room - 1], -1)
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """How often to use which configuration (columns) so that the fewest sequences hold `demand`, fractions allowed."""
    basis = np.diag(np.maximum(capacity // sizes, 1)).astype(float)
    inverse = np.linalg.inv(basis)
    use = inverse @ demand
    for step in range(rounds):
        column = _best_configuration(sizes, inverse.sum(axis=0), capacity)
        if inverse.sum(axis=0) @ column <= 1 + 1e-7:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = column
        inverse = np.linalg.inv(basis)
        use = inverse @ demand
    return basis.astype(np.int64), np.maximum(use, 0)


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY, groups: int = 64, small: float = 1 / 3) -> Plan:
    """Plan sequences for `counts[length]` pieces of each length up to `capacity`."""
    plan, left = Plan(capacity), np.array(counts, dtype=np.int64)
    large = np.arange(capacity, int(capacity * small), -1)
    total = int(left[large].sum())
    if total:
        edges = np.unique(np.linspace(0, total, min(groups, total) + 1).round().astype(np.int64))
        sizes = large[np.searchsorted(np.cumsum(left[large]), edges[:-1], side="right")]
        columns, use = configurations(sizes, np.diff(edges).astype(float), capacity)
        for column, times in zip(columns.T, np.floor(use + 1e-6).astype(np.int64)):
            slots = np.repeat(sizes, column)
            while times:
                # Each slot takes the longest pieces left that fit it and the room that earlier slots spared.
                lengths, used, room = [], {}, capacity - int(slots.sum())
                for slot in slots:
                    room += int(slot)
                    length = next((x for x in range(room, 0, -1) if left[x] > used.get(x, 0)), 0)
                    if length:
                        lengths.append(length)
                        used[length] = used.get(length, 0) + 1
                        room -= length
                if not lengths:
                    break
                step = int(min([times, *(left[x] // n for x, n in used.items())]))
                offset = 0
                for length in lengths:
                    plan.place(length, plan.sequences, step, offset)
                    left[length] -= step
                    offset += length
                plan.open(capacity - offset, plan.sequences, step)
                plan.sequences += step
                times -= step
    for length in range(capacity, 0, -1):
        plan.best_fit(length, int(left[length]))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of 1 to `capacity`.

    Sequences are filled from offset 0 without gaps.  `pieces` must be a stored table: it is read
    once to count lengths and once to number the pieces of each length.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, number in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = number
    runs = np.array(sorted(plan_sequences(counts, capacity).runs), dtype=np.int64).reshape(-1, 4)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = rank.to_numpy() - 1
        run = runs[np.searchsorted(keys, (length.to_numpy() << 48) + rank, side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + rank - run[:, 1], "offset": run[:, 3]})

    ranked = number_rows(pieces, ["length"], ["doc_id", "piece"], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack all documents: each piece with its `ids`, `sequence_id` and `offset` there.

    The pieces of a sequence, joined by `offset`, are its ids.  Rows with a null id are packed like any
    other, repeated rows once each; an empty table gives no rows.
    """
    pieces = cut_pieces(docs, tokenizer_file or default_tokenizer_file(), capacity)
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("_row", "doc_id", "piece", "length"), capacity)
    return pieces.join(places.select("_row", "sequence_id", "offset"), "_row").drop("_row")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece went, with a checksum in place of its ids."""
    return pack_documents(read_table(spark, folder, "documents")).drop("ids")
