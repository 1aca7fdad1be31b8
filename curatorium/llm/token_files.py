"""Token-id files: the ids of many documents in one array, with Elias-Fano coded boundaries and document ids.

Layout of a file, all numbers little-endian:

    magic "TOKIDEF2" | documents u64 | ids u64 | bytes per id u32 | documents without an id u32 | first document id i64
    ends     of the documents, an Elias-Fano sequence
    doc_ids  less the first, an Elias-Fano sequence; documents without an id come before them
    ids      u16 or u32 each

and of a sequence of non-decreasing numbers:

    low bits u64 | high bytes u64
    samples u64[numbers // 64 + 1]      bit positions of every 64th number
    low     packed low bits of each number
    high    one bit per number, at (number >> low bits) + its place

Number k is found from the k-th set bit of `high` (its nearest sample says where to start counting) and
k's low bits, at about 2 + log2(mean step) bits each.  A folder of files also holds `manifest`, a Parquet table
written last that says which files count and how many ids come before each.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from curatorium.llm.tables import materialize, read_table, shared_folder
from curatorium.llm.tokens import default_tokenizer_file, encoder

MAGIC = b"TOKIDEF2"
MANIFEST = "manifest"
SAMPLE = 64
END_ID = 2
IDS_PER_FILE = 1 << 23
READING_TASKS = 20_000


def _padded(data: bytes) -> bytes:
    return data + b"\0" * (-len(data) % 8)


class Sequence:
    """Non-decreasing numbers below 2^64 in Elias-Fano form."""

    def __init__(self, number: int, low_bits: int, samples: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.number, self.low_bits, self.samples, self.low, self.high = number, low_bits, samples, low, high

    @classmethod
    def of(cls, numbers: np.ndarray) -> "Sequence":
        numbers = np.asarray(numbers).astype(np.uint64)
        number, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
        low_bits = max(0, (top // max(number, 1)).bit_length() - 1)
        positions = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(number)
        high = np.zeros((int(positions[-1]) + 1 if number else 0), dtype=np.uint8)
        high[positions] = 1
        low = (numbers[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return cls(number, low_bits, positions[::SAMPLE].astype("<u8"),
                   np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        head = np.array([self.low_bits, len(self.high)], dtype="<u8").tobytes()
        return head + self.samples.tobytes() + _padded(self.low.tobytes()) + _padded(self.high.tobytes())

    @classmethod
    def read(cls, data: bytes, number: int, at: int) -> tuple["Sequence", int]:
        """The sequence of `number` numbers at a place of `data`, and the place after it."""
        low_bits, high_bytes = (int(x) for x in np.frombuffer(data, "<u8", 2, at))
        samples = np.frombuffer(data, "<u8", -(-number // SAMPLE), at + 16)
        at += 16 + samples.nbytes
        low = np.frombuffer(data, np.uint8, -(-number * low_bits // 8), at)
        at += -(-len(low) // 8) * 8
        return cls(number, low_bits, samples, low, np.frombuffer(data, np.uint8, high_bytes, at)), at + -(-high_bytes // 8) * 8

    def select(self, k: int) -> int:
        """Number `k`, reading only the bits between two samples."""
        at = int(self.samples[k // SAMPLE])
        until = int(self.samples[k // SAMPLE + 1]) + 1 if k // SAMPLE + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[at // 8:-(-until // 8)], bitorder="little")[at % 8:]
        position = at + int(np.flatnonzero(bits)[k % SAMPLE])
        first = k * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8], bitorder="little")
        low = sum(int(b) << i for i, b in enumerate(bits[first % 8:first % 8 + self.low_bits]))
        return ((position - k) << self.low_bits) | low

    def all(self) -> np.ndarray:
        """All numbers, as u64."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.number] - np.arange(self.number)
        bits = np.unpackbits(self.low, bitorder="little")[:self.number * self.low_bits]
        low = bits.reshape(self.number, self.low_bits).astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low.astype(np.uint64)


def to_bytes(documents: list[bytes], doc_ids: list[int | None], id_bytes: int) -> bytes:
    """A whole file for documents given as unsigned 32-bit ids, in ascending order of `doc_ids`, None first."""
    ends = np.cumsum([len(d) // 4 for d in documents], dtype=np.int64)
    known = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
    first = known[:1] if len(known) else np.zeros(1, np.int64)
    head = (np.array([len(ends), ends[-1] if len(ends) else 0], dtype="<u8").tobytes()
            + np.array([id_bytes, len(doc_ids) - len(known)], dtype="<u4").tobytes() + first.astype("<i8").tobytes())
    ids = np.frombuffer(b"".join(documents), dtype="<u4").astype(f"<u{id_bytes}").tobytes()
    steps = known.view(np.uint64) - first.view(np.uint64)  # right for any two ids, as both wrap at 2^64
    return MAGIC + head + Sequence.of(ends).to_bytes() + Sequence.of(steps).to_bytes() + ids


class TokenFile:
    """A token-id file in memory (or memory-mapped): documents by number, without unpacking the others."""

    def __init__(self, data: bytes):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token-id file")
        number, self.n_ids = (int(x) for x in np.frombuffer(data, "<u8", 2, 8))
        id_bytes, self.without_id = (int(x) for x in np.frombuffer(data, "<u4", 2, 24))
        self.first_id = int(np.frombuffer(data, "<i8", 1, 32)[0])
        self.boundaries, at = Sequence.read(data, number, 40)
        self.known_ids, at = Sequence.read(data, number - self.without_id, at)
        self.ids = np.frombuffer(data, f"<u{id_bytes}", self.n_ids, at)

    def __len__(self) -> int:
        return self.boundaries.number

    def __getitem__(self, k: int) -> np.ndarray:
        return self.ids[self.boundaries.select(k - 1) if k else 0:self.boundaries.select(k)]

    def doc_id(self, k: int) -> int | None:
        return None if k < self.without_id else self.first_id + self.known_ids.select(k - self.without_id)

    def ends(self) -> np.ndarray:
        """Where each document ends among the file's ids."""
        return self.boundaries.all().astype(np.int64)

    def doc_ids(self) -> pd.array:
        known = (self.known_ids.all() + np.array([self.first_id]).view(np.uint64)).view(np.int64)
        return pd.array([None] * self.without_id + known.tolist(), dtype="Int64")


def _file_system(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                      ids_per_file: int = IDS_PER_FILE) -> None:
    """Write the ids of all documents, each closed by `end_id`, in ascending `doc_id` order, to a new folder.

    `folder` is a local or remote folder that every executor can write to (anything pyarrow opens).  A
    repeated task writes files of new names; the manifest lists only those of the attempt that Spark
    counted.  Null ids come first; null texts count as empty.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        tokenizer = encoder(tokenizer_file)
        id_bytes = 2 if max(tokenizer.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        target, root = _file_system(folder)
        target.create_dir(root, recursive=True)
        part, before, held, doc_ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pd.DataFrame:
            name = f"{part:06d}-{before:012d}-{uuid.uuid4().hex}.ids"
            with target.open_output_stream(f"{root}/{name}") as out:
                out.write(to_bytes(held, doc_ids, id_bytes))
            return pd.DataFrame({"part": [part], "before": [before], "name": [name], "n_ids": [size]})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), tokenizer.encode_all(batch["text"].tolist())):
                held.append(ids + end)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(held[-1]) // 4
                if size >= ids_per_file:
                    yield close()
                    before, held, doc_ids, size = before + size, [], [], 0
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = materialize(ordered.mapInPandas(write, "part int, before bigint, name string, n_ids bigint"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    files = files.join(F.broadcast(parts), "part")  # two numbers for every task that wrote files
    files.select("name", (F.col("first") + F.col("before")).alias("first"), "n_ids").write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from a folder's files: its id, where it starts among all ids, how many it has, and their checksum."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, root = _file_system(folder)
        for batch in batches:
            for name, first in zip(batch["name"], batch["first"]):
                with source.open_input_file(f"{root}/{name}") as f:
                    file = TokenFile(f.read())
                ends = file.ends()
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": file.doc_ids(), "start": starts + first, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]})

    files = spark.read.schema("name string, first bigint, n_ids bigint").parquet(f"{folder}/{MANIFEST}")
    tasks = min(max(files.count(), 1), READING_TASKS)  # the manifest itself would fill one task
    return files.repartitionByRange(tasks, "first").mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, folder: str | None = None) -> DataFrame:
    """Write all documents to token-id files and read them back.  An empty table gives no files and no rows."""
    folder = folder or shared_folder(docs.sparkSession, "token-ids")
    write_token_files(docs, folder, tokenizer_file or default_tokenizer_file())
    return read_token_files(docs.sparkSession, folder)


def run_encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    return encode_documents(read_table(spark, folder, "documents"))
