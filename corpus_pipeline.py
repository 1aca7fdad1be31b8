"""From raw documents to packed training sequences, in stages that are each written as Parquet.

Each stage takes what its predecessor kept.  All but the last return the columns of `documents`, and
further columns that it has, whatever their names.  Null and empty texts are kept as documents without
words: they are near duplicates of each other, so one of them stays.  An empty table gives empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.llm.decontamination import find_contaminated
from curatorium.llm.near_duplicates import keep_one_of_each
from curatorium.llm.packing import pack_documents
from curatorium.llm.secrets import redact_secrets
from curatorium.llm.tables import read_table, stored, without_ids
from curatorium.llm.toxicity import train, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier chain calls toxic."""
    return without_toxic(docs, train(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark text."""
    return without_ids(docs, find_contaminated(docs, read_table(spark, folder, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials; the document itself stays."""
    masked = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
