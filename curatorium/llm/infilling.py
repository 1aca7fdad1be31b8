"""Fill-in-the-middle training texts: a document's middle is moved to its end, behind markers.

The work is done on whole Arrow batches: texts become lists of units, the lists are flattened with
the number of the text that each unit belongs to, every unit gets its ordinal and with it its role
(prefix, middle or suffix), and the units of each role are put together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from curatorium.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKER = "<[PSM]>"
PLAIN_FROM, SUFFIX_FIRST_BELOW = 90, 20  # percent
DRAWS = ("h1", "h2", "h3", "h4")

# One unit of UTF-8: a run of ASCII letters, another ASCII character, or one beyond ASCII.
UNIT = rb"[A-Za-z]+|[\x00-\x40\x5b-\x60\x7b-\x7f]|[\xc0-\xff][\x80-\xbf]*"
END = b"\xff"  # never part of UTF-8

COLUMNS = "doc_id {id}, n long, form string, text string, prefix_chars long, middle_chars long"


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2^32 that depend on `key` and `seed` only, however the data is split; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substr(digest, F.lit(8 * k + 1), F.lit(8)), 16, 10).cast("long").alias(name) for k, name in enumerate(DRAWS)]


def _joined(units: pa.Array, lengths: pa.Array) -> pa.Array:
    """Consecutive runs of `units`, as long as `lengths` says, each as one string."""
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(lengths)]).cast(pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units), pa.scalar(b"", units.type))


def rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One batch of (doc_id, text, four draws) in the columns of `COLUMNS`."""
    text = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
    units = pc.split_pattern(pc.replace_substring_regex(text, pattern=UNIT, replacement=rb"\0" + END), pattern=END)
    lengths = pc.list_value_length(units).cast(pa.int64())
    number = pc.subtract(lengths, 1)  # each list ends in an empty unit
    h1, h2, h3, h4 = (batch.column(name) for name in DRAWS)

    def remainder(value: pa.Array, by) -> pa.Array:
        return pc.subtract(value, pc.multiply(pc.divide(value, by), by))

    cuts = [remainder(h, lengths) for h in (h1, h2)]
    first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    starts = pc.subtract(pc.cumulative_sum(lengths), lengths)
    ordinal = pc.subtract(pa.array(range(len(flat)), pa.int64()), starts.take(parent))
    in_prefix, in_suffix = pc.less(ordinal, first.take(parent)), pc.greater_equal(ordinal, second.take(parent))
    prefix = _joined(flat.filter(in_prefix), first)
    middle = _joined(flat.filter(pc.invert(pc.or_(in_prefix, in_suffix))), pc.subtract(second, first))
    suffix = _joined(flat.filter(in_suffix), pc.subtract(lengths, second))

    plain = pc.or_(pc.or_(pc.equal(number, 0), pc.match_substring_regex(text, MARKER)),
                   pc.greater_equal(remainder(h3, 100), PLAIN_FROM))
    suffix_first = pc.less(remainder(h4, 100), SUFFIX_FIRST_BELOW)

    def pieces(*parts) -> pa.Array:
        parts = [pa.scalar(p, pa.large_binary()) if isinstance(p, bytes) else p for p in parts]
        return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))

    moved = pc.if_else(suffix_first, pieces(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
                       pieces(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))

    def chars(part: pa.Array) -> pa.Array:
        return pc.if_else(plain, None, pc.utf8_length(part.cast(pa.large_string())).cast(pa.int64()))

    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), number, pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
         pc.if_else(plain, text, moved).cast(pa.string()), chars(prefix), chars(middle)],
        names=["doc_id", "n", "form", "text", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Per row of `docs`: `doc_id`, the number `n` of units, `form`, the new `text`, and the lengths of its prefix and middle.

    `form` is `psm` (prefix, suffix, middle), `spm` (suffix first) or `plain`: one text in ten, and every
    text that is empty or holds a marker, stays as it is and has null lengths.  Where a text is cut
    depends on its id and `seed` alone, so repeated rows give equal results; a null text counts as
    empty, and rows without an id share their draws.  Other columns of `docs` are left out.
    """
    rows = docs.select("doc_id", "text", *draws(F.col("doc_id"), seed))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(rearrange, (b for b in batches if len(b)))

    return rows.mapInArrow(convert, COLUMNS.format(id=docs.schema["doc_id"].dataType.simpleString()))


def original_text(form: Column, text: Column) -> Column:
    """The document that `fill_in_middle` made `text` of."""
    part = F.split(text, MARKER, -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(text))


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's training text and of the text restored from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("form"), F.col("text")), 256).alias("restored_sha256"))
