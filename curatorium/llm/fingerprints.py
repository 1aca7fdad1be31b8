"""SimHash fingerprints of whole texts."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash

SEED = 42
_ROWS = 4096


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A shingle counts as
    often as it occurs; a text with fewer words is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(line, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:-shingle] + 1).tolist()]
        hashes = list(map(xxhash.xxh64_intdigest, [line[a:b] for a, b in zip(starts, ends[shingle - 1:].tolist())], repeat(SEED)))
    counts = np.zeros(64, dtype=np.int64)
    values = np.array(hashes, dtype="<u8")
    for k in range(0, len(values), _ROWS):
        counts += np.unpackbits(values[k:k + _ROWS].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(values), bitorder="little").view("<u8")[0])


def signed(value: int) -> int:
    """The same 64 bits as Spark's signed long."""
    return value - (1 << 64) if value >> 63 else value


def simhash_column(shingle: int = 3):
    """A pandas UDF from text to its fingerprint as a signed long."""
    from pyspark.sql import functions as F

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([signed(simhash(t, shingle)) for t in texts], dtype="int64")

    return fingerprint
