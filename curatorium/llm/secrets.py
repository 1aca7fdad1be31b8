"""Find credentials in whole texts: fixed patterns, then strings that look like the credentials found.

The patterns find labelled credentials (an assigned password or token, an access key, a long
hexadecimal string).  Their values teach one probabilistic automaton per kind what such a string looks
like; every other string of letters and digits is then scored if it is as long as such credentials are,
and those at least as likely as nearly all held-out credentials are reported too.  Plain words and plain
numbers are never taken for credentials.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.llm.formats import REFUSED, Automaton
from curatorium.llm.tables import read_table, stored

KINDS = ("assign", "access", "hex")
ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
# A whole run of the characters that credentials have, with a digit in it.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z+/_.=-]*+[0-9][A-Za-z0-9+/_.=-]*+")
SHORTEST = 6
EXAMPLES = 3000  # distinct credentials of a kind that its automaton is learned from, at most
FEWEST = 20  # with fewer examples a kind has no automaton
MISSED = 0.01  # share of held-out credentials that may score below the threshold


class Format(NamedTuple):
    """What credentials of a kind look like: an automaton, the least likelihood that counts, and their lengths."""

    automaton: Automaton
    least: float
    shortest: int
    longest: int

    def fits(self, value: str) -> bool:
        return self.shortest <= len(value) <= self.longest and self.automaton.likelihood(value) >= self.least


Span = tuple[str, int, int, str]  # kind, start, end, value


def known_secrets(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then in the order of `KINDS`."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), m[1]) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEXADECIMAL.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, known: list[Span]) -> list[Span]:
    """Other strings of letters and digits, without signs that belong to the sentence, apart from every known span."""
    found, k = [], 0
    known = sorted(known, key=lambda s: s[1])
    for m in CANDIDATE.finditer(text):
        value = m[0].lstrip(".=-")
        start = m.end() - len(value)
        value = value.rstrip(".-")
        if len(value) < SHORTEST or not re.search("[A-Za-z]", value):
            continue
        end = start + len(value)
        while k < len(known) and known[k][2] <= start:
            k += 1
        if not any(a < end and start < b for _, a, b, _ in known[k:k + len(KINDS)]):
            found.append(("format", start, end, value))
    return found


def scan(docs: DataFrame) -> DataFrame:
    """Per document, its known spans and the candidates, with their values."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [known_secrets(t or "") for t in batch["text"]]
            other = [candidates(t or "", k) for t, k in zip(batch["text"], known)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "known": known, "other": other})

    span = "array<struct<kind string, start int, end int, value string>>"
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id bigint, known {span}, other {span}")


def learn_formats(found: DataFrame) -> list[Format]:
    """The formats of the kinds that have examples enough.

    Learns from at most `EXAMPLES` distinct values a kind, those with the smallest hashes of all.  Every
    fifth is held out to set the threshold; those that the automaton refuses have no say in it.
    """
    values = found.select(F.inline("known")).select("kind", "value").distinct()
    formats = []
    for kind in KINDS:
        rows = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES).collect()
        examples = [r.value for r in rows]
        if len(examples) >= FEWEST:
            automaton = Automaton.learn([x for k, x in enumerate(examples) if k % 5])
            scores = sorted(s for s in map(automaton.likelihood, examples[::5]) if s > REFUSED)
            if scores:
                formats.append(Format(automaton, scores[int(MISSED * len(scores))], min(map(len, examples)), max(map(len, examples))))
    return formats


def has_format(value: str, formats: list[Format]) -> bool:
    return any(f.fits(value) for f in formats)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts of each known kind, a checksum of their spans, and all spans as text.

    Spans read `kind:start:end` in code points, end exclusive, comma-joined by start.  Null and empty
    texts have none.
    """
    found = stored(scan(docs), "secrets")
    formats = learn_formats(found)

    @F.pandas_udf("string")
    def all_spans(known: pd.Series, other: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(known, other):
            spans = [(s["start"], KINDS.index(s["kind"]), s["kind"], s["end"]) for s in a]
            spans += [(s["start"], len(KINDS), s["kind"], s["end"]) for s in b if has_format(s["value"], formats)]
            out.append(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))
        return pd.Series(out, dtype=object)

    kinds = F.transform("known", lambda s: s["kind"])
    number = [(F.size("known") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    text = F.array_join(F.transform("known", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *number, F.sha2(text, 256).alias("base_sha256"), all_spans("known", "other").alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """`docs` with every known or likely credential in `text` replaced by `mark`; other columns stay.

    Null and empty texts stay as they are; repeated rows are masked alike.
    """
    formats = learn_formats(stored(scan(docs), "secrets"))

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            known = known_secrets(text or "")
            spans = sorted((a, b) for _, a, b, value in known + [c for c in candidates(text or "", known) if has_format(c[3], formats)])
            parts, at = [], 0
            for a, b in spans:
                if a >= at:
                    parts += [text[at:a], mark]
                at = max(at, b)
            out.append("".join(parts) + text[at:] if spans else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", redact("text"))


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return find_secrets(read_table(spark, folder, "documents"))
