"""Fill-in-the-middle texts against a plain loop, and the exact way back."""

import hashlib
import re

from pyspark.sql import functions as F

from curatorium.llm.infilling import fill_in_middle, original_text


def expected(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", text or "", None, None
    if h4 % 100 < 20:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_matches_a_plain_loop_and_restores_every_text(spark):
    odd = [None, "", " ", "a", "<P>", "x<<S", "<", "é", "a\x00b\n\r\n", "🙂ab🙂 c", "náive <M> x", "<S<P", "﻿  b", "ab" * 3]
    texts = odd * 12 + ["Made up words, 123 of them; é🙂\n" * 60_000]
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, "no id here", "x", 1), (3, "a", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    made = fill_in_middle(docs)
    found = made.withColumn("back", original_text(F.col("form"), F.col("text"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    key = lambda r: (r[0] is None, r[0] or 0)
    for row, (doc_id, text, *_) in zip(sorted(found, key=key), sorted(rows, key=key)):
        assert (row.doc_id, row.n, row.form, row.text, row.prefix_chars, row.middle_chars) == (doc_id, *expected(doc_id, text))
        assert row.back == (text or "")


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
