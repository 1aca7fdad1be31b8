"""Token ids, token-id files and sequence packing against direct encoding and hand counts."""

import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from curatorium.llm import packing, token_files
from curatorium.llm.tokens import WordCachingEncoder, default_tokenizer_file

# Invented texts with awkward white space, signs and scripts.
TEXTS = ["", None, " ", "a  b", "a \n b c", "it's we'll\ndon't", "½ a½b ²", "a _b_ c_d", "Ünï cödé\n\nx", "<|endoftext|> x", "a b<|endoftext|>c d",
         "a ", "\n\n a", "日本 語 a", "x.\nit's\nd", "one two. " * 900, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if k == 3 else k, t, "extra", k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, rank int")


@pytest.fixture(scope="module")
def ids():
    """Each text's ids straight from the tokenizer."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_cached_words_give_the_tokenizers_ids(ids):
    encoder = WordCachingEncoder(default_tokenizer_file())
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(TEXTS)] == ids


def test_files_round_trip_in_id_order(spark, docs, ids, tmp_path):
    folder = str(tmp_path / "files")
    token_files.write_token_files(docs, folder, default_tokenizer_file(), ids_per_file=500)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    order = [3] + [k for k in range(len(TEXTS)) if k != 3]  # the null id comes first
    assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in rows] == [(None if k == 3 else k, len(ids[k]) + 1, crc(ids[k] + [2])) for k in order]
    assert [r.start for r in rows] == np.cumsum([0] + [len(ids[k]) + 1 for k in order])[:-1].tolist()
    for name in os.listdir(folder):
        if name.endswith(".ids"):
            with open(f"{folder}/{name}", "rb") as f:
                file = token_files.TokenFile(f.read())
            for k in range(len(file)):
                number = 3 if file.doc_id(k) is None else file.doc_id(k)
                assert file[k].tolist() == ids[number] + [2]


@pytest.mark.parametrize("doc_ids", [[None, None], [None, -2**63, 0, 2**63 - 1], [5, 5, 7], list(range(-100, 100)), []])
def test_files_hold_any_document_ids(doc_ids):
    documents = [np.arange(k % 5, dtype="<u4").tobytes() for k in range(len(doc_ids))]
    file = token_files.TokenFile(token_files.to_bytes(documents, doc_ids, 2))
    assert [file.doc_id(k) for k in range(len(file))] == doc_ids
    assert [None if x is pd.NA else x for x in file.doc_ids()] == doc_ids
    assert [file[k].astype("<u4").tobytes() for k in range(len(file))] == documents


@pytest.mark.parametrize("lengths", [[1], [5] * 200, [1, 100000, 3], list(range(1, 300))])
def test_sequences_select_every_number(lengths):
    ends = np.cumsum(lengths)
    s = token_files.Sequence.of(ends)
    assert [s.select(k) for k in range(len(ends))] == ends.tolist() == s.all().tolist()


def test_packed_pieces_cover_every_document_without_gaps(docs, ids):
    rows = packing.pack_documents(docs, capacity=64).collect()
    assert sum(r.length for r in rows) == sum(len(x) + 1 for x in ids)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        assert sum(n for _, n in places) <= 64
    long = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 15)
    assert all(n == 64 for _, _, n in long[1:]) and [s for _, s, _ in long] == np.cumsum([0] + [n for _, _, n in long])[:-1].tolist()


def test_packed_sequences_hold_the_ids_of_every_document(docs, ids):
    rows = packing.pack_documents(docs, capacity=64).collect()
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    found = {}
    for r in sorted(rows, key=lambda r: r.start):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {None if k == 3 else k: x + [packing.SEPARATOR_ID] for k, x in enumerate(ids)}


def test_plan_is_close_to_the_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.3, 0.8, 40_000).clip(1, 2048).astype(int)
    counts = np.bincount(lengths, minlength=2049)
    assert packing.plan_sequences(counts).sequences <= 1.01 * lengths.sum() / 2048


def test_no_documents(spark, docs):
    assert packing.pack_documents(docs.limit(0)).count() == 0
    assert token_files.encode_documents(docs.limit(0)).count() == 0
