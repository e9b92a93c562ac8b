"""Texts with white space of a million characters in a row keep the ids of the tokenizer's own library."""

from __future__ import annotations

import os

import pytest

from airpanel.llm import packing, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LONG = 1_000_000


@pytest.fixture(scope="module")
def wanted():
    from tokenizers import Tokenizer

    texts = ["a" + " " * LONG + "b", "a" + "\t \n" * (LONG // 3) + "b c", "short one"]
    return texts, [e.ids for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


def test_counts(spark, wanted):
    docs = spark.createDataFrame(list(enumerate(wanted[0])), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, PATH).collect()} == dict(enumerate(map(len, wanted[1])))


def test_packed_ids(spark, wanted):
    docs = spark.createDataFrame(list(enumerate(wanted[0])), "doc_id long, text string")
    pieces = {}
    for r in packing.pack(docs, PATH).collect():
        pieces.setdefault(r.doc_id, []).append((r.piece, r.ids))
    for i, ids in enumerate(wanted[1]):
        assert [t for _, part in sorted(pieces[i]) for t in part] == [*ids, 2]
