"""Encoding through distinct words against the tokenizers library, and its exact round trip."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from cratedig.llm import distinct_word_bpe
from tests.llm.texts import documents, made_up_texts

# Made up: special strings between white space, and characters of a recent Unicode version.
TEXTS = [
    "a  <|endoftext|>  b", "<|endoftext|><|endoftext|>", "!<|endoftext|", " <|endoftext|>\n\n x", "a࢏ b꟎1 \U000107bb!", "͸ \U0010ffff",
    "word " * 5000, "1" * 3000, "\n" * 50 + "end",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(distinct_word_bpe.tokenizer_file())


def test_ids_and_texts_match_the_library(spark, library, monkeypatch):
    monkeypatch.setattr(distinct_word_bpe, "WORDS", 2000)
    monkeypatch.setattr(distinct_word_bpe, "STRETCH", 50)  # so that these texts are cut as well
    texts = made_up_texts(300) + TEXTS
    texts += texts[-5:]
    rows = distinct_word_bpe.decode_documents(distinct_word_bpe.encode_documents(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids, texts[r.doc_id]
        assert r.text == library.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")


def test_digests(spark, library):
    texts = made_up_texts(20)
    for r in distinct_word_bpe.round_trip_digests(documents(spark, texts)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_missing_ids_empty_table_and_cut_characters(spark, library):
    docs = spark.createDataFrame([(None, "one two"), (None, "three"), (1, None), (1, "")], "doc_id long, text string")
    encoded = distinct_word_bpe.encode_documents(docs)
    assert sorted(map(len, (r.ids for r in encoded.collect()))) == [0, 0, 1, 2]
    assert distinct_word_bpe.encode_documents(docs.limit(0)).count() == 0
    cut = library.encode("東京", add_special_tokens=False).ids[1:-1]
    rows = spark.createDataFrame([(1, cut), (2, None)], "doc_id long, ids array<int>")
    texts = {r.doc_id: r.text for r in distinct_word_bpe.decode_documents(rows).collect()}
    assert texts == {1: library.decode(cut, skip_special_tokens=False), 2: ""}


def test_common_words_take_little_room(spark):
    """Made-up words, the rare ones first, so that the order of appearance gives common words high numbers."""
    draw = np.random.default_rng(2)
    text = " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)}" for k in [*range(17_000, 300, -1), *draw.zipf(1.3, 200_000) % 300])
    row = distinct_word_bpe.numbered_words(documents(spark, [text]), distinct_word_bpe.tokenizer_file()).first()
    assert len(row.numbers) < 0.9 * 216_700  # bytes, a number for each word


def test_numbers_of_words_stay_where_they_are(spark):
    """Of the two sides that are joined by chunk, only the ids of distinct words are shuffled."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = distinct_word_bpe.encode_documents(documents(spark, ["one two", "two three"]))
        plan = encoded._jdf.queryExecution().executedPlan().toString()
        assert encoded.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(chunk#") == 1, plan
