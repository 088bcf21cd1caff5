"""The byte-level codec against the tiktoken library, and its exact round trip."""

from __future__ import annotations

import base64
from hashlib import sha256

import tiktoken

from cratedig.llm import byte_bpe
from tests.llm.texts import documents, made_up_texts


def test_ids_and_bytes_match_the_library(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "STRETCH", 50)  # so that these texts are cut as well
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_ranks(byte_bpe.ranks_path()).splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = made_up_texts(200)
    bpe = byte_bpe.ByteBpe(ranks)
    for text in texts:
        ids = [i for part in bpe.encode(text) for i in part]
        assert ids == library.encode_ordinary(text or ""), text
        assert bpe.decode(ids) == (text or "").encode()
    got = {r.doc_id: r for r in byte_bpe.round_trip_digests(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_documents_come_back(spark):
    docs = documents(spark, made_up_texts(5))
    encoded = byte_bpe.encode_documents(docs)
    assert dict(encoded.dtypes)["ids"] == "array<int>"
    back = byte_bpe.decode_documents(encoded)
    assert {r.doc_id: r.text for r in back.collect()} == {r.doc_id: r.text or "" for r in docs.collect()}
    assert byte_bpe.round_trip_digests(docs.limit(0)).count() == 0 == byte_bpe.encode_documents(docs.limit(0)).count()
    clashing = docs.withColumn("ids", docs.lang)
    assert byte_bpe.encode_documents(clashing).columns == ["doc_id", "ids", "lang", "source", "n_chars", "n_tokens", "ids_before"]


def test_every_entry_has_its_own_slot():
    words = {f"word{i}".encode(): i for i in range(3000)}
    table = byte_bpe.PerfectHash(words)
    assert None not in table.words and all(table.get(w) == i for w, i in words.items())
    assert table.get(b"absent") is None
