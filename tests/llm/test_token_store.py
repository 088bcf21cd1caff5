"""The token store: ids as the library gives them, exact round trip, and random access."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
from tokenizers import Tokenizer

from cratedig.llm import token_store
from tests.llm.texts import documents, made_up_texts


def test_stored_ids_match_the_library(spark):
    library = Tokenizer.from_file(token_store.tokenizer_path())
    texts = made_up_texts(150) + ["the same words again and again " * 3000]
    docs = documents(spark, texts).repartition(5)
    got, start = {r.doc_id: r for r in token_store.stored_and_read(docs).collect()}, 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids)), text
        start += len(ids)
    assert token_store.stored_and_read(docs.limit(0)).count() == 0


def test_compressed_ids_come_back():
    draw = random.Random(8)
    words = [[draw.randrange(2000) for _ in range(draw.randrange(1, 9))] for _ in range(60)]
    for count in (0, 1, 3, 5000):
        ids = np.array([i for _ in range(count) for i in draw.choice(words)] + [7] * 100, np.uint32)
        left, right, spans, symbols = token_store.compress(ids)
        assert (token_store.expand(left, right, symbols) == ids).all()
        block = {"left": left.tobytes(), "right": right.tobytes(), "spans": spans.tobytes(), "symbols": symbols.tobytes()}
        for _ in range(50):
            a, b = sorted(draw.choices(range(len(ids) + 1), k=2))
            assert (token_store.decode_range(block, a, b) == ids[a:b]).all()
    assert len(symbols) < len(ids) / 3


def test_long_repeated_passages_are_compressed_whole():
    draw = random.Random(9)
    passage = [draw.randrange(40_000) for _ in range(300)]
    ids = np.array([i for k in range(50) for i in [*passage, 50_000 + k]], np.uint32)
    left, right, spans, symbols = token_store.compress(ids)
    assert (token_store.expand(left, right, symbols) == ids).all()
    assert len(symbols) == 100 and spans.max() == 300  # a symbol for the passage, and what is between


def test_no_frequent_pair_is_left():
    draw = np.random.default_rng(10)
    ids = np.concatenate([np.arange(k, k + 6) if k % 3 else draw.integers(0, 90, 5) for k in draw.integers(0, 80, 9000)]).astype(np.uint32)
    left, right, _, symbols = token_store.compress(ids)
    assert (token_store.expand(left, right, symbols) == ids).all()
    counts = np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)[1]
    assert counts.max() < token_store.LEAST


def test_a_repeated_symbol_is_expanded_once():
    """Twenty levels of rules: working through all symbols at each level would take several times the room of the ids."""
    base, depth = token_store.BASE, 20
    left = np.array([5, *range(base, base + depth - 1)], np.int32)
    right = np.arange(10, 10 + depth, dtype=np.int32)
    symbols = np.full(20_000, base + depth - 1, np.int32)
    tracemalloc.start()
    ids = token_store.expand(left, right, symbols)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (ids.reshape(-1, depth + 1) == [5, *right]).all()
    assert peak < ids.nbytes
