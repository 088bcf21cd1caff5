"""Periodic runs against all periods tried one by one."""

from __future__ import annotations

import random
from hashlib import sha256

from cratedig.llm import repetitions
from tests.llm.texts import documents, made_up_texts


def by_hand(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(least, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def collapsed(words, runs):
    return [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]


def repetitive_texts():
    draw = random.Random(5)
    texts = []
    for _ in range(300):
        words = draw.choices("abcdefgh"[: draw.choice([1, 2, 3, 8])], k=draw.choice([0, 5, 12, 40, 90]))
        a, p = draw.randrange(len(words) + 1), draw.randint(1, 20)
        texts.append(draw.choice([" ", "\n \t"]).join(words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))))
    return texts


def test_runs_match_all_periods(spark, monkeypatch):
    monkeypatch.setattr(repetitions, "WORDS", 500)  # so that documents fall into many slices
    texts = made_up_texts(50) + repetitive_texts() + ["never\xa0ends " * 3000, "a b " * 8 + "c d e " * 7, "no run here"]
    texts += texts[-3:]
    rows = repetitions.collapse_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and any(r.runs for r in rows)
    for r in rows:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        expected = [(0, 3000, 1)] if len(words) == 3000 else by_hand(words)
        assert [tuple(x) for x in r.runs] == expected, texts[r.doc_id]
        assert r.text == " ".join(collapsed(words, expected))
    assert repetitions.collapse_runs(documents(spark, texts).limit(0)).count() == 0


def test_shorter_runs(spark):
    text = "one two three two three four four"
    for least, runs in {2: [(1, 4, 2), (5, 2, 1)], 4: [(1, 4, 2)], 5: []}.items():
        assert [tuple(x) for x in repetitions.collapse_runs(documents(spark, [text]), least).first().runs] == runs


def test_digests_and_longest_run(spark):
    texts = [None, "x", "a b " * 8 + "c d e " * 5 + "c"]
    none, one, both = repetitions.run_digests(documents(spark, texts)).orderBy("doc_id").collect()
    for r, text in ((none, ""), (one, "x")):
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (0, None, None, None, None)
        assert (r.runs_sha256, r.collapsed_sha256) == (sha256(b"").hexdigest(), sha256(text.encode()).hexdigest())
    assert (both.n_runs, both.start, both.length, both.period, both.exponent_milli) == (2, 0, 16, 2, 8000)  # the first of two with equal length
    assert both.runs_sha256 == sha256(b"0,16,2\n16,16,3\n").hexdigest()
    assert both.collapsed_sha256 == sha256(b"a b c d e").hexdigest()


def test_without_id(spark):
    docs = spark.createDataFrame([(None, "go " * 20), (None, None)], "doc_id long, text string")
    assert sorted(len(r.runs) for r in repetitions.collapse_runs(docs).collect()) == [0, 1]
