"""Fill-in-middle examples against tokens cut one by one, and their exact way back."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from cratedig.llm import fill_in_middle
from tests.llm.texts import documents, made_up_texts

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text):
    tokens = TOKEN.findall(text)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return text, "plain", len(tokens), None, None
    i, j = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:i]), "".join(tokens[i:j]), "".join(tokens[j:])
    if h4 % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(tokens), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(tokens), len(prefix), len(middle)


@pytest.mark.parametrize("span", [8, 64, 1 << 16])
def test_ends_of_tokens(monkeypatch, span):
    monkeypatch.setattr(fill_in_middle, "SPAN", span)
    for text in [*made_up_texts(100), "a  " * 50, "x" * 200 + " y", " " * 70]:
        tokens = TOKEN.findall(text or "")
        ends = fill_in_middle.TokenEnds((text or "").encode())
        assert len(ends) == len(tokens)
        assert [ends.after(k) for k in range(len(tokens) + 1)] == [len("".join(tokens[:k]).encode()) for k in range(len(tokens) + 1)]


def test_each_form_of_container():
    import numpy as np

    for form, members in {"array": [5, 700, 60_000], "bitmap": range(0, 65_536, 2), "runs": range(300, 20_000)}.items():
        mask = np.zeros(1 << 16, bool)
        mask[[*members]] = True
        container = fill_in_middle.Container(mask)
        assert container.form == form and container.size == len(members)
        assert [container.select(k) for k in (0, 1, len(members) - 1)] == [members[0], members[1], members[-1]]


def test_examples_and_their_originals(spark):
    texts = made_up_texts(200) + ["has <S> in it", "ends in <P", "<<M and more", "word " * 30_000]
    docs = documents(spark, texts + texts[:20]).unionByName(documents(spark, ["no id here"]).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars", "n_tokens"))
    rows = fill_in_middle.fill_in_middle(docs).withColumn("original", fill_in_middle.original_text()).collect()
    texts = dict(enumerate(texts + texts[:20])) | {None: "no id here"}
    assert len(rows) == len(texts)
    for r in rows:
        assert r.original == (texts[r.doc_id] or "")
        assert (r.text, r.form, r.n, r.prefix_chars, r.middle_chars) == by_hand(r.doc_id, texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_digests(spark):
    texts = made_up_texts(30)
    for r in fill_in_middle.example_digests(documents(spark, texts)).collect():
        assert r.output_sha256 == sha256(by_hand(r.doc_id, texts[r.doc_id] or "")[0].encode()).hexdigest()
        assert r.restored_sha256 == sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_other_markers_and_rates(spark):
    docs = documents(spark, ["one two three four five"] * 50)
    markers = ("[PRE]", "[SUF]", "[MID]")
    rows = fill_in_middle.fill_in_middle(docs, seed=7, rate=100, spm=0, markers=markers).withColumn("original", fill_in_middle.original_text(markers)).collect()
    assert {r.form for r in rows} == {"psm"} and all(r.text.startswith("[PRE]") for r in rows)
    assert {r.original for r in rows} == {"one two three four five"} and len({r.text for r in rows}) > 5
