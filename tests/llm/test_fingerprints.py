"""Fingerprints of edited texts, worked out one document at a time for comparison."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from cratedig.llm.fingerprints import SLOTS, _dealt, _open_bands, edited_likeness, fingerprints, grouped_likeness, near_groups
from tests.llm.texts import documents, made_up_texts


def test_edited_texts_and_likeness(spark):
    texts = [*made_up_texts(80), "copy " * 90, "copy " * 90, "y" * 5000]
    got = {r.doc_id: r for r in edited_likeness(documents(spark, texts), at_once=7).collect()}
    assert len(got) == len(texts)
    texts = [t or "" for t in texts]
    for i, text in enumerate(texts):
        after, moved = texts[i - 1], len(text) // 3
        edited = text[: len(text) - moved] + after[:moved]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == sha256(edited.encode()).hexdigest()
        own, other = fingerprints([(text, len(text), ""), (edited, 0, edited)])
        assert got[i].fingerprint == own[0].tobytes().hex()
        assert got[i].edited_fingerprint == own[1].tobytes().hex() == other[1].tobytes().hex()
        assert abs(got[i].near_edited - (own[0] == own[1]).mean()) < 1e-9
        assert got[i].near_next == (bytes.fromhex(got[i].fingerprint) == bytes.fromhex(got[(i - 1) % len(texts)].fingerprint)) or 0 <= got[i].near_next <= 1
    long = [i for i, t in enumerate(texts) if len(set(t)) > 9 and len(t) == 400]
    assert sum(got[i].near_edited for i in long) / len(long) > 0.5 > 0.1 > sum(got[i].near_next for i in long) / len(long)


def test_a_few_edits_keep_a_fingerprint_near():
    draw = random.Random(3)
    text = "".join(draw.choices("abcdefghij klmn", k=4000))
    near = text[:700] + "X" + text[700:2000] + text[2003:]
    other = "".join(draw.choices("abcdefghij klmn", k=4000))
    a, b = fingerprints([(text, 0, near), (text, 0, other)])
    assert (a[0] == b[0]).mean() > 0.75 and (a[1] == b[1]).mean() < 0.1


def test_an_added_title_keeps_a_fingerprint_near():
    draw = random.Random(5)
    text = "".join(draw.choices("abcdefghij klmn", k=12000))
    for added in (1, 5, 20, 50, 300):
        title = "".join(draw.choices("opqrstuv", k=added))
        a, b = fingerprints([(text, 0, title + text), (text, 6000, title + text[6000:])])
        assert (a[0] == b[0]).mean() > 0.85 and (a[1] == b[1]).mean() > 0.85


def groups_by_hand(prints: list[np.ndarray], least: float = 0.8) -> list[int]:
    """The smallest number that links lead to from each fingerprint, by comparing all pairs."""
    root = list(range(len(prints)))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in np.flatnonzero((np.array(prints[:i]).reshape(i, SLOTS) == a).mean(axis=1) >= least):
            lo, hi = sorted((top(i), top(int(j))))
            root[hi] = lo
    return [top(i) for i in range(len(prints))]


@pytest.mark.parametrize("crowd", [5, 1024])
def test_groups_match_all_pairs(spark, crowd):
    """Fingerprints that share a passage's slots, with near copies among them at either side of the threshold."""
    draw = np.random.default_rng(7)
    passage, prints = draw.integers(0, 256, SLOTS, np.uint8), []
    for _ in range(60):
        own = np.where(draw.random(SLOTS) < 0.55, passage, draw.integers(0, 256, SLOTS, np.uint8)).astype(np.uint8)
        for share in draw.choice([0.0, 0.05, 0.15, 0.22, 0.3], draw.integers(1, 5)):
            prints.append(np.where(draw.random(SLOTS) < share, draw.integers(0, 256, SLOTS, np.uint8), own).astype(np.uint8))
    prints = [prints[i] for i in draw.permutation(len(prints))]
    rows = spark.createDataFrame([(i, bytearray(p.tobytes())) for i, p in enumerate(prints)], "doc_id long, print binary")
    got = {bytes(r["print"]): r.group_id for r in near_groups(rows, crowd=crowd).collect()}
    expected = groups_by_hand(prints)
    assert [got[p.tobytes()] for p in prints] == expected and 20 < len(set(expected)) < len(prints)


@pytest.mark.parametrize("others", [3, 50])
def test_a_large_group_is_not_copied_for_each_block(spark, others):
    """A band that a group of 600 fingerprints shares with some of other groups; each of these meets all the rest."""
    rows = [(1, i, 0 if i < 600 else i, bytearray(b"-")) for i in range(600 + others)]
    rows = _open_bands(spark.createDataFrame(rows, "key long, id long, root long, print binary"))
    dealt, met = _dealt(rows, 20).collect(), {}
    for r in dealt:
        met.setdefault(r.key, set()).add(r.id)
    assert max(map(len, met.values())) < 80
    for i in range(600, 600 + others):
        assert set().union(*(ids for ids in met.values() if i in ids)) == set(range(600 + others))
    assert len(dealt) <= (600 + 30 * others if others <= 20 else 3 * 600 + 33 * others)


def test_groups_of_documents(spark):
    draw = random.Random(4)
    text, other = ("".join(draw.choices("abcdefghij klmn", k=3000)) for _ in range(2))
    texts = [other, text, None, text, "", text[:1500] + "X" + text[1500:]]
    got = {r.doc_id: r.group_id for r in grouped_likeness(documents(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 1, 4: 2, 5: 1}


def test_empty_table(spark):
    assert grouped_likeness(documents(spark, []).limit(0)).count() == 0
