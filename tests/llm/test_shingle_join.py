"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from cratedig.llm import shingle_join
from cratedig.llm.shingle_join import in_blocks, near_groups, one_of_each_group
from tests.llm.texts import documents, made_up_texts


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(texts):
    sets, root = [grams(t) for t in texts], [*range(len(texts))]

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def copies(count: int) -> list[str]:
    """Made-up texts, near copies of them with a few changed words, and a passage that many share."""
    draw = random.Random(4)
    text = lambda n: [draw.choice("abcdefghijklmnop") + draw.choice("qrstuvwxyz") + draw.choice("aeiou") for _ in range(n)]
    passage, found = text(60), []
    for k in range(count):
        base = text(draw.choice([4, 6, 9, 12, 20, 50, 130, 260, 700]))
        base = base + passage if k % 3 == 0 else base
        for _ in range(40 if k == 5 else draw.choice([1, 1, 3])):
            copy = [*base]
            for _ in range(draw.choice([0, 1, 1 + len(base) // 60, 1 + len(base) // 45])):
                copy[draw.randrange(len(copy))] = draw.choice(["changed", "Other"])
            found.append(" ".join(copy))
    draw.shuffle(found)
    return found


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "COMMON", 20)  # so that some parts are common
    texts = made_up_texts(20) + copies(170)
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_groups(docs).collect()}
    wanted = by_hand(texts)
    assert len({c for _, c in wanted}) < len(texts) - 60
    assert {i: got[i] for i in got if got[i] != wanted[i]} == {} and len(got) == len(texts)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {c for _, c in wanted}


def test_odd_tables(spark):
    assert near_groups(documents(spark, []).limit(0)).count() == 0
    rows = [(None, "a b c d e f", "x"), (7, "a b c d e f", None), (7, "a b c d e f", None), (8, None, "x")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, key string")
    assert sorted(r.component_id or 0 for r in near_groups(odd).collect()) == [0, 7, 7, 8]
    assert one_of_each_group(odd).count() == 4


def test_documents_of_a_common_part_meet_once_in_small_blocks(spark):
    rows = in_blocks(spark.sql("select 7L key, id doc_id, 300L docs from range(300) union all select 8L, id, 2L from range(2)"), 50).collect()
    blocks, met = {}, []
    for r in rows:
        blocks.setdefault((r.key, r.low, r.high), []).append((r.doc_id, r.own))
    for (key, low, high), docs in blocks.items():
        met += [(key, a, b) for a, i in docs for b, j in docs if a < b and (i != j or low == high)]
    assert len(met) == len({*met}) == 300 * 299 // 2 + 1
    assert max(map(len, blocks.values())) < 150 and len(blocks) == 22


def test_a_shortened_copy_finds_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "COMMON", 20)  # so that all the copy shares with the group is common
    texts = []
    for seed in (8, 22):  # made-up texts: 30 near copies and a shortened one, at a similarity just over 0.8
        draw = random.Random(seed)
        base = [f"w{draw.randrange(10**6)}" for _ in range(1034)]
        for _ in range(30):
            copy = [*base]
            copy[draw.randrange(840)] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:842]))
    got = {r.doc_id: r.component_id for r in near_groups(documents(spark, texts)).collect()}
    assert got == {i: i // 31 * 31 for i in range(62)}
