"""Source mixing against a plain computation of targets, and over odd rows."""

from __future__ import annotations

import random
import re

from cratedig.llm.mixing import mix_documents, mix_report

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string"


def targets_by_hand(sizes: dict) -> dict:
    """Share, cap and share again until no target is above its cap."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    budget, full, open_ = 1.5 * sum(sizes.values()), {}, set(order)
    while True:
        left = budget - sum(full.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return full | share
        full |= {s: 2.0 * sizes[s] for s in over}
        open_ -= over


def test_targets_and_words_taken(spark):
    draw = random.Random(5)
    rows = []
    for i in range(1500):  # made-up sources: one holds half of all rows, one has a single row, one is null
        source = draw.choice(["a", "a", "a", "b", "c", None]) if i else "only"
        words = " ".join(["w"] * draw.choice([0, 1, draw.randint(2, 900)]))
        rows.append((i, None if i % 97 == 0 else words, "en", source, 0, "clashing name"))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_report(docs).collect()
    assert len(got) == len(rows) and {r.doc_id for r in got} == set(range(1500))
    source = {r[0]: r[3] for r in rows}
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sizes = {s: sum(words[i] for i in words if source[i] == s) for s in set(source.values())}
    wanted = targets_by_hand(sizes)
    for r in got:
        assert r["size"] == words[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert abs(r.target - wanted[source[r.doc_id]]) < 1e-6 * max(1, r.target)
        assert 0 <= r.taken <= 2 * r["size"]
    for s, target in wanted.items():
        taken = sum(r.taken for r in got if source[r.doc_id] == s)
        assert abs(taken - target) <= (450 if s == "only" else 0.01 * target)  # one row can't do better than half its size
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_report(docs).collect()), key=str)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in got)


def test_empty_table_and_no_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_report(empty).count() == 0 and mix_documents(empty).count() == 0
    blank = spark.createDataFrame([(1, None, None, None, None, None), (1, " \t", None, None, None, None)], SCHEMA)
    assert [r.taken for r in mix_report(blank).collect()] == [0, 0]
