"""Linked vectors against a comparison of all pairs, with odd vectors among them."""

from __future__ import annotations

import numpy as np

from cratedig.llm import embedding_dedup
from cratedig.llm.embedding_dedup import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def by_hand(rows):
    """n_links and component_id from all pairs of a label."""
    sound = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) and len(r[1]) == 16]
    links = {r[0]: set() for r in rows}
    for label in {r[2] for r in sound}:
        own = [r for r in sound if r[2] == label]
        x = np.array([r[1] for r in own], dtype=np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for i, j in np.argwhere(x @ x.T >= 0.93):
            if i != j:
                links[own[i][0]].add(own[j][0])
    component = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            if (at := stack.pop()) not in component:
                component[at] = start
                stack += links[at]
    return {i: (len(links[i]), component[i]) for i in links}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)  # so that the crowded cell is split
    draw = np.random.default_rng(1)
    base = draw.standard_normal((700, 16))
    hot = base[0] + 0.12 * draw.standard_normal((200, 16))  # a large group of near copies
    near = base[1:150] + 0.08 * draw.standard_normal((149, 16))
    x = np.r_[base, hot, near, base[:30], 3 * base[:10]].astype(np.float32)
    label = np.r_[np.arange(700) % 3, np.zeros(200), np.arange(1, 150) % 3, np.arange(30) % 3, np.arange(10) % 3].astype(int)
    rows = [(int(i), [float(v) for v in x[k]], int(label[k]), "clash") for k, i in enumerate(draw.permutation(len(x)))]
    ones = [1.0] * 16
    odd = [None, [], [0.0] * 16, [None, *ones[1:]], [float("nan"), *ones[1:]], [float("inf"), *ones[1:]], ones[:5], ones]
    rows += [(5000 + i, v, 1, "clash") for i, v in enumerate(odd)] + [(6000, ones, None, "clash"), (6001, ones, 1, "clash")]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    wanted = by_hand(rows)
    assert len(got) == len(rows)
    assert sum(got[i].n_links for i in got) >= 0.99 * sum(n for n, _ in wanted.values()) > 1000
    assert all(got[i].n_links <= wanted[i][0] for i in got)
    assert sum(got[i].component_id == wanted[i][1] for i in got) >= 0.995 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_links_count_for_both_sides(spark):
    # Made-up pairs just above and below the threshold, the hardest to find, and one label with most of the vectors.
    draw = np.random.default_rng(3)
    first = draw.standard_normal((4000, 16))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = draw.standard_normal(first.shape)
    aside -= (aside * first).sum(1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = draw.uniform(0.925, 0.94, (4000, 1))
    x = np.r_[first, cosine * first + np.sqrt(1 - cosine**2) * aside]
    rows = [(i, v.tolist(), int(i % 4000 < 100), "clash") for i, v in enumerate(x)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.component_id, []).append(r.n_links)
    assert all(n == [0] or min(n) > 0 for n in groups.values())
    assert all(n == [1, 1] for n in groups.values() if len(n) == 2)
    linked = np.flatnonzero(cosine[:, 0] >= 0.93)
    found = {r.vec_id: r.component_id for r in got}
    assert np.mean([found[i] == found[i + 4000] for i in linked.tolist()]) > 0.98


def test_without_sound_vectors(spark):
    rows = [(1, None, 1, "x"), (1, None, 1, "x")]
    assert [r.kept for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()] == [True, True]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
