"""PageRank against a linear solve, genre votes by hand. All artists are made up."""

from __future__ import annotations

import random

import numpy as np

from cratedig.operators.graph import genre_votes, page_rank
from cratedig.plans.graph import artist_influence
from tests.landing import LANDED, sid, uuid_of, write_landing


def solved(edges, nodes):
    at = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(at)
    share = np.zeros((n, n))
    for u in at:
        after = {b for a, b in edges if a == u}
        for v in after or at:
            share[at[v], at[u]] = 1 / len(after or at)
    return dict(zip(sorted(nodes), np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n)), strict=True))


def test_scores_match_a_linear_solve(spark):
    draw = random.Random(3)
    names = [f"n{i}" for i in range(120)]
    edges = {(a, "n0") for a in names[1:70]} | {(a, draw.choice(names)) for a in names[:60] for _ in range(4)}  # n0 is a hub, half have no way out
    edges = {(a, b) for a, b in edges if a != b} | {("n5", "n6"), ("n6", "n5")}
    got = page_rank(spark.createDataFrame([*edges], "src string, dst string"), spark.createDataFrame([(n,) for n in names * 2], "id string"))
    expected = solved(edges, {*names})
    scores = {r.id: r.score for r in got.collect()}
    assert scores.keys() == expected.keys() and abs(sum(scores.values()) - 1) < 1e-9
    assert max(abs(scores[n] / expected[n] - 1) for n in names) < 0.001


def test_influence_of_artists(spark, tmp_path):
    a, b, c = map(sid, "abc")
    rows = [(1, LANDED, a, "A", "5", "[]", f'["{b}","{a}","{c}"]'), (2, LANDED, a, "A", "5", "[]", f'["{b}"]'), (3, LANDED, b, "B", None, "[]", "[]")]
    write_landing(spark, str(tmp_path), "artist_rows", rows)
    scores = {r.id: r.score for r in artist_influence(spark, str(tmp_path)).collect()}
    expected = solved({(a, b), (a, c)}, {a, b, c})
    assert scores.keys() == expected.keys() and all(abs(scores[x] / expected[x] - 1) < 0.001 for x in scores)
    write_landing(spark, f"{tmp_path}/none", "artist_rows", [])
    assert artist_influence(spark, f"{tmp_path}/none").count() == 0


def test_votes_of_neighbours(spark):
    bare, hub, loner = map(sid, ("bare", "hub", "loner"))
    others = [sid(f"x{i}") for i in range(300)]
    artists = [(bare, None), (hub, []), (loner, []), *[(x, ["pop"] + ["rock", "rock"] * (i % 3 == 0)) for i, x in enumerate(others)]]
    pairs = [(uuid_of(hub), uuid_of(x)) for x in others] + [(uuid_of(others[0]), uuid_of(bare)), (uuid_of(bare), uuid_of(hub)), (uuid_of(loner), uuid_of(loner))]
    votes = genre_votes(spark.createDataFrame(artists, "id string, genres array<string>"), spark.createDataFrame(pairs, "source string, target string"))
    got = {(r.artist, r.genre): (r.votes, r.voters, r.share) for r in votes.collect()}
    assert got == {
        (uuid_of(bare), "pop"): (1, 1, 1.0), (uuid_of(bare), "rock"): (1, 1, 1.0),
        (uuid_of(hub), "pop"): (300, 300, 1.0), (uuid_of(hub), "rock"): (100, 300, 1 / 3),
    }
