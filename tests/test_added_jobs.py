"""Edition review, link statistics and the release-year profile against brute force on small frames."""

from __future__ import annotations

import statistics
import uuid as uuidlib


from cratedig.operators.catalog import release_year_profile
from cratedig.operators.dedupe import best_edition, edition_groups
from cratedig.operators.graph import link_stats
from cratedig.schemas import MEASURES

ALBUM = "seq bigint, id string, name string, artists array<string>, total_tracks int, markets array<string>, type string, release_date string"


def _album(seq, i, name, artists, tracks, markets, date="2001"):
    return (seq, i, name, artists, tracks, markets, "album", date)


def test_edition_groups_brute_force(spark):
    # Made-up album rows: case variants, a German sharp s, null names and artists,
    # market ties, an unsold-only group and an empty market list.
    rows = [
        _album(1, "a1", "Blue", ["x"], 10, ["US"]),
        _album(2, "a2", "BLUE", ["x"], 10, ["US", "DE"]),
        _album(3, "a3", "blue", ["x"], 10, ["US", "FR"]),
        _album(4, "a4", "blue", ["x"], 11, ["US"]),
        _album(5, "a5", "Straße", ["y"], 3, ["US"]),
        _album(6, "a6", "STRASSE", ["y"], 3, ["US", "GB", "JP"]),
        _album(7, "a7", None, ["y"], 3, ["US"]),
        _album(8, "a8", None, ["y"], 3, ["US", "DE"]),
        _album(9, "a9", "Solo", None, None, ["US"]),
        _album(10, "a10", "Solo", None, None, None),
        _album(11, "a11", "Ghost", ["z"], 1, []),
        _album(12, "a12", "Ghost", ["z"], 1, None),
        _album(13, "a13", "blue", ["y", "x"], 10, ["US"]),
    ]
    df = spark.createDataFrame(rows, ALBUM)
    got = {r["id"]: (r["kept_id"], r["status"], r["n_markets"]) for r in edition_groups(df).collect()}

    def key(r):
        name = None if r[2] is None else r[2].casefold()
        return (name, tuple(r[3]) if r[3] is not None else None, r[4])

    groups = {}
    for r in rows:
        groups.setdefault(key(r), []).append(r)
    expected = {}
    for members in groups.values():
        sold = [r for r in members if r[5]]
        kept = min(sold, key=lambda r: (-len(r[5]), r[0]))[1] if sold else None
        for r in members:
            n = len(r[5]) if r[5] else 0
            status = "unsold" if n == 0 else ("kept" if r[1] == kept else "dropped")
            expected[r[1]] = (kept, status, n)
    assert got == expected
    assert got["a6"] == ("a6", "kept", 3) and got["a5"] == ("a6", "dropped", 1)
    assert got["a11"] == (None, "unsold", 0)
    kept_ids = {r["id"] for r in best_edition(df).collect()}
    assert kept_ids == {i for i, (_, s, _) in got.items() if s == "kept"}


def _sid(n: int) -> str:
    """A 22-character source id whose UUID is distinct for distinct ``n``."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
    return "".join(alphabet[(n >> (6 * k)) % 64] for k in range(3)) + "A" * 19


def test_link_stats_brute_force(spark):
    a, b, c, d, e = (_sid(n) for n in range(1, 6))
    # Made-up related lists: a repeated id, a self-reference, an id that is not a
    # source id, a null list and an artist listed only by others.
    rows = [
        (a, [b, c, b, a, "not-an-id"]),
        (b, [a]),
        (c, [d]),
        (d, None),
        (e, [a, b]),
    ]
    df = spark.createDataFrame(rows, "id string, related_artists array<string>")
    got = {r["artist"]: r.asDict() for r in link_stats(df).collect()}
    from cratedig.functions.ids import uuid_from_id

    uuids = {r["id"]: r["u"] for r in df.select("id", uuid_from_id("id").alias("u")).collect()}
    edges = {(uuids[s], uuids[t]) for s, lst in rows for t in (lst or []) if t in uuids and t != s}
    for s, _ in rows:
        u = uuids[s]
        outs = {t for x, t in edges if x == u}
        ins = {x for x, t in edges if t == u}
        row = got[u]
        assert (row["out_degree"], row["in_degree"], row["degree"], row["mutual"]) == (
            len(outs), len(ins), len(outs | ins), len(outs & ins)
        )
        assert row["reciprocity"] == (len(outs & ins) / len(outs) if outs else None)
    assert len(got) == 5
    assert all(uuidlib.UUID(k) for k in got)


def test_release_year_profile_brute_force(spark):
    albums = spark.createDataFrame(
        [
            ("al1", "1999-05-01"),
            ("al2", "1999"),
            ("al3", "2003-07"),
            ("al4", "not a date"),
            ("al5", None),
        ],
        "id string, release_date string",
    )
    songs = []
    values = {}
    for k, (album, year) in enumerate(
        [("al1", 1999)] * 5 + [("al2", 1999)] * 3 + [("al3", 2003)] * 4 + [("al4", None)] * 2 + [(None, None)] * 2
    ):
        v = None if k % 7 == 3 else float((k * 37) % 11)
        songs.append((f"s{k}", album, *([v] * len(MEASURES))))
        if year is not None:
            values.setdefault(year, []).append(v)
    merged = spark.createDataFrame(songs, "id string, album string, " + ", ".join(f"{m} double" for m in MEASURES))
    got = {(r["year"], r["measure"]): r for r in release_year_profile(merged, albums).collect()}
    assert {y for y, _ in got} == {1999, 2003}
    for year, vals in values.items():
        present = sorted(v for v in vals if v is not None)
        row = got[(year, "tempo")]
        assert row["n"] == len(vals)
        assert abs(row["avg"] - statistics.fmean(present)) < 1e-9
        assert abs(row["std"] - statistics.pstdev(present)) < 1e-9
        assert row["q0"] == present[0] and row["q100"] == present[-1]
        pos = 0.5 * (len(present) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(present) - 1)
        assert abs(row["q50"] - (present[lo] + (present[hi] - present[lo]) * (pos - lo))) < 1e-9


def test_landing_progress_by_hour(spark):
    import datetime

    from cratedig.operators.catalog import landing_progress
    from cratedig.sources.landing import typed_landing

    def at(h, m):
        return datetime.datetime(2026, 3, 1, h, m)

    good, other = "A" * 22, "B" * 22
    # Made-up landing rows: a header repeat per run, a row cut off mid-write, an id
    # landed twice, an id whose first landing was cut, and an hour with only a header.
    rows = [
        (1, at(10, 0), "id", "name", "followers", "genres", "related_artists"),
        (2, at(10, 5), good, "G", "1200", "['pop']", "[]"),
        (3, at(10, 9), other, "O", "12", "['ro", None),
        (4, at(11, 0), "id", "name", "followers", "genres", "related_artists"),
        (5, at(11, 1), good, "G", "1300", "['pop']", "[]"),
        (6, at(11, 2), other, "O", "12", "['rock']", "[]"),
        (7, at(12, 0), "id", "name", "followers", "genres", "related_artists"),
    ]
    raw = spark.createDataFrame(
        rows, "seq bigint, landed_at timestamp, id string, name string, followers string, genres string, related_artists string"
    )
    got = {
        r["hour"].hour: (r["rows"], r["headers"], r["rejected"], r["new_ids"])
        for r in landing_progress(raw, typed_landing(raw, "artist_rows"), "artist_rows").collect()
    }
    assert got == {10: (2, 1, 1, 1), 11: (2, 1, 0, 1), 12: (0, 1, 0, 0)}
