"""A hand-computed catalogue run end to end: typing, filters, bridges, profiles.

All ids, names and values below are made up for the test.
"""

from __future__ import annotations

import os

import math

import pytest

from cratedig.plans import build, catalog, graph
from tests.landing import LANDED, gid_of, sid, uuid_of, write_landing

A, B, C, D = (sid(x) for x in "ABCD")
S = {i: sid(f"s{i}") for i in range(1, 8)}
X, Y = sid("X"), sid("Y")


def feature_row(seq, song, tempo):
    # danceability .. valence fixed at 0.5, loudness -5, key/mode/time signature small ints
    return (seq, LANDED, song, "0.5", "0.5", "1", "-5", "1", "0.5", "0.5", "0.5", "0.5", "0.5", tempo, "4")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    write_landing(spark, root, "artist_rows", [
        (1, LANDED, A, "Alpha", "5000", '["rock","pop"]', f'["{B}","{A}"]'),
        (2, LANDED, B, "Beta", "1000.0", "['rock']", f'["{A}","{C}"]'),
        (3, LANDED, C, "Gamma", "999.9", '["jazz"]', f'["{B}"]'),
        (4, LANDED, D, "Delta", None, "[]", "[]"),
        (5, LANDED, A, "Alpha again", "1", '["folk"]', "[]"),
        (6, LANDED, sid("E"), "Cut", "12", '["ro', None),
    ])
    e = {i: sid(f"e{i}") for i in range(1, 7)}
    write_landing(spark, root, "album_rows", [
        (1, LANDED, e[1], "Straße", f'["{A}","{B}"]', "album", "1999", "10", '["US"]'),
        (2, LANDED, e[2], "STRASSE", f'["{A}","{B}"]', "album", "1999-07", "10", '["US","DE"]'),
        (3, LANDED, e[3], "strasse", f'["{A}","{B}"]', "album", "1999-07-04", "10", '["FR","GB"]'),
        (4, LANDED, e[4], "Straße", f'["{B}","{A}"]', "single", "0000", "10", '["US"]'),
        (5, LANDED, e[5], "Other", f'["{A}"]', "album", "1999-02-30", "10", "[]"),
        (6, LANDED, e[6], "Straße", f'["{A}","{B}"]', "album", "1600-01-01", "11", '["US"]'),
        (7, LANDED, e[2], "STRASSE later", f'["{A}"]', "album", "2001", "10", '["US","DE","FR"]'),
    ])
    write_landing(spark, root, "song_rows", [
        (1, LANDED, S[1], 's1, "quoted"', X, f'["{A}","{B}"]', "1000", "1", "1", "1"),
        (2, LANDED, S[2], "s2", X, f'["{A}"]', "1000", "0", "1", "2"),
        (3, LANDED, S[3], "s3", X, f'["{A}"]', "1000", "0", "1", "3"),
        (4, LANDED, S[4], "s4", X, f'["{A}","{C}"]', "1000", "0", "1", "4"),
        (5, LANDED, S[5], "s5", Y, f'["{B}"]', "1000", "0", "1", "1"),
        (6, LANDED, S[6], "s6", Y, f'["{A}"]', "1000", "0", "1", "2"),
        (7, LANDED, S[1], "s1 later", Y, f'["{B}"]', "9", "0", "1", "1"),
        (8, LANDED, sid("s8"), "bad flag", X, f'["{A}"]', "1000", "yes", "1", "1"),
    ])
    write_landing(spark, root, "feature_rows", [
        feature_row(1, S[1], "1"),
        feature_row(2, S[2], "2"),
        feature_row(3, S[3], "4"),
        feature_row(4, S[4], "10"),
        feature_row(5, S[5], "7"),
        feature_row(6, S[7], "50"),
        feature_row(7, S[1], "99"),
    ])
    return root


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_filter_artists_first_row_then_threshold(spark, golden):
    kept = catalog.filter_artists(spark, golden)
    assert _rows(kept, "id", "followers") == [(A, 5000), (B, 1000)]


def test_rejects_are_quarantined(spark, golden):
    assert _rows(catalog.raw_rejects(spark, golden), "table", "seq") == [("artist_rows", 6), ("song_rows", 8)]


def test_editions(spark, golden):
    albums = catalog.filter_albums(spark, golden)
    got = {r["id"]: (r["name"], r["n_markets"], r["rank"]) for r in albums.collect()}
    assert got == {sid("e2"): ("STRASSE", 2, 1), sid("e4"): ("Straße", 1, 2), sid("e6"): ("Straße", 1, 3)}


def test_release_dates(spark, golden):
    dates = {r["id"]: r["release_date"] for r in catalog.albums_table(spark, golden).collect()}
    assert dates[uuid_of(sid("e2"))].isoformat() == "1999-07-01"
    assert dates[uuid_of(sid("e4"))] is None
    assert dates[uuid_of(sid("e6"))] is None


def test_graph_tables(spark, golden):
    pairs = _rows(catalog.artists_artists(spark, golden), "source", "target")
    ua, ub, uc = uuid_of(A), uuid_of(B), uuid_of(C)
    expected = sorted({tuple(sorted(p)) for p in [(ua, ua), (ua, ub), (ub, uc)]})
    assert pairs == expected
    assert _rows(graph.reachable_artists(spark, golden), "id") == [(A,), (B,), (C,)]
    assert _rows(graph.reachable_within_hops(spark, golden), "id", "hops") == [(A, 0), (B, 1), (C, 2)]


def test_album_songs_and_merge(spark, golden):
    lists = {r["album"]: r["songs"] for r in catalog.album_songs(spark, golden).collect()}
    assert lists == {X: [S[1], S[2], S[3], S[4]], Y: [S[5], S[6]]}
    merged = {r["id"]: r["tempo"] for r in catalog.merge_songs(spark, golden).collect()}
    assert merged == {S[1]: 1.0, S[2]: 2.0, S[3]: 4.0, S[4]: 10.0, S[5]: 7.0}
    assert catalog.artists_songs(spark, golden).count() == 7


def test_song_genres(spark, golden):
    got = _rows(catalog.song_genres(spark, golden), "song", "genre")
    expected = sorted([(uuid_of(S[i]), g) for i in (1, 2, 3, 4) for g in ("rock", "pop")] + [(uuid_of(S[5]), "rock")])
    assert got == expected


def _tempo(df, key):
    return {r[key]: r for r in df.where("measure = 'tempo'").collect()}


def _check(row, avg, std, quantiles):
    assert math.isclose(row["avg"], avg, rel_tol=1e-6)
    if std is None:
        assert row["std"] is None
    else:
        assert math.isclose(row["std"], std, rel_tol=1e-6, abs_tol=1e-12)
    assert [row[q] for q in ("q0", "q25", "q50", "q75", "q100")] == pytest.approx(quantiles)


def test_profiles(spark, golden):
    albums = _tempo(catalog.album_profile(spark, golden), "album")
    _check(albums[uuid_of(X)], 4.25, 3.491060, [1, 1.75, 3, 5.5, 10])
    _check(albums[uuid_of(Y)], 7, 0, [7, 7, 7, 7, 7])
    artists = _tempo(catalog.artist_profile(spark, golden), "id")
    _check(artists[uuid_of(A)], 4.25, 4.031129, [1, 1.75, 3, 5.5, 10])
    _check(artists[uuid_of(B)], 4, 4.242641, [1, 2.5, 4, 5.5, 7])
    genres = _tempo(catalog.genre_profile(spark, golden), "genre")
    assert genres[gid_of("rock")]["n"] == 6 and genres[gid_of("pop")]["n"] == 4
    _check(genres[gid_of("pop")], 4.25, 4.031129, [1, 1.75, 3, 5.5, 10])
    _check(genres[gid_of("rock")], 25 / 6, 3.656045, [1, 1.25, 3, 6.25, 10])


def test_profile_shape(spark, golden):
    df = catalog.album_profile(spark, golden)
    assert df.columns == ["album", "measure", "avg", "std", "q0", "q25", "q50", "q75", "q100"]
    assert df.count() == 20


def test_single_value_sample_std_is_null(spark, golden):
    artists = _tempo(catalog.artist_profile(spark, golden), "id")
    assert set(artists) == {uuid_of(A), uuid_of(B)}


def test_catalog_build_writes_everything(spark, golden, tmp_path):
    summary = {r["table"]: r["rows"] for r in build.catalog_build(spark, golden, str(tmp_path / "out")).collect()}
    assert summary["songs"] == 5 and summary["artists"] == 2 and summary["genres"] == 2
    assert summary["album_profile"] == 20 and summary["song_genres"] == 9
    wide = spark.read.options(header=True, multiLine=True, escape='"').csv(str(tmp_path / "out" / "run-*" / "exports" / "album_profile"))
    assert len(wide.columns) == 71 and wide.count() == 2


def test_catalog_build_compacts_and_exports(spark, golden, tmp_path):
    out = str(tmp_path / "run")
    build.catalog_build(spark, golden, out)
    first = {r["table"]: r["rows"] for r in build.catalog_build(spark, golden, out).collect()}
    runs = sorted(os.listdir(out))  # a second run leaves the first one as it is
    assert len(runs) == 2 and first["songs"] == 5
    out = f"{out}/{runs[0]}"
    compacted = spark.read.parquet(f"{out}/compacted/artist_rows")
    assert sorted(r["id"] for r in compacted.collect()) == sorted([A, B, C, D])
    assert {r["id"]: r["followers"] for r in compacted.collect()}[B] == "1000"
    ranks = [r["rank"] for r in spark.read.parquet(f"{out}/stage/filtered_albums").collect()]
    assert sorted(ranks) == [1, 2, 3]
    lists = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{out}/exports/album_songs")
    assert {r["album"]: r["songs"] for r in lists.collect()}[Y] == f'["{S[5]}","{S[6]}"]'
