"""Responses to landing tables and on to the catalogue, key checks and genre correlations."""

from __future__ import annotations

import json

import numpy as np

from cratedig.operators.landed import landing_rows, unlanded
from cratedig.operators.tables import genre_correlations, key_problems
from cratedig.plans import build
from cratedig.schemas import API_RESPONSES_DDL
from cratedig.sources.landing import load_rows
from tests.landing import LANDED, sid, uuid_of

ARTIST, ALBUM, SONG, OTHER, SILENT = map(sid, ("artist", "album", "song", "other", "silent"))


def response(seq: int, kind: str, body: dict | None, **request) -> tuple:
    asked = tuple(request.get(name) for name in ("id", "name", "followers", "genres", "offset", "ids"))
    return seq, LANDED, kind, 429 if body is None else 200, asked, None if body is None else json.dumps(body)


def track(song_id: str, name: str) -> dict:
    return {"id": song_id, "name": name, "artists": [{"id": ARTIST}], "duration_ms": 1000, "explicit": True, "disc_number": 1, "track_number": 1}


def crawl() -> list[tuple]:
    """A made-up crawl: a failed attempt, null entries, a response that lands twice, a song without features."""
    walked = dict(id=ARTIST, name='A "quoted", name', followers=(1000,), genres=["rock", "art pop"])
    album = {"id": ALBUM, "name": "First", "artists": [{"id": ARTIST}], "album_type": "album", "release_date": "1999", "total_tracks": 3, "available_markets": ["DE"]}
    batch = {"albums": [None, {"id": ALBUM, "tracks": {"next": None, "items": [track(SONG, "One"), track(OTHER, " Two\n"), track(SILENT, "Three")]}}]}
    features = {"audio_features": [None, {"id": SONG, "tempo": 120.5, "key": 1}, {"id": OTHER, "tempo": 0.00001, "key": 2}]}
    return [
        response(1, "related_artists", None, **walked),
        response(2, "related_artists", {"artists": [{"id": OTHER}]}, **walked),
        response(3, "artist_albums", {"next": None, "items": [album, None]}, id=ARTIST, offset=0),
        response(4, "albums", batch, ids=[OTHER, ALBUM]),
        response(5, "albums", batch, ids=[OTHER, ALBUM]),
        response(6, "audio_features", features, ids=[SILENT, SONG, OTHER]),
    ]


def test_catalogue_from_responses(spark, tmp_path):
    spark.createDataFrame(crawl(), API_RESPONSES_DDL).write.parquet(f"{tmp_path}/crawl_responses.parquet")
    for _ in range(2):  # a second run into the same folder gives the same songs
        songs = {r.id: r for r in build.catalog_from_responses(spark, str(tmp_path), f"{tmp_path}/out").collect()}
        assert set(songs) == {SONG, OTHER}
        assert songs[SONG].genres == ["art pop", "rock"] and songs[SONG].album_name == "First"
        assert str(songs[SONG].release_date) == "1999-01-01" and songs[SONG].tempo == 120.5
        assert songs[OTHER].name == " Two\n" and songs[OTHER].tempo == 0.00001


def test_landing_positions_and_missing_rows(spark):
    responses = spark.createDataFrame(crawl(), API_RESPONSES_DDL)
    rows = landing_rows(responses, "song_rows").orderBy("seq").collect()
    assert [r.id for r in rows] == [SONG, OTHER, SILENT] * 2 and len({r.seq for r in rows}) == 6
    assert rows[0].explicit == "1" and json.loads(rows[0].artists) == [ARTIST]
    landed = load_rows(landing_rows(responses, "song_rows"), "song_rows").where(f"id = '{SONG}'")
    left = unlanded(responses, landed, "song_rows").collect()
    assert {(r.id, r.seq) for r in left} == {(r.id, r.seq) for r in rows[1:3]}


def test_key_problems(spark):
    frame = lambda columns, *rows: spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in columns.split()))
    found = key_problems(
        {
            "albums": frame("id", ("b",), ("b",)),
            "songs": frame("id album", ("s", "b"), ("t", None), ("u", "gone"), ("v", "gone")),
            "artists": frame("id", ("a",)),
            "genres": frame("id", ("g",)),
            "artists_albums": frame("artist album", ("a", "b")),
            "artists_songs": frame("artist song", ("small", "s")),
            "artists_genres": frame("artist genre", ("a", "g")),
            "artists_artists": frame("source target", ("a", "a"), ("a", "far")),
        }
    )
    assert {tuple(r) for r in found.collect()} == {
        ("albums", "id", "b", "repeated", 2),
        ("songs", "album", "gone", "missing", 2),
        ("artists_songs", "artist", "small", "missing", 1),
        ("artists_artists", "target", "far", "missing", 1),
    }


def test_genre_correlations(spark):
    draw = np.random.default_rng(3)
    songs = [(uuid_of(sid(f"s{i}x")), float(draw.normal()) if i % 7 else None, 5.0) for i in range(60)]
    labels = [(s[0], g) for i, s in enumerate(songs) for g, every in (("all", 1), ("third", 3)) if i < 50 and i % every == 0]
    got = genre_correlations(
        spark.createDataFrame(songs, "id string, tempo double, energy double"), spark.createDataFrame(labels, "song string, genre string"), ("tempo", "energy")
    )
    got = {(r.genre, r.measure): (r.n, r["corr"]) for r in got.collect()}
    known = [(value, i % 3 == 0) for i, (_, value, _) in enumerate(songs[:50]) if value is not None]
    assert got["third", "tempo"][0] == sum(third for _, third in known)
    assert np.isclose(got["third", "tempo"][1], np.corrcoef(np.array(known, float).T)[0, 1])
    assert got["third", "energy"] == (17, None) and got["all", "tempo"] == (len(known), None)
