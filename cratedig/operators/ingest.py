"""Landed API responses to raw rows and follow-up work items.

The collector stores every response it receives as ``(seq, landed_at, kind,
status, request, body)``. These functions do, over the whole table, the
reshaping the collector used to do per response: parse the JSON body with a
declared schema, unnest it, and derive the requests that still need to be made.
All of them are narrow (no shuffle) except the distinct work lists, so they
also run unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 50

_TRACK = (
    "struct<id:string, name:string, artists:array<struct<id:string>>, duration_ms:bigint, "
    "explicit:boolean, disc_number:int, track_number:int>"
)
RELATED_BODY = "struct<artists:array<struct<id:string>>>"
ALBUM_PAGE_BODY = (
    "struct<next:string, offset:int, items:array<struct<id:string, name:string, "
    "artists:array<struct<id:string>>, album_type:string, release_date:string, total_tracks:int, "
    "available_markets:array<string>>>>"
)
ALBUM_BATCH_BODY = f"struct<albums:array<struct<id:string, tracks:struct<next:string, items:array<{_TRACK}>>>>>"
TRACK_PAGE_BODY = f"struct<next:string, offset:int, items:array<{_TRACK}>>"
FEATURE_BODY = (
    "struct<audio_features:array<struct<id:string, danceability:double, energy:double, key:int, "
    "loudness:double, mode:int, speechiness:double, acousticness:double, instrumentalness:double, "
    "liveness:double, valence:double, tempo:double, time_signature:int>>>"
)
FEATURE_FIELDS = (
    "id", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
)


def successful(responses: DataFrame, kind: str) -> DataFrame:
    return responses.where((F.col("kind") == kind) & (F.col("status") == 200))


def _body(schema: str) -> Column:
    return F.from_json(F.col("body"), schema)


def _ids(structs: Column) -> Column:
    return F.transform(structs, lambda a: a["id"])


def _has_next(next_link: Column) -> Column:
    return next_link.isNotNull() & (next_link != "")


def flatten_artists(responses: DataFrame) -> DataFrame:
    """Raw artist rows: the requested artist plus its related artist ids, in body order."""
    rows = successful(responses, "related_artists").select(
        "seq", "request", _body(RELATED_BODY).alias("b")
    )
    return rows.select(
        "seq",
        F.col("request.id").alias("id"),
        F.col("request.name").alias("name"),
        F.col("request.followers.total").alias("followers"),
        F.col("request.genres").alias("genres"),
        _ids(F.col("b.artists")).alias("related_artists"),
    )


def flatten_albums(responses: DataFrame) -> DataFrame:
    """Raw album rows, one per discography-page item, with its 0-based position."""
    pages = successful(responses, "artist_albums").select("seq", _body(ALBUM_PAGE_BODY).alias("b"))
    items = pages.select("seq", F.posexplode("b.items").alias("pos", "it")).where(F.col("it").isNotNull())
    return items.select(
        "seq",
        "pos",
        F.col("it.id").alias("id"),
        F.col("it.name").alias("name"),
        _ids(F.col("it.artists")).alias("artists"),
        F.col("it.album_type").alias("type"),
        F.col("it.release_date").alias("release_date"),
        F.col("it.total_tracks").alias("total_tracks"),
        F.col("it.available_markets").alias("markets"),
    )


def flatten_songs(responses: DataFrame) -> DataFrame:
    """Raw song rows from album batches and track-list pages, tagged with their album."""
    ok = responses.where(F.col("status") == 200)
    batches = (
        ok.where(F.col("kind") == "albums")
        .select("seq", F.posexplode(_body(ALBUM_BATCH_BODY)["albums"]).alias("album_pos", "al"))
        .where(F.col("al").isNotNull())
        .select("seq", "album_pos", F.col("al.id").alias("album"), F.posexplode("al.tracks.items").alias("pos", "t"))
    )
    pages = (
        ok.where(F.col("kind") == "album_tracks")
        .select(
            "seq",
            F.lit(0).alias("album_pos"),
            F.col("request.id").alias("album"),
            F.posexplode(_body(TRACK_PAGE_BODY)["items"]).alias("pos", "t"),
        )
    )
    tracks = batches.unionByName(pages).where(F.col("t").isNotNull())
    return tracks.select(
        "seq",
        "album_pos",
        "pos",
        F.col("t.id").alias("id"),
        F.col("t.name").alias("name"),
        "album",
        _ids(F.col("t.artists")).alias("artists"),
        F.col("t.duration_ms").alias("duration_ms"),
        F.col("t.explicit").alias("explicit"),
        F.col("t.disc_number").alias("disc_number"),
        F.col("t.track_number").alias("track_number"),
    )


def flatten_features(responses: DataFrame) -> DataFrame:
    """Raw feature rows, one per non-null batch entry; ``pos`` counts the nulls too."""
    entries = (
        successful(responses, "audio_features")
        .select("seq", F.posexplode(_body(FEATURE_BODY)["audio_features"]).alias("pos", "f"))
        .where(F.col("f").isNotNull())
    )
    return entries.select("seq", "pos", *[F.col(f"f.{c}").alias(c) for c in FEATURE_FIELDS])


# ---------------------------------------------------------------- follow-up requests

def next_album_pages_all(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """(artist id, offset + 50) per landed discography page announcing more (repeats kept)."""
    pages = successful(responses, "artist_albums").select(
        "request", _body("struct<next:string>")["next"].alias("next")
    )
    return pages.where(_has_next(F.col("next"))).select(
        F.col("request.id").alias("id"), (F.col("request.offset") + page_size).alias("offset")
    )


def next_album_pages(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Distinct next discography-page requests."""
    return next_album_pages_all(responses, page_size).distinct()


def next_track_pages(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Distinct continuation requests for long track lists."""
    return next_track_pages_all(responses, page_size).distinct()


def next_track_pages_all(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Continuation requests for track lists: from album batches and from track pages."""
    ok = responses.where(F.col("status") == 200)
    embedded = (
        ok.where(F.col("kind") == "albums")
        .select(F.explode(_body("struct<albums:array<struct<id:string, tracks:struct<next:string>>>>")["albums"]).alias("al"))
        .where(F.col("al").isNotNull() & _has_next(F.col("al.tracks.next")))
        .select(F.col("al.id").alias("id"), F.lit(page_size).alias("offset"))
    )
    paged = (
        ok.where(F.col("kind") == "album_tracks")
        .select("request", _body("struct<next:string>")["next"].alias("next"))
        .where(_has_next(F.col("next")))
        .select(F.col("request.id").alias("id"), (F.col("request.offset") + page_size).alias("offset"))
    )
    return embedded.unionByName(paged)


WORK_ITEM = ("kind", "id", "offset", "ids")


def work_item_events(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per response row, the work items it asks for and the one it answers.

    Rows ``(kind, id, offset, ids, wanted, answered)``: a failed attempt wants its
    own item again; a successful page announcing more wants the next page; a
    successful row answers its own item. Narrow, so it runs on a stream too.
    """
    ok = F.col("status") == 200
    own = responses.select(
        "kind",
        F.col("request.id").alias("id"),
        F.col("request.offset").alias("offset"),
        F.col("request.ids").alias("ids"),
        (~ok).alias("wanted"),
        ok.alias("answered"),
    )
    albums = next_album_pages_all(responses, page_size).select(
        F.lit("artist_albums").alias("kind"), "id", "offset", F.lit(None).cast("array<string>").alias("ids"),
        F.lit(True).alias("wanted"), F.lit(False).alias("answered"),
    )
    tracks = next_track_pages_all(responses, page_size).select(
        F.lit("album_tracks").alias("kind"), "id", "offset", F.lit(None).cast("array<string>").alias("ids"),
        F.lit(True).alias("wanted"), F.lit(False).alias("answered"),
    )
    return own.unionByName(albums).unionByName(tracks)


def pending_from_events(events: DataFrame) -> DataFrame:
    """Items some row wants and no successful row answers; grouping matches nulls to nulls."""
    state = events.groupBy(*WORK_ITEM).agg(
        F.max(F.col("wanted").cast("int")).alias("wanted"), F.max(F.col("answered").cast("int")).alias("answered")
    )
    return state.where((F.col("wanted") == 1) & (F.col("answered") == 0)).select(*WORK_ITEM)


def pending_requests(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Work items still to fetch: failed attempts and announced pages never answered.

    Items compare on all four fields (``ids`` as an ordered list), nulls matching
    nulls; one aggregation keyed by the item decides, so a hot item is combined
    map-side before the shuffle.
    """
    return pending_from_events(work_item_events(responses, page_size))


def walk_events(responses: DataFrame) -> DataFrame:
    """``(id, met, visited)`` per related-artist response: the requested id is visited,
    every id in the body is met."""
    ok = successful(responses, "related_artists")
    visited = ok.select(F.col("request.id").alias("id"), F.lit(0).alias("met"), F.lit(1).alias("visited"))
    met = ok.select(
        F.explode(_ids(_body(RELATED_BODY)["artists"])).alias("id"), F.lit(1).alias("met"), F.lit(0).alias("visited")
    )
    return visited.unionByName(met).where(F.col("id").isNotNull())


def frontier_from_events(events: DataFrame) -> DataFrame:
    state = events.groupBy("id").agg(F.max("met").alias("met"), F.max("visited").alias("visited"))
    return state.where((F.col("met") == 1) & (F.col("visited") == 0)).select("id")


def unseen_related(responses: DataFrame) -> DataFrame:
    """Related ids met in successful related-artist responses that were never requested."""
    return frontier_from_events(walk_events(responses))
