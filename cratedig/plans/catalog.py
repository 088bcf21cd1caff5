"""Catalogue jobs: typing, cleaning, normalisation, profiles and work lists.

Every function takes ``(spark, root)``, where ``root`` is the folder holding the
landing tables (``artist_rows``, ``album_rows``, ``song_rows``, ``feature_rows``,
``api_responses`` as Parquet), and returns a DataFrame. Jobs that number rows (``filter_albums``,
the batches) sort and checkpoint them when called, and profiles write the merged songs once, as they
read them several times; all others are lazy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.ids import uuid_from_id
from cratedig.operators import catalog as ops
from cratedig.operators import dedupe
from cratedig.operators.dedupe import best_edition, chosen_editions
from cratedig.operators.index import batches_from_end, with_row_index
from cratedig.operators.similar import similar_rows
from cratedig.schemas import MEASURES
from cratedig.session import written
from cratedig.sources.landing import load_rows, read_landing, reject_rows, typed_landing

ALBUM_BATCH_SIZE = 20
FEATURE_BATCH_SIZE = 50
ALBUM_TYPES = "album,single"


# ---------------------------------------------------------------- typed landing rows

def load_artist_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed artist landing rows; header repeats and unparseable rows left out."""
    return load_rows(read_landing(spark, root, "artist_rows"), "artist_rows")


def load_album_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed album landing rows; header repeats and unparseable rows left out."""
    return load_rows(read_landing(spark, root, "album_rows"), "album_rows")


def load_song_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed song landing rows; header repeats and unparseable rows left out."""
    return load_rows(read_landing(spark, root, "song_rows"), "song_rows")


def load_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed audio-feature landing rows; header repeats and unparseable rows left out."""
    return load_rows(read_landing(spark, root, "feature_rows"), "feature_rows")


def raw_rejects(spark: SparkSession, root: str) -> DataFrame:
    """``(table, seq)`` of every landing row that does not type, over the four tables."""
    parts = [reject_rows(read_landing(spark, root, t), t) for t in ("artist_rows", "album_rows", "song_rows", "feature_rows")]
    return reduce(DataFrame.unionByName, parts)


def typed_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All data rows of a landing table, typed, with the ``_ok`` flag (for the dedupe jobs)."""
    return typed_landing(read_landing(spark, root, table), table)


# ---------------------------------------------------------------- cleaning

def filter_artists(spark: SparkSession, root: str) -> DataFrame:
    """First landed row per artist id, kept when it has at least 1,000 followers."""
    return ops.filter_artists(typed_rows(spark, root, "artist_rows"))


def dedupe_albums(spark: SparkSession, root: str) -> DataFrame:
    """First landed row per album id."""
    return ops.dedupe_albums(typed_rows(spark, root, "album_rows"))


def filter_albums(spark: SparkSession, root: str) -> DataFrame:
    """Best edition per title group, ranked by market count."""
    return best_edition(ops.dedupe_albums(typed_rows(spark, root, "album_rows")))


def _editions(spark: SparkSession, root: str) -> DataFrame:
    """The filtered albums without their ranks, for jobs that need no order."""
    return chosen_editions(ops.dedupe_albums(typed_rows(spark, root, "album_rows")))


def filter_songs(spark: SparkSession, root: str) -> DataFrame:
    """First landed row per song id."""
    return ops.filter_songs(typed_rows(spark, root, "song_rows"))


def edition_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every first album row with the edition its title group kept and why it was or was not."""
    return dedupe.edition_groups(ops.dedupe_albums(typed_rows(spark, root, "album_rows")))


def album_songs(spark: SparkSession, root: str) -> DataFrame:
    """Each album's song ids in landing order."""
    return ops.album_songs(filter_songs(spark, root))


def album_song_order(spark: SparkSession, root: str) -> DataFrame:
    """One row per album and song with the song's position in landing order."""
    return ops.album_song_order(filter_songs(spark, root))


def merge_songs(spark: SparkSession, root: str) -> DataFrame:
    """First song rows joined with first feature rows on the song id."""
    features = ops.first_features(typed_rows(spark, root, "feature_rows"))
    return ops.merge_songs(filter_songs(spark, root), features)


# ---------------------------------------------------------------- normalised tables

def albums_table(spark: SparkSession, root: str) -> DataFrame:
    return ops.albums_table(_editions(spark, root))


def artists_albums(spark: SparkSession, root: str) -> DataFrame:
    return ops.artists_albums(_editions(spark, root))


def songs_table(spark: SparkSession, root: str) -> DataFrame:
    return ops.songs_table(merge_songs(spark, root))


def artists_songs(spark: SparkSession, root: str) -> DataFrame:
    return ops.artists_songs(merge_songs(spark, root))


def artists_table(spark: SparkSession, root: str) -> DataFrame:
    return ops.artists_table(filter_artists(spark, root))


def artists_genres(spark: SparkSession, root: str) -> DataFrame:
    return ops.artists_genres(filter_artists(spark, root))


def artists_artists(spark: SparkSession, root: str) -> DataFrame:
    return ops.artists_artists(filter_artists(spark, root))


def genres_table(spark: SparkSession, root: str) -> DataFrame:
    return ops.genres_table(filter_artists(spark, root))


# ---------------------------------------------------------------- profiles and labels

def _measured_songs(spark: SparkSession, root: str) -> DataFrame:
    """What profiles need of the merged songs, written once."""
    return written(merge_songs(spark, root).select("album", "artists", *MEASURES), "measured-songs")


def album_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per album UUID and measure: mean, population deviation, five quantiles."""
    return ops.album_profile(_measured_songs(spark, root))


def artist_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per kept artist UUID and measure over its credited songs; sample deviation."""
    return ops.artist_profile(_measured_songs(spark, root), filter_artists(spark, root))


def genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per genre id and measure over (credit, genre) pairs; ``n`` counts the pairs."""
    return ops.genre_profile(_measured_songs(spark, root), filter_artists(spark, root))


def song_genres(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (song UUID, genre name) for songs credited to kept artists."""
    return ops.song_genres(merge_songs(spark, root), filter_artists(spark, root))


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per release year, the share of merged songs that have a genre label."""
    merged, kept = merge_songs(spark, root), filter_artists(spark, root)
    return ops.label_coverage(merged, ops.song_genres(merged, kept), _editions(spark, root))


def similar_songs(spark: SparkSession, root: str) -> DataFrame:
    """For every song, the ten songs that sound most like it by their audio measures."""
    return similar_rows(merge_songs(spark, root), MEASURES)


def genre_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: kept artists carrying it, their follower total and credited merged songs."""
    return ops.genre_sizes(merge_songs(spark, root), filter_artists(spark, root))


def release_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per release year of the filtered albums and measure, over their merged songs."""
    return ops.release_year_profile(_measured_songs(spark, root), _editions(spark, root))


# ---------------------------------------------------------------- checks before normalisation

def uuid_collisions(spark: SparkSession, root: str) -> DataFrame:
    """UUIDs shared by two or more distinct source ids, with the ids in code-point order."""
    empty = F.array().cast("array<string>")

    def ids_of(df: DataFrame, singles: list[str], lists: list[str]) -> DataFrame:
        parts = [F.array(*[F.col(c) for c in singles])] + [F.coalesce(F.col(c), empty) for c in lists]
        return df.select(F.explode(F.concat(*parts)).alias("id"))

    ids = [
        ids_of(load_artist_rows(spark, root), ["id"], ["related_artists"]),
        ids_of(load_album_rows(spark, root), ["id"], ["artists"]),
        ids_of(load_song_rows(spark, root), ["id", "album"], ["artists"]),
        load_feature_rows(spark, root).select("id"),
    ]
    distinct_ids = reduce(DataFrame.union, ids).where(F.col("id").isNotNull()).distinct()
    keyed = distinct_ids.select(uuid_from_id("id").alias("uuid"), "id").where(F.col("uuid").isNotNull())
    return (
        keyed.groupBy("uuid")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def landing_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per landing table and hour: rows landed, header repeats, rejected rows, first-time ids.

    Shows how a collection run progressed and where it stopped or re-fetched
    known ids, from the landing tables alone.
    """
    parts = []
    for table in ("artist_rows", "album_rows", "song_rows", "feature_rows"):
        raw = read_landing(spark, root, table)
        parts.append(ops.landing_progress(raw, typed_landing(raw, table), table))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- work lists

def album_requests(spark: SparkSession, root: str) -> DataFrame:
    """First-page discography requests for every kept artist, albums and singles only."""
    return filter_artists(spark, root).select(
        "id", F.lit(0).alias("offset"), F.lit(ALBUM_TYPES).alias("album_types")
    )


def album_fetch_batches(spark: SparkSession, root: str, size: int = ALBUM_BATCH_SIZE) -> DataFrame:
    """Every filtered album id in batches of ``size``, from the end of the ranking."""
    narrow = _editions(spark, root).select("id", "seq", "n_markets")
    ranked, total = with_row_index(narrow, [F.col("n_markets").desc(), F.col("seq").asc()], "_i")
    return batches_from_end(ranked, "_i", total, "id", size)


def feature_batches(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated song ids in batches of 50, largest seq first."""
    first = filter_songs(spark, root).select("id", "seq")
    indexed, total = with_row_index(first, [F.col("seq").asc()], "_i")
    return batches_from_end(indexed, "_i", total, "id", FEATURE_BATCH_SIZE)
