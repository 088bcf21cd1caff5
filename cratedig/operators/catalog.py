"""The cleaning and normalisation steps of the catalogue, as DataFrame functions.

Inputs are typed landing rows (``sources.load_rows``). Source ids are re-keyed
to UUIDs only at the normalisation step; deduplication and joins before it use
the exact source id text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions.dates import release_date
from cratedig.functions.ids import genre_id, uuid_from_id
from cratedig.operators.dedupe import VALID, dedupe_first
from cratedig.operators.index import with_row_index
from cratedig.operators.ranked import group_profile
from cratedig.schemas import ALBUM_COLUMNS, ARTIST_COLUMNS, FEATURE_COLUMNS, MEASURES, SONG_COLUMNS

MIN_FOLLOWERS = 1000


# ---------------------------------------------------------------- cleaning

def _first_rows(rows: DataFrame, columns) -> DataFrame:
    """First row per id among the rows that typed.

    ``rows`` are typed landing rows: either loaded ones, or all data rows with the
    loader's ``_ok`` flag (then rows that do not type never win).
    """
    flag = [VALID] if VALID in rows.columns else []
    return dedupe_first(rows.select("seq", *columns, *flag), ["id"], valid=flag[0] if flag else None)


def filter_artists(artists: DataFrame, minimum: int | None = MIN_FOLLOWERS) -> DataFrame:
    """First landed row per id, then keep followers >= ``minimum`` (null fails).

    ``minimum=None`` keeps every first row: the compacted raw artist table.
    """
    first = _first_rows(artists, ARTIST_COLUMNS + (("landed_at",) if "landed_at" in artists.columns else ()))
    if minimum is None:
        return first
    return first.where(F.col("followers") >= minimum).drop("landed_at")


def dedupe_albums(albums: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """First landed row per album id, all columns unchanged."""
    extra = ("landed_at",) if keep_landed_at and "landed_at" in albums.columns else ()
    return _first_rows(albums, ALBUM_COLUMNS + extra)


def filter_songs(songs: DataFrame) -> DataFrame:
    """First landed row per song id, all columns unchanged."""
    return _first_rows(songs, SONG_COLUMNS)


def first_features(features: DataFrame) -> DataFrame:
    """First landed feature row per song id."""
    return _first_rows(features, ("id",) + FEATURE_COLUMNS)


def merge_songs(songs_first: DataFrame, features_first: DataFrame) -> DataFrame:
    """Inner join of first song rows and first feature rows on the exact id.

    Both sides come out of a deduplication keyed by ``id``, so the join reuses
    that hash partitioning instead of shuffling again.
    """
    return songs_first.select(*SONG_COLUMNS).join(
        features_first.select("id", *FEATURE_COLUMNS), "id", "inner"
    )


def songs_with_features(songs_first: DataFrame, features_first: DataFrame) -> DataFrame:
    """First song rows and first feature rows side by side, one row per id, also where one side is missing.

    ``seq`` is the song row's position and ``feature_seq`` the feature row's; null means no such row.
    Like ``merge_songs`` it reuses the partitioning of the deduplication.
    """
    features = features_first.select("id", F.col("seq").alias("feature_seq"), *FEATURE_COLUMNS)
    return songs_first.select("seq", *SONG_COLUMNS).join(features, "id", "full_outer")


def songs_of(both: DataFrame) -> DataFrame:
    """The first song rows of ``songs_with_features``."""
    return both.where(F.col("seq").isNotNull()).select("seq", *SONG_COLUMNS)


def merged_of(both: DataFrame) -> DataFrame:
    """The merged songs of ``songs_with_features``: ids that have both rows."""
    return both.where(F.col("seq").isNotNull() & F.col("feature_seq").isNotNull()).select(*SONG_COLUMNS, *FEATURE_COLUMNS)


def with_later_rows(both: DataFrame, *later: DataFrame) -> DataFrame:
    """``songs_with_features`` after more rows have landed: each side keeps its row with the smallest position.

    ``later`` are tables with the columns of both sides or of one of them; ids may repeat. All rows
    meet in one step.
    """
    sides = {"seq": [c for c in SONG_COLUMNS if c != "id"], "feature_seq": list(FEATURE_COLUMNS)}

    def packed(rows: DataFrame) -> DataFrame:
        found = {seq: F.struct(seq, *cells) for seq, cells in sides.items() if seq in rows.columns}
        return rows.select("id", *[F.when(F.col(seq).isNotNull(), row).alias(f"_{seq}") for seq, row in found.items()])

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(packed, (both, *later)))
    first = rows.groupBy("id").agg(*[F.min(f"_{seq}").alias(f"_{seq}") for seq in sides])
    return first.select("id", *[F.col(f"_{seq}.{c}").alias(c) for seq, cells in sides.items() for c in (seq, *cells)])


def album_songs(songs_first: DataFrame) -> DataFrame:
    """Song ids per album in landing (seq) order; rows without an album are dropped."""
    return (
        songs_first.where(F.col("album").isNotNull())
        .groupBy("album")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "id"))).alias("_s"))
        .select("album", F.transform("_s", lambda s: s["id"]).alias("songs"))
    )


def album_song_order(songs_first: DataFrame) -> DataFrame:
    """One row per song with its 1-based position in its album, in landing (seq) order.

    All songs are numbered across the cluster and each album's first number is taken off, so an
    album with a large share of all songs is never in one task.
    """
    songs = songs_first.where(F.col("album").isNotNull()).select("album", "seq", "id")
    numbered, _ = with_row_index(songs, [F.col("album").asc(), F.col("seq").asc()], "_i", start=1)
    before = numbered.groupBy("album").agg((F.min("_i") - 1).alias("_before"))
    return numbered.join(before, "album").select("album", (F.col("_i") - F.col("_before")).alias("position"), F.col("id").alias("song"))


def landing_progress(raw: DataFrame, typed: DataFrame, table: str) -> DataFrame:
    """Per hour of ``landed_at``: data rows, header repeats, rejects and first-time ids.

    ``raw`` is the landing table as scanned, ``typed`` its data rows with the
    ``_ok`` flag. ``new_ids`` counts the rows that are their id's first row that
    typed, i.e. the rows deduplication keeps, by the hour they landed. Every hour
    with any row (header repeats included) is reported; the hour counts are small
    and the joins between them are too.
    """
    hour = F.date_trunc("hour", F.col("landed_at")).alias("hour")
    headers = raw.where(F.col("id") == "id").groupBy(hour).agg(F.count(F.lit(1)).alias("headers"))
    data = typed.select("seq", "id", hour, VALID)
    landed = data.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(~F.col(VALID), 1).otherwise(0)).alias("rejected")
    )
    firsts = dedupe_first(data, ["id"], valid=VALID).groupBy("hour").agg(F.count(F.lit(1)).alias("new_ids"))
    joined = landed.join(headers, "hour", "full_outer").join(firsts, "hour", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.lit(table).alias("table"),
        "hour",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("rows", "headers", "rejected", "new_ids")],
    )


# ---------------------------------------------------------------- normalisation

def albums_table(albums: DataFrame) -> DataFrame:
    return albums.select(
        uuid_from_id("id").alias("id"),
        "name",
        "type",
        release_date("release_date").alias("release_date"),
        "total_tracks",
    )


def artists_albums(albums: DataFrame) -> DataFrame:
    return albums.select(F.explode("artists").alias("a"), "id").select(
        uuid_from_id("a").alias("artist"), uuid_from_id("id").alias("album")
    )


def songs_table(merged: DataFrame) -> DataFrame:
    """Merged songs with ``id`` and ``album`` re-keyed; the artist list moves to a bridge."""
    return merged.select(
        uuid_from_id("id").alias("id"),
        "name",
        uuid_from_id("album").alias("album"),
        "duration_ms",
        "explicit",
        "disc_number",
        "track_number",
        *FEATURE_COLUMNS,
    )


def artists_songs(merged: DataFrame) -> DataFrame:
    return merged.select(F.explode("artists").alias("a"), "id").select(
        uuid_from_id("a").alias("artist"), uuid_from_id("id").alias("song")
    )


def artists_table(kept: DataFrame) -> DataFrame:
    return kept.select(uuid_from_id("id").alias("id"), "name", "followers")


def artists_genres(kept: DataFrame) -> DataFrame:
    return kept.select(uuid_from_id("id").alias("artist"), F.explode("genres").alias("g")).select(
        "artist", genre_id("g").alias("genre")
    )


def genres_table(kept: DataFrame) -> DataFrame:
    names = kept.select(F.explode("genres").alias("name")).distinct()
    return names.select(genre_id("name").alias("id"), "name")


def artists_artists(kept: DataFrame) -> DataFrame:
    """Distinct unordered pairs of artist UUIDs; a self-loop is (x, x)."""
    pairs = kept.select(uuid_from_id("id").alias("a"), F.explode("related_artists").alias("r")).select(
        "a", uuid_from_id("r").alias("b")
    )
    pairs = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return pairs.select(F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target")).distinct()


# ---------------------------------------------------------------- credits

def kept_artist_ids(kept: DataFrame) -> DataFrame:
    """Distinct UUIDs of the kept artists."""
    return kept.select(uuid_from_id("id").alias("artist")).distinct()


def song_credits(merged: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per artist-list element of a merged song, with the measures; a repeated element counts twice."""
    return merged.select(F.explode("artists").alias("a"), *measures).select(uuid_from_id("a").alias("artist"), *measures)


def song_genres(merged: DataFrame, kept: DataFrame) -> DataFrame:
    """Distinct (song UUID, genre name) over credits of kept artists."""
    credits = merged.select(F.explode("artists").alias("a"), uuid_from_id("id").alias("song")).select(
        uuid_from_id("a").alias("artist"), "song"
    )
    named = kept.select(uuid_from_id("id").alias("artist"), F.explode("genres").alias("genre"))
    return credits.join(named, "artist", "inner").select("song", "genre").distinct()


def song_details(merged: DataFrame, albums: DataFrame, kept: DataFrame) -> DataFrame:
    """Merged songs with their album's name and date, where it was kept, and their sorted genre names."""
    titles = albums.select(
        F.col("id").alias("album"), F.col("name").alias("album_name"), release_date("release_date").alias("release_date")
    )
    named = kept.select(uuid_from_id("id").alias("artist"), F.explode("genres").alias("genre"))
    credits = merged.select("id", F.explode("artists").alias("a")).select("id", uuid_from_id("a").alias("artist"))
    genres = credits.join(named, "artist").groupBy("id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    return merged.join(titles, "album", "left").join(genres, "id", "left").select(
        "id", "name", "album", "album_name", "release_date", "artists",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"), "duration_ms", "tempo",
    )


def genre_sizes(merged: DataFrame, kept: DataFrame) -> DataFrame:
    """Per genre of the kept artists: its id, name, artists, their followers, songs.

    ``artists`` counts kept artists carrying the genre (a genre listed twice by
    one artist counts once) and ``followers`` adds up their followers; ``songs``
    counts distinct merged songs credited to any of them (0 when none).
    Both sides reduce to one row per genre before they meet.
    """
    carriers = kept.select(uuid_from_id("id").alias("artist"), "followers", F.explode("genres").alias("name")).distinct()
    per_genre = carriers.groupBy("name").agg(
        F.count(F.lit(1)).alias("artists"), F.sum("followers").alias("followers")
    )
    songs = song_genres(merged, kept).groupBy(F.col("genre").alias("name")).agg(F.count(F.lit(1)).alias("songs"))
    return per_genre.join(songs, "name", "left").select(
        genre_id("name").alias("genre"),
        "name",
        F.col("artists").cast("bigint").alias("artists"),
        F.col("followers").cast("bigint").alias("followers"),
        F.coalesce(F.col("songs"), F.lit(0)).cast("bigint").alias("songs"),
    )


# ---------------------------------------------------------------- profiles

def album_profile(merged: DataFrame, measures=MEASURES) -> DataFrame:
    """Per album UUID and measure: mean, population deviation and quantiles."""
    return group_profile(merged.select(uuid_from_id("album").alias("album"), *measures), "album", measures, sample_std=False)


def artist_profile(merged: DataFrame, kept: DataFrame, measures=MEASURES) -> DataFrame:
    """Per kept artist UUID (column ``id``) and measure over its credits; sample deviation.

    Credits are reduced to profiles before they meet the kept artists, so an artist
    credited on a large share of all songs is a few rows in the join.
    """
    profile = group_profile(song_credits(merged, measures), "artist", measures)
    return profile.join(kept_artist_ids(kept), "artist", "left_semi").withColumnRenamed("artist", "id")


def genre_credits(credits: DataFrame, bridge: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per credit and genre of its artist, with the measures; a repeated genre counts again."""
    return credits.join(bridge, "artist").select("genre", *measures)


def genre_profile(merged: DataFrame, kept: DataFrame, measures=MEASURES) -> DataFrame:
    """Per genre id and measure over (credit, genre) pairs; ``n`` counts the pairs."""
    return group_profile(genre_credits(song_credits(merged, measures), artists_genres(kept), measures), "genre", measures, count_col="n")


def label_coverage(merged: DataFrame, labels: DataFrame, albums: DataFrame) -> DataFrame:
    """Per release year of a song's album: songs, songs with a genre label, and their share.

    ``labels`` is the song-genre table. The year is null for songs whose album is
    missing from ``albums`` or has no valid date.
    """
    years = albums.select(F.col("id").alias("album"), F.year(release_date("release_date")).alias("year"))
    labelled = labels.select(F.col("song").alias("uuid"), F.lit(1).alias("label")).distinct()
    songs = merged.select("album", uuid_from_id("id").alias("uuid")).join(labelled, "uuid", "left").join(years, "album", "left")
    counted = songs.groupBy("year").agg(F.count(F.lit(1)).alias("songs"), F.count("label").alias("labelled"))
    return counted.withColumn("share", F.col("labelled") / F.col("songs"))


def release_year_profile(merged: DataFrame, albums: DataFrame, measures=MEASURES) -> DataFrame:
    """Per release year of ``albums`` and measure, over the merged songs fetched under them.

    ``n`` counts the songs of the year; deviations are population ones, as for
    albums. Albums without a usable release date are left out.
    """
    years = albums.select(
        F.col("id").alias("album"), F.year(release_date("release_date")).alias("year")
    ).where(F.col("year").isNotNull())
    return group_profile(merged.join(years, "album").select("year", *measures), "year", measures, sample_std=False, count_col="n")
