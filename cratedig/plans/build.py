"""Whole batch jobs: the catalogue build, the SQL-table preparation and the song upsert.

Each writes its tables below an output folder (by default a fresh folder under
the session's checkpoint root) and returns a DataFrame read back from what it
wrote. Parent tables that feed several outputs are staged as Parquet once, so
the landing tables are typed and deduplicated a single time and a lost
executor never forces the whole chain to rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import catalog as ops
from cratedig.operators import tables as table_ops
from cratedig.operators.dedupe import VALID, best_edition
from cratedig.operators.landed import landing_rows, response_seq, unlanded
from cratedig.operators.ranked import long_to_wide
from cratedig.plans.catalog import filter_artists, merge_songs, raw_rejects, typed_rows
from cratedig.schemas import FEATURE_COLUMNS, LANDING_LAYOUTS, SONG_COLUMNS
from cratedig.session import scratch_path
from cratedig.sources.files import export_csv, landing_cells, read_table, write_table
from cratedig.sources.landing import load_rows, read_api_responses, read_landing, table_path

UPSERT_CUTOFF = "2026-05-01T00:00:00Z"  # an instant in UTC, whatever the session time zone

NORMALISED = (
    "albums",
    "artists_albums",
    "songs",
    "artists_songs",
    "artists",
    "artists_genres",
    "artists_artists",
    "genres",
)


def run_together(tasks: dict[str, Callable[[], str]], workers: int = 8) -> dict[str, str]:
    """Run independent write jobs at the same time; Spark schedules their tasks side by side.

    Each task writes one output and returns its path. Small outputs no longer wait
    for each other, and the cluster stays busy while one job is in a narrow stage.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def _run_folder(out: str) -> str:
    """A folder of this run below ``out``; names sort by time, and earlier runs stay as they are."""
    return f"{out.rstrip('/')}/run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:6]}"


def _stage_parents(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """The cleaning layer, written once; every later output reads these files.

    First the landing tables are compacted to their first row per id (artists and
    albums as new versions of the raw tables, in the landing cell format; songs
    and features side by side in one typed table, of which the merged songs are the
    rows with both), then the filtered artists, the filtered albums in rank order and
    the per-album song lists follow from the compacted files. Rows that do not type
    are listed in ``rejects``.
    """
    first = run_together(
        {
            "artists_first": _writer(
                ops.filter_artists(typed_rows(spark, root, "artist_rows"), minimum=None),
                f"{out}/compacted/artist_rows",
                landing=True,
            ),
            "albums_first": _writer(
                ops.dedupe_albums(typed_rows(spark, root, "album_rows"), keep_landed_at=True),
                f"{out}/compacted/album_rows",
                landing=True,
            ),
            "songs": _writer(
                ops.songs_with_features(
                    ops.filter_songs(typed_rows(spark, root, "song_rows")), ops.first_features(typed_rows(spark, root, "feature_rows"))
                ),
                f"{out}/stage/songs_with_features",
            ),
            "rejects": _writer(raw_rejects(spark, root), f"{out}/rejects"),
        }
    )
    artists_first = load_rows(spark.read.parquet(first["artists_first"]), "artist_rows")
    albums_first = load_rows(spark.read.parquet(first["albums_first"]), "album_rows")
    songs = spark.read.parquet(first["songs"])
    filtered_albums = best_edition(albums_first.drop("landed_at"))
    second = run_together(
        {
            "kept": _writer(ops.filter_artists(artists_first), f"{out}/stage/filtered_artists"),
            "albums": _writer(filtered_albums, f"{out}/stage/filtered_albums"),
            "album_songs": lambda: _export(ops.album_songs(ops.songs_of(songs)), f"{out}/exports/album_songs"),
        }
    )
    return {name: spark.read.parquet(second[name]) for name in ("kept", "albums")} | {"merged": ops.merged_of(songs)}


def _export(df: DataFrame, path: str) -> str:
    export_csv(df, path)
    return path


def normalised_tables(parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight catalogue tables from the kept artists, the filtered albums and the merged songs."""
    kept, albums, merged = parents["kept"], parents["albums"], parents["merged"]
    return {
        "albums": ops.albums_table(albums),
        "artists_albums": ops.artists_albums(albums),
        "songs": ops.songs_table(merged),
        "artists_songs": ops.artists_songs(merged),
        "artists": ops.artists_table(kept),
        "artists_genres": ops.artists_genres(kept),
        "artists_artists": ops.artists_artists(kept),
        "genres": ops.genres_table(kept),
    }


def _writer(df: DataFrame, path: str, landing: bool = False) -> Callable[[], str]:
    """A task writing ``df`` to ``path``; ``landing`` writes the landing cell format."""
    if landing:
        return lambda: write_table(landing_cells(df), path)
    return lambda: write_table(df, path)


def _summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``(table, path, rows)`` for every written table, counted from the files."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _write_tables(parents: dict[str, DataFrame], out: str) -> dict[str, str]:
    return run_together({name: _writer(df, f"{out}/tables/{name}") for name, df in normalised_tables(parents).items()})


def prepare_sql_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-key filtered artists, albums and merged songs and write the eight tables."""
    out = _run_folder(out) if out else scratch_path(spark, "sql-tables")
    return _summary(spark, _write_tables(_stage_parents(spark, root, out), out))


def catalog_integrity(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Repeated ids and dangling keys of the eight catalogue tables, to see before a database load.

    ``tables`` is the ``tables`` folder of a finished build; without it the tables are built first.
    """
    if tables is None:
        out = scratch_path(spark, "checked-tables")
        _write_tables(_stage_parents(spark, root, out), out)
        tables = f"{out}/tables"
    return table_ops.key_problems({name: read_table(spark, f"{tables}/{name}") for name in NORMALISED})


def genre_correlations(spark: SparkSession, root: str, build: str | None = None, export: str | None = None) -> DataFrame:
    """Correlation of each audio measure with each genre label over the labelled songs.

    ``build`` is the run folder of a finished ``catalog_build``; without it the songs and their
    labels are built first. With ``export`` the result is also written there as header CSV.
    """
    if build is None:
        build = scratch_path(spark, "labelled-songs")
        merged = read_table(spark, write_table(merge_songs(spark, root), f"{build}/stage/merged_songs"))
        write_table(ops.songs_table(merged), f"{build}/tables/songs")
        write_table(ops.song_genres(merged, filter_artists(spark, root)), f"{build}/profiles/song_genres")
    result = table_ops.genre_correlations(read_table(spark, f"{build}/tables/songs"), read_table(spark, f"{build}/profiles/song_genres"))
    if export:
        export_csv(result, export)
    return result


# ---------------------------------------------------------------- from responses

def catalog_from_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A crawl's responses to the catalogue; returns the merged songs with album and genres.

    Collected rows land in ``landing`` below this run's folder, in the format of the landing tables,
    and everything else is built from there: the list of rejects, the eight catalogue tables and the
    song-genre labels, also as CSV. A rerun starts a folder of its own, so no row is lost or repeated.
    """
    out = _run_folder(out) if out else scratch_path(spark, "crawl-catalog")
    responses = read_api_responses(spark, root, "crawl_responses")
    run_together({t: _writer(landing_rows(responses, t), table_path(f"{out}/landing", t)) for t in LANDING_LAYOUTS})
    parents = _stage_parents(spark, f"{out}/landing", out)
    _write_tables(parents, out)
    labels = write_table(ops.song_genres(parents["merged"], parents["kept"]), f"{out}/profiles/song_genres")
    export_csv(read_table(spark, labels), f"{out}/exports/song_genres")
    return ops.song_details(parents["merged"], parents["albums"], parents["kept"])


def unlanded_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ids that a crawl's responses carried but the landing tables lack, with the first response's ``seq``.

    The rows themselves are written below ``out`` in landing format, one folder a table, so they can
    be appended without fetching again.
    """
    out = _run_folder(out) if out else scratch_path(spark, "unlanded-rows")
    responses = read_api_responses(spark, root, "crawl_responses")
    missing = {t: unlanded(responses, load_rows(read_landing(spark, root, t), t), t) for t in LANDING_LAYOUTS}
    paths = run_together({t: _writer(df, table_path(out, t)) for t, df in missing.items()})
    parts = [read_landing(spark, out, t).select(F.lit(t).alias("table"), "id", response_seq().alias("seq")) for t in paths]
    return reduce(DataFrame.unionByName, parts)


def catalog_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landing tables to the eight catalogue tables, three profiles and the song-genre export.

    The profiles read the staged parent tables, so the chain restarts from files,
    not from the landing rows. Profiles are written long as Parquet and wide as
    header CSV (the export layout, one row per group).
    """
    out = _run_folder(out) if out else scratch_path(spark, "catalog")
    parents = _stage_parents(spark, root, out)
    merged, kept = parents["merged"], parents["kept"]
    outputs = {f"tables/{name}": df for name, df in normalised_tables(parents).items()}
    outputs["profiles/album_profile"] = ops.album_profile(merged)
    outputs["profiles/artist_profile"] = ops.artist_profile(merged, kept)
    outputs["profiles/genre_profile"] = ops.genre_profile(merged, kept)
    outputs["profiles/song_genres"] = ops.song_genres(merged, kept)
    paths = run_together({name: _writer(df, f"{out}/{name}") for name, df in outputs.items()})
    exports = {
        "album_profile": ("album", None),
        "artist_profile": ("id", None),
        "genre_profile": ("genre", "n"),
    }

    def exporter(name: str) -> Callable[[], str]:
        def export() -> str:
            table = spark.read.parquet(paths[f"profiles/{name}"])
            if name in exports:
                key, count_col = exports[name]
                table = long_to_wide(table, key, count_col=count_col)
            export_csv(table, f"{out}/exports/{name}")
            return f"{out}/exports/{name}"

        return export

    run_together({name: exporter(name) for name in [*exports, "song_genres"]})
    return _summary(spark, {name.split("/", 1)[1]: path for name, path in paths.items()})


# ---------------------------------------------------------------- incremental merge

def upsert_songs(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Build the merged song table from rows landed before the cutoff, then merge the rest.

    The stored table also has the songs that still lack features and the features that lack a song,
    so that rows landing later find them, and each step moves every row once.

    Both steps write new version folders (``v1``, ``v2``) of this run, so a rerun after a
    stop starts afresh, gives the same table and never reads a folder while writing it.
    """
    work = _run_folder(work) if work else scratch_path(spark, "upsert-songs")
    songs, features = typed_rows(spark, root, "song_rows"), typed_rows(spark, root, "feature_rows")
    early = F.coalesce(F.col("landed_at") < F.lit(UPSERT_CUTOFF).cast("timestamp"), F.lit(False))

    first = ops.songs_with_features(ops.filter_songs(songs.where(early)), ops.first_features(features.where(early)))
    before = read_table(spark, write_table(first, f"{work}/v1/songs"))
    later = (
        songs.where(~early & F.col(VALID)).select("seq", *SONG_COLUMNS),
        features.where(~early & F.col(VALID)).select("id", F.col("seq").alias("feature_seq"), *FEATURE_COLUMNS),
    )
    return ops.merged_of(read_table(spark, write_table(ops.with_later_rows(before, *later), f"{work}/v2/songs")))
