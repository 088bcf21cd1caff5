"""A catalogue that follows a running crawl: landing tables, kept artists, merged songs, genre labels.

Each micro-batch of responses appends to the landing tables and to three upsert logs. The logs of
artists and songs keep first rows, "first" by landing position, so the order of arrival does not
matter. A late row can replace the one used until then, and labels that were already shown can go:
the label log therefore has, for every song that a batch touches, all of its labels, possibly none.
A song is touched by a row of its own, and by a row of an artist that it credits.

An epoch's folders are replaced when its batch is repeated after a stop, so no row is lost or
doubled. Every ``compact_every`` epochs the logs are brought down to a row for each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.ids import uuid_from_id
from cratedig.operators.catalog import MIN_FOLLOWERS
from cratedig.operators.landed import landing_rows
from cratedig.schemas import API_RESPONSES_DDL, LANDING_LAYOUTS, landing_ddl
from cratedig.session import scratch_path
from cratedig.sources.landing import load_rows, table_glob, table_path
from cratedig.streaming.core import compact_log, follow_batches, read_log, read_stream, run
from cratedig.streaming.jobs import current_first_rows, current_merged_songs, first_of_log, sides_of_log, song_sides


def _credits(songs: DataFrame) -> DataFrame:
    """(id, artist) for each artist that a song credits, as a UUID."""
    return songs.select("id", F.explode("song.artists").alias("a")).select("id", uuid_from_id("a").alias("artist"))


def labels_of(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(id, genres) of merged songs whose credited artists are kept and have genres."""
    kept = artists.where(F.col("row.followers") >= MIN_FOLLOWERS).select(uuid_from_id("id").alias("artist"), F.explode("row.genres").alias("genre"))
    merged = songs.where(F.col("song").isNotNull() & F.col("feature").isNotNull())
    return _credits(merged).join(kept, "artist").groupBy("id").agg(F.collect_set("genre").alias("genres"))


def latest_labels(log: DataFrame) -> DataFrame:
    return log.groupBy("id").agg(F.max(F.struct("epoch", "genres")).alias("last")).select("id", "last.genres", "last.epoch")


def start_catalog(spark: SparkSession, responses_path: str, out: str, checkpoint: str, compact_every: int = 20, **trigger):
    """Keep ``out/landing`` and the logs of artists, songs and labels current as responses land."""
    logs = {"artists": first_of_log, "songs": sides_of_log, "labels": latest_labels}

    def follow(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        new = {}
        for table in LANDING_LAYOUTS:
            path = f"{table_path(f'{out}/landing', table)}/epoch={epoch}"
            landing_rows(batch, table).write.mode("overwrite").parquet(path)
            new[table] = load_rows(spark.read.schema(landing_ddl(table)).parquet(path), table)
        batch.unpersist()

        def append(log: str, rows: DataFrame) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{out}/{log}/epoch={epoch}")
            return spark.read.schema(rows.schema).parquet(f"{out}/{log}/epoch={epoch}")

        cells = [name for name, _ in LANDING_LAYOUTS["artist_rows"] if name != "id"]
        changed = append("artists", first_of_log(new["artist_rows"].select("id", F.struct("seq", *cells).alias("row"))))
        own = append("songs", sides_of_log(song_sides(new["song_rows"], new["feature_rows"])))
        songs, artists = (read_log(spark, f"{out}/{log}", epoch) for log in ("songs", "artists"))
        crediting = _credits(songs).join(changed.select(uuid_from_id("id").alias("artist")), "artist", "left_semi")
        touched = own.select("id").union(crediting.select("id")).distinct()
        labels = labels_of(sides_of_log(songs.join(touched, "id", "left_semi")), first_of_log(artists))
        none = F.array().cast("array<string>")
        append("labels", touched.join(labels, "id", "left").select("id", F.coalesce("genres", none).alias("genres"), F.lit(epoch).cast("bigint").alias("epoch")))
        if epoch % compact_every == compact_every - 1:
            for log, reduced in logs.items():
                compact_log(spark, f"{out}/{log}", reduced)

    stream = read_stream(spark, responses_path, API_RESPONSES_DDL, trigger.pop("max_files_per_trigger", None))
    return follow_batches(stream, follow, checkpoint, **trigger)


def current_artists(spark: SparkSession, out: str) -> DataFrame:
    """The artists kept so far: first rows with at least 1,000 followers."""
    return current_first_rows(spark, f"{out}/artists", "artist_rows").where(F.col("followers") >= MIN_FOLLOWERS)


def current_songs(spark: SparkSession, out: str) -> DataFrame:
    """The songs merged with their features so far."""
    return current_merged_songs(spark, f"{out}/songs")


def current_labels(spark: SparkSession, out: str) -> DataFrame:
    """(song, genre) of the songs merged so far."""
    return latest_labels(read_log(spark, f"{out}/labels")).select(F.col("id").alias("song"), F.explode("genres").alias("genre"))


def stream_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The genre labels after all responses of a crawl have been followed."""
    base = scratch_path(spark, "stream-catalog")
    run(start_catalog(spark, table_glob(root, "crawl_responses"), f"{base}/out", f"{base}/checkpoint"))
    return current_labels(spark, f"{base}/out")
