"""Jobs over built catalogue tables: key checks and the correlation of measures with genres."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.schemas import MEASURES

#: The table that each key column points to.
POINTS_TO = {
    ("songs", "album"): "albums",
    ("artists_albums", "album"): "albums",
    ("artists_albums", "artist"): "artists",
    ("artists_songs", "artist"): "artists",
    ("artists_songs", "song"): "songs",
    ("artists_genres", "artist"): "artists",
    ("artists_genres", "genre"): "genres",
    ("artists_artists", "source"): "artists",
    ("artists_artists", "target"): "artists",
}


def key_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids found in several rows (``repeated``) and keys that point to no row (``missing``).

    ``n`` counts the rows with the key in that column. Null keys are no problem. Keys are counted
    before they are joined, so a key in very many rows is one row in the join.
    """

    def counted(table: str, column: str, problem: str) -> DataFrame:
        keys = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        return keys.select(F.lit(table).alias("table"), F.lit(column).alias("column"), "key", F.lit(problem).alias("problem"), "n")

    repeated = [counted(table, "id", "repeated").where("n > 1") for table in ("albums", "songs", "artists", "genres")]
    missing = [
        (keys := counted(table, column, "missing")).join(tables[target].select(F.col("id").alias("key")), "key", "left_anti").select(keys.columns)
        for (table, column), target in POINTS_TO.items()
    ]
    return reduce(DataFrame.unionByName, repeated + missing)


def genre_correlations(songs: DataFrame, labels: DataFrame, measures=MEASURES) -> DataFrame:
    """Per genre and measure, the correlation of the measure with carrying the genre.

    Taken over the songs that have any label and a value of the measure; ``n`` of them carry the
    genre. It follows from means alone: the distance of the genre's mean from the mean of all, in
    standard deviations, times the root of the odds of carrying the genre. Null where the measure
    or the label is the same for all songs.
    """

    def by_measure(wide: DataFrame, *keys: str) -> DataFrame:
        each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("of")) for m in measures])
        return wide.select(*keys, F.inline(each)).select(*keys, "measure", "of.*")

    labelled = songs.join(labels.select(F.col("song").alias("id")).distinct(), "id", "left_semi")
    overall = labelled.agg(
        *[
            F.struct(
                F.count(m).alias("total"), F.avg(m).alias("mean"), F.stddev_pop(m).alias("std"), (F.min(m) < F.max(m)).alias("varies")
            ).alias(m)
            for m in measures
        ]
    )
    carried = songs.join(labels.select(F.col("song").alias("id"), "genre"), "id").groupBy("genre")
    carried = carried.agg(*[F.struct(F.count(m).alias("n"), F.avg(m).alias("own_mean")).alias(m) for m in measures])
    both = by_measure(carried, "genre").join(by_measure(overall), "measure")
    corr = (F.col("own_mean") - F.col("mean")) / F.col("std") * F.sqrt(F.col("n") / (F.col("total") - F.col("n")))
    return both.select("genre", "measure", "n", F.when(F.col("varies") & (F.col("n") > 0) & (F.col("n") < F.col("total")), corr).alias("corr"))
