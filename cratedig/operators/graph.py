"""Reachability over the related-artist graph, one breadth-first level per round.

Spark's recursive CTE cannot stop on a cycle (it rejects ``UNION``), so the walk
is a loop of DataFrame steps run on the executors: join the frontier to the
edges, drop nodes already reached, and repeat until the frontier is empty.
Each level is cut from its lineage with a reliable checkpoint, so a lost
executor recomputes at most one level and plans stay small. The edges are placed
by source once; after that only the frontier moves.

``link_stats`` counts, per artist, its links in the related-artist graph and how
many of them are returned, as plain aggregations over (artist, neighbour) pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions.ids import uuid_from_id
from cratedig.session import ensure_checkpoint_dir


def related_edges(artists: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` from each artist row to its related ids."""
    return (
        artists.select(F.col("id").alias("src"), F.explode("related_artists").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def first_row_id(artists: DataFrame, order_by: str = "seq") -> DataFrame:
    """The id of the row with the smallest ``order_by``, as a one-row frame."""
    return artists.orderBy(F.col(order_by).asc()).select("id").limit(1)


def by_source(edges: DataFrame) -> DataFrame:
    """The edges, kept on the executors and placed by ``src``, so that joins on it leave them where they are.

    They are also in the checkpoint folder, from which a lost executor's part is read again.
    """
    return edges.checkpoint(eager=True).repartition("src").persist(StorageLevel.DISK_ONLY)


def reachable(edges: DataFrame, seeds: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Every node reachable from ``seeds`` (column ``id``) with its least hop count.

    Seeds have ``hops = 0``. With ``max_hops`` the walk stops after that many levels.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = by_source(edges)
    frontier = seeds.select("id").distinct().checkpoint(eager=True)
    levels = [frontier.withColumn("hops", F.lit(0))]
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        reached = reduce(DataFrame.unionByName, levels).select("id")
        step = (
            frontier.join(edges, frontier["id"] == edges["src"])
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached, "id", "left_anti")
            .checkpoint(eager=True)
        )
        if step.isEmpty():
            break
        levels.append(step.withColumn("hops", F.lit(hop)))
        frontier = step
    edges.unpersist()
    return reduce(DataFrame.unionByName, levels)


def link_stats(artists: DataFrame) -> DataFrame:
    """Degree and reciprocity per artist UUID of ``artists``, over their related lists.

    Edges run from each row's artist to every related id, both re-keyed to UUIDs;
    ids that are not source ids and self-references are ignored, repeats count
    once. Per artist: ``out_degree`` (artists it lists), ``in_degree`` (rows of
    ``artists`` listing it), ``degree`` (distinct neighbours either way, as in the
    undirected graph), ``mutual`` (neighbours linked both ways) and
    ``reciprocity`` = mutual / out_degree (null without out-links). Every
    artist of ``artists`` gets a row, zeros included.

    Each edge is tagged once from each end and reduced per (artist, neighbour),
    then per artist; both steps aggregate before their shuffle, so a hub listed
    by a third of all artists costs one partial row per map partition.
    """
    edges = (
        artists.select(uuid_from_id("id").alias("src"), F.explode("related_artists").alias("r"))
        .select("src", uuid_from_id("r").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    )
    tagged = edges.select(
        F.col("src").alias("artist"), F.col("dst").alias("other"), F.lit(1).alias("o"), F.lit(0).alias("i")
    ).unionByName(
        edges.select(F.col("dst").alias("artist"), F.col("src").alias("other"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    pairs = tagged.groupBy("artist", "other").agg(F.max("o").alias("o"), F.max("i").alias("i"))
    per_artist = pairs.groupBy("artist").agg(
        F.sum("o").alias("out_degree"),
        F.sum("i").alias("in_degree"),
        F.count(F.lit(1)).alias("degree"),
        F.sum(F.col("o") * F.col("i")).alias("mutual"),
    )
    ids = artists.select(uuid_from_id("id").alias("artist")).where(F.col("artist").isNotNull()).distinct()
    counts = [F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in ("out_degree", "in_degree", "degree", "mutual")]
    stats = ids.join(per_artist, "artist", "left").select("artist", *counts)
    reciprocity = F.when(F.col("out_degree") > 0, F.col("mutual") / F.col("out_degree"))
    return stats.select("*", reciprocity.alias("reciprocity"))


def page_rank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, error: float = 0.001) -> DataFrame:
    """(id, score): the PageRank of every node, each within the relative ``error``.

    ``edges`` are distinct pairs (src, dst) and ``nodes`` all ids. The score of nodes without outgoing
    edges is spread over all nodes. A round adds up what each node receives, map-side first, so a hub
    costs one partial sum per task; edges stay where they are.

    The scores solve s = b + T(s), where b is the same for all nodes and T adds non-negative shares.
    Once a round changes no score by more than ``error`` times b, what is still missing is at most
    ``error`` times the solution that b leads to, which is s itself.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    links = by_source(edges.join(degrees, "src").select("src", "dst", "degree"))
    nodes = nodes.select("id").distinct().join(degrees.select(F.col("src").alias("id"), F.lit(False).alias("ends")), "id", "left")
    nodes = nodes.select("id", F.coalesce("ends", F.lit(True)).alias("ends")).checkpoint(eager=True)
    count = nodes.count()
    scores = nodes.withColumn("score", F.lit(1 / max(count, 1)))
    lost = scores.where("ends").agg(F.sum("score")).first()[0] or 0.0
    base = (1 - damping) / max(count, 1)
    while count:
        received = links.join(scores.select(F.col("id").alias("src"), "score"), "src").groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("score") / F.col("degree")).alias("sum"))
        score = F.lit(base + damping * lost / count) + damping * F.coalesce("sum", F.lit(0.0))
        scores = scores.join(received, "id", "left").select("id", "ends", score.alias("score"), F.abs(score - F.col("score")).alias("change")).checkpoint(eager=True)
        change, lost = scores.agg(F.max("change"), F.sum(F.when(F.col("ends"), F.col("score")).otherwise(0.0))).first()
        if change <= error * base:
            break
    links.unpersist()
    return scores.select("id", "score")


def genre_votes(artists: DataFrame, pairs: DataFrame) -> DataFrame:
    """Genres suggested for artists without any, by the genres of the artists they share a pair with.

    ``artists`` are kept rows, ``pairs`` the undirected graph by UUID. Per artist and genre: votes
    (neighbours carrying the genre), voters (neighbours carrying any) and their share. A hub's votes
    are added up before they move.
    """
    rows = artists.select(uuid_from_id("id").alias("artist"), F.explode_outer("genres").alias("genre")).distinct()
    carried = rows.where(F.col("genre").isNotNull())
    bare = rows.select("artist").distinct().join(carried, "artist", "left_anti")
    both = pairs.select(F.col("source").alias("artist"), F.col("target").alias("other")).unionByName(pairs.select(F.col("target").alias("artist"), F.col("source").alias("other")))
    asked = both.where("artist != other").join(bare, "artist", "left_semi")
    cast = asked.join(carried.withColumnRenamed("artist", "other"), "other")
    votes = cast.groupBy("artist", "genre").agg(F.count(F.lit(1)).alias("votes"))
    voters = asked.join(carried.select(F.col("artist").alias("other")).distinct(), "other", "left_semi").groupBy("artist").agg(F.count(F.lit(1)).alias("voters"))
    return votes.join(voters, "artist").select("artist", "genre", "votes", "voters", (F.col("votes") / F.col("voters")).alias("share"))
