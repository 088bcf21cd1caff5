"""Walks over the related-artist lists of the typed artist landing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import catalog as ops
from cratedig.operators.graph import first_row_id, genre_votes, link_stats, page_rank, reachable, related_edges
from cratedig.plans.catalog import filter_artists, load_artist_rows

WITHIN_HOPS = 3


def reachable_artists(spark: SparkSession, root: str) -> DataFrame:
    """Every artist reachable from the first landed artist, itself included."""
    artists = load_artist_rows(spark, root)
    return reachable(related_edges(artists), first_row_id(artists)).select("id")


def reachable_within_hops(spark: SparkSession, root: str) -> DataFrame:
    """Artists within three hops of the first landed artist, with their least hop count."""
    artists = load_artist_rows(spark, root)
    return reachable(related_edges(artists), first_row_id(artists), WITHIN_HOPS).select(
        "id", "hops"
    )


def artist_graph_stats(spark: SparkSession, root: str) -> DataFrame:
    """Degree and reciprocity of every kept artist in the related-artist graph.

    Hubs (artists listed by very many others) and one-way lists show up here
    before a walk over the graph is widened.
    """
    return link_stats(filter_artists(spark, root))


def artist_influence(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every artist in the related-artist lists, to decide whose discographies come first."""
    artists = load_artist_rows(spark, root)
    edges = related_edges(artists)
    nodes = artists.select("id").union(edges.select("dst"))
    return page_rank(edges.where("src != dst"), nodes)


def infer_artist_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genres for kept artists that have none, from the artists they are related to."""
    kept = filter_artists(spark, root)
    return genre_votes(kept, ops.artists_artists(kept))
