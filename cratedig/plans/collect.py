"""Collection jobs over the landed API responses under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig.operators import ingest
from cratedig.sources.landing import read_api_responses


def collect_artists(spark: SparkSession, root: str) -> DataFrame:
    """Raw artist rows from related-artist responses."""
    return ingest.flatten_artists(read_api_responses(spark, root))


def collect_albums(spark: SparkSession, root: str) -> DataFrame:
    """Raw album rows from discography pages."""
    return ingest.flatten_albums(read_api_responses(spark, root))


def collect_songs(spark: SparkSession, root: str) -> DataFrame:
    """Raw song rows from album batches and track-list pages."""
    return ingest.flatten_songs(read_api_responses(spark, root))


def collect_features(spark: SparkSession, root: str) -> DataFrame:
    """Raw audio-feature rows from feature batches."""
    return ingest.flatten_features(read_api_responses(spark, root))


def album_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """Next discography-page requests."""
    return ingest.next_album_pages(read_api_responses(spark, root))


def track_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """Continuation requests for long track lists."""
    return ingest.next_track_pages(read_api_responses(spark, root))


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Work items still to fetch when collection restarts."""
    return ingest.pending_requests(read_api_responses(spark, root))


def unseen_related_artists(spark: SparkSession, root: str) -> DataFrame:
    """Frontier of the related-artist walk."""
    return ingest.unseen_related(read_api_responses(spark, root))
