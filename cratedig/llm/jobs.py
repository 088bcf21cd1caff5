"""The operators of this package applied to the tables of a folder.

Each function takes a session and a folder with ``documents``, ``labels`` and ``embeddings``
as Parquet, works on all rows of its table, and returns one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig.llm import (
    byte_bpe,
    distinct_word_bpe,
    embedding_dedup,
    fill_in_middle,
    fingerprints,
    license_scan,
    mixing,
    pii,
    shingle_join,
    token_counts,
    token_store,
    toxicity,
)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with weights 5, 2, 1 takes from each document."""
    return mixing.mix_report(documents(spark, root))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether it has more than a context window of 4,096."""
    return token_counts.count_tokens(documents(spark, root))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    return byte_bpe.round_trip_digests(documents(spark, root))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, their likeness, and groups of alike documents."""
    return fingerprints.grouped_likeness(documents(spark, root))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of each document under a Jaccard similarity of 0.8 on five-word shingles."""
    return shingle_join.near_groups(documents(spark, root))


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' token ids to a compressed store, and return what is read back from it."""
    return token_store.stored_and_read(documents(spark, root))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels that aren't held out."""
    return toxicity.score_documents(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of the embeddings under a cosine of 0.93 within each label."""
    return embedding_dedup.near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document states."""
    return license_scan.scan_licenses(documents(spark, root))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in each document."""
    return pii.personal_data(documents(spark, root))


def fill_in_middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Forms and cuts of the documents as fill-in-middle examples, with digests of the texts."""
    return fill_in_middle.example_digests(documents(spark, root))


def distinct_word_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids, found word by word, and of the text decoded from them."""
    return distinct_word_bpe.round_trip_digests(documents(spark, root))
