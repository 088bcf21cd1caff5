"""Small landing tables built by the tests, written as Parquet like the real ones."""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid

from cratedig.schemas import LANDING_LAYOUTS, landing_ddl

LANDED = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def sid(label: str) -> str:
    """A short label right-padded with '0' to a 22-character source id."""
    return label.ljust(22, "0")


def uuid_of(source_id: str) -> str:
    return str(uuid.UUID(bytes=base64.urlsafe_b64decode(source_id + "==")))


def gid_of(name: str) -> str:
    return str(uuid.UUID(hex=hashlib.md5(name.encode("utf-8")).hexdigest()))


def header(table: str, seq: int) -> tuple:
    return (seq, LANDED) + tuple(c for c, _ in LANDING_LAYOUTS[table])


def write_landing(spark, folder: str, table: str, rows: list[tuple], with_header: bool = True) -> None:
    """Rows are ``(seq, landed_at, cells...)``; a header repeat is added at seq 0."""
    data = ([header(table, 0)] if with_header else []) + rows
    spark.createDataFrame(data, landing_ddl(table)).coalesce(1).write.parquet(f"{folder}/{table}.parquet")


def write_responses(spark, folder: str, rows: list[tuple]) -> None:
    from cratedig.schemas import API_RESPONSES_DDL

    spark.createDataFrame(rows, API_RESPONSES_DDL).coalesce(1).write.parquet(f"{folder}/api_responses.parquet")
