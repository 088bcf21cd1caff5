"""File sinks and sources: landing appends, versioned tables, CSV exports.

Tables are written as Parquet. A job never overwrites a path it is reading: a
compacted or merged table is written as a new version folder next to the old one.
CSV is only used at the edges (exports), with quotes doubled inside quoted
fields so names holding commas, quotes or line breaks survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from cratedig.session import STORED

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def encode_cells(df: DataFrame) -> DataFrame:
    """Booleans to '1'/'0' and arrays to JSON text, the cell format of the landing files."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, BooleanType):
            c = c.cast("int").cast("string")
        elif isinstance(field.dataType, ArrayType):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def landing_cells(df: DataFrame) -> DataFrame:
    """``seq`` and ``landed_at`` as they are, every other column as landing text."""
    text = encode_cells(df)
    keep = [c for c in text.columns if c in ("seq", "landed_at")]
    return text.select(*keep, *[F.col(c).cast("string") for c in text.columns if c not in keep])


def append_landing(df: DataFrame, path: str) -> None:
    """Append rows to a text landing table (Parquet), lists as JSON and booleans as 1/0."""
    landing_cells(df).write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str) -> str:
    """Write a table as Parquet at ``path`` (a fresh folder) and return the path."""
    df.write.mode("errorifexists").options(**STORED).parquet(path)
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Header CSV, replacing what was at ``path``; lists become JSON text."""
    encode_cells(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a header CSV written by ``export_csv`` (or by the collector) with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
