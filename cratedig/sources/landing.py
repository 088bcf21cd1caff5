"""Landing tables: the raw text rows the collector appends, typed on load.

A landing table holds ``seq, landed_at`` and one text cell per column. Every
landing run starts by writing a header row (its cells equal the column names),
and a run stopped mid-write leaves a cut row behind. Loading therefore skips
header repeats, types each cell by its kind (``schemas.LANDING_LAYOUTS``) and
sets aside, rather than fails on, rows whose cells do not parse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.cells import bool_cell, double_cell, empty_as_null, integer_cell, list_cell
from cratedig.functions.ids import is_source_id
from cratedig.schemas import API_RESPONSES_DDL, LANDING_LAYOUTS, landing_ddl


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def table_glob(root: str, table: str) -> str:
    """The table as a one-name glob, which a file stream accepts for a file or a folder."""
    return f"{root.rstrip('/')}/{{{table}.parquet}}"


def read_landing(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one text landing table (Parquet) under ``root`` with its declared schema."""
    return spark.read.schema(landing_ddl(table)).parquet(table_path(root, table))


def read_api_responses(spark: SparkSession, root: str, table: str = "api_responses") -> DataFrame:
    """Scan a table of landed API responses under ``root``."""
    return spark.read.schema(API_RESPONSES_DDL).parquet(table_path(root, table))


def _typed_cell(name: str, kind: str) -> Column:
    cell = empty_as_null(F.col(name))
    if kind in ("id", "ref", "text"):
        return cell
    if kind in ("bigint", "int"):
        return integer_cell(cell, kind)[0]
    if kind == "double":
        return double_cell(cell)[0]
    if kind == "bool":
        return bool_cell(cell)[0]
    if kind == "list":
        return list_cell(cell)[0]
    raise ValueError(f"unknown cell kind {kind!r}")


def _cell_ok(raw: Column, typed: Column, kind: str) -> Column:
    """Whether a cell typed: ids must be source ids, other non-empty cells must parse."""
    if kind == "id":
        return typed.isNotNull() & is_source_id(typed)
    if kind == "ref":
        return typed.isNull() | is_source_id(typed)
    if kind == "text":
        return F.lit(True)
    return raw.isNull() | (raw == "") | typed.isNotNull()


def typed_landing(raw: DataFrame, table: str) -> DataFrame:
    """Data rows of a landing table with typed cells and a ``_ok`` flag per row.

    Header repeats (``id = 'id'``) are dropped here; rows with ``_ok = false``
    are the rejects.
    """
    layout = LANDING_LAYOUTS[table]
    # The typed cells come out of a one-element generator: a filter on ``_ok`` then
    # stays above it and cannot be pushed into the scan, so each cell is typed once.
    # The flag is read off the typed output and the raw text carried alongside,
    # so no cell is parsed twice.
    typed = F.array(F.struct(*[_typed_cell(name, kind).alias(name) for name, kind in layout]))
    carried = [F.col(name).alias(f"_raw_{name}") for name, kind in layout if kind not in ("id", "ref", "text")]
    generated = raw.where(F.col("id") != "id").select("seq", "landed_at", *carried, F.inline(typed))
    flags = [
        F.coalesce(_cell_ok(F.col(f"_raw_{name}"), F.col(name), kind), F.lit(False))
        for name, kind in layout
    ]
    ok = reduce(lambda a, b: a & b, flags)
    return generated.select("seq", "landed_at", *[name for name, _ in layout], ok.alias("_ok"))


def load_rows(raw: DataFrame, table: str) -> DataFrame:
    """Typed data rows of a landing table; header repeats and rejected rows are left out."""
    return typed_landing(raw, table).where("_ok").drop("_ok")


def reject_rows(raw: DataFrame, table: str) -> DataFrame:
    """``(table, seq)`` of every data row that does not type: the quarantine list."""
    return (
        typed_landing(raw, table)
        .where(~F.col("_ok"))
        .select(F.lit(table).alias("table"), "seq")
    )
