"""Landing tables from the CSV files that a collector appends to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cratedig.schemas import LANDING_LAYOUTS
from cratedig.session import scratch_path, written
from cratedig.sources.files import CSV_OPTIONS, write_table
from cratedig.sources.landing import read_landing, table_path

#: Cells come as they are: no header is assumed, since each landing run writes one, and only "\n" ends a row.
VERBATIM = {**CSV_OPTIONS, "header": "false", "lineSep": "\n", "nullValue": "", "emptyValue": "", "enforceSchema": "true"}


def collector_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The data rows of a table's CSV files in landing format; ``seq`` numbers them from 1.

    ``path`` is a file, a folder or a pattern. Files continue each other in the order of their names.
    Rows whose first cell is ``id`` are headers and give none. Every cell is kept character for
    character, an empty one as null; a row that a stopped run cut off has nulls at its end.
    ``landed_at`` is the time at which the row's file was last written.

    A file is read by one task, since its cells may hold line breaks, so many files are read side by
    side. Only the number of rows in each file is gathered to place the files, and the rows stay where they are.
    """
    cells = [name for name, _ in LANDING_LAYOUTS[table]]
    raw = spark.read.options(**VERBATIM).schema(", ".join(f"`{c}` string" for c in cells)).csv(path)
    rows = raw.select("*", F.struct("_metadata.file_name", "_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("landed_at"))
    rows = rows.where(F.coalesce(F.col(cells[0]) != cells[0], F.lit(True))).withColumn("_at", F.monotonically_increasing_id())
    rows = written(rows, f"read-{table}")  # fixes the numbers within files
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    before = F.coalesce(F.sum("_rows").over(W.orderBy("_file").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))  # a row for each file
    placed = rows.join(F.broadcast(files.select("_file", (before - F.col("_first") + 1).alias("_shift"))), "_file")
    return placed.select((F.col("_at") + F.col("_shift")).alias("seq"), "landed_at", *cells)


def import_landing_files(spark: SparkSession, paths: dict[str, str], out: str | None = None) -> DataFrame:
    """Write the landing tables of collector files below ``out`` and return their rows.

    ``paths`` gives the CSV files of each table. Columns: table, pos (the row's landing position) and
    cells (in column order). ``out`` must not hold these tables yet; the jobs on landing tables can
    start from it.
    """
    out = out or scratch_path(spark, "imported-files")
    parts = []
    for table, path in paths.items():
        write_table(collector_rows(spark, path, table), table_path(out, table))
        cells = F.array(*[F.col(name) for name, _ in LANDING_LAYOUTS[table]])
        parts.append(read_landing(spark, out, table).select(F.lit(table).alias("table"), F.col("seq").alias("pos"), cells.alias("cells")))
    return reduce(DataFrame.unionByName, parts)
