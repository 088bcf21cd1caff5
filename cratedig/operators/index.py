"""A global row index without a single-task window, and fixed-size id batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_row_index(
    df: DataFrame, order: Sequence[Column], name: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Number all rows by a total ``order``; returns the frame and its row count.

    The rows are range-partitioned on the order and sorted within partitions, which
    spreads the work over all tasks. The partitioning is then fixed by a reliable
    checkpoint (range bounds come from sampling, so two evaluations could differ),
    the rows per partition are counted, and each row's index is its partition's
    offset plus its position inside the partition. Only one count per partition
    reaches the driver.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mii", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = dict(ranged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]), F.col("_pid") + 1)
    local = F.col("_mii") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    indexed = ranged.withColumn(name, offset_of + local + F.lit(start)).drop("_pid", "_mii")
    return indexed, total


def batches_from_end(
    indexed: DataFrame, index_col: str, total: int, value_col: str, size: int
) -> DataFrame:
    """Pack values into batches of ``size`` counted from the end of a 0-based index.

    Batch 0 holds the last ``size`` rows, last first; the final batch holds the
    remainder. Each group is at most ``size`` rows, so collecting it in one task is bounded.
    """
    from_end = F.lit(total - 1) - F.col(index_col)
    staged = indexed.select(from_end.alias("_j"), F.col(value_col).alias("_v")).withColumn(
        "batch_no", F.floor(F.col("_j") / size).cast("bigint")
    )
    return staged.groupBy("batch_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_j", "_v"))), lambda s: s["_v"]).alias("ids")
    )
