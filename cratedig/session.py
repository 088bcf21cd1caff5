"""Session helpers: a recommended SparkSession and the shared work folder."""

from __future__ import annotations

import atexit
import contextlib
import uuid

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints of lineage cuts go once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keyed streaming state (first rows per id, merge sides, work lists) never expires,
    # so keep it in RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

#: How tables are stored. Ids and digits as text take about a third less than with the default codec.
STORED = {"compression": "zstd"}

#: Scratch folders made by this process; they are removed when it ends.
_scratch: list[str] = []


def build_session(app_name: str = "cratedig", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, stream checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, else the context's checkpoint folder. A session
    on one machine may go without: a ``_checkpoints`` folder under the warehouse is used
    then. On a cluster a missing setting is an error, since executors can't read a folder
    that only the driver has.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the checkpoint root for one run of one job; it goes when the process ends."""
    path = f"{checkpoint_root(spark)}/cratedig/{label}-{uuid.uuid4().hex[:12]}"
    _scratch.append(path)
    return path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, and safe when executors are lost."""
    path = scratch_path(df.sparkSession, label)
    df.write.options(**STORED).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by_key(df: DataFrame, label: str, key: str) -> DataFrame:
    """Like ``written``, in buckets of a key: a join by it moves the rows of the other side only."""
    spark, path, name = df.sparkSession, scratch_path(df.sparkSession, label), f"cratedig_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).options(**STORED, path=path).format("parquet").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name; the files stay as long as other scratch tables
    return table


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the configured root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


@atexit.register
def _remove_scratch() -> None:
    context = SparkContext._active_spark_context
    if context is None:
        return
    hadoop = context._jvm.org.apache.hadoop
    for path in _scratch:
        with contextlib.suppress(Py4JError, OSError):
            folder = hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
