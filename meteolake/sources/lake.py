"""Lake folders and partition-replacing writes.

Jobs that publish data write under a folder that the caller names, or, when
run as stand-alone jobs, under a fresh folder below the session's checkpoint
directory (``spark.checkpoint.dir``), which on a cluster is shared storage.
Partitioned writes replace only the partitions present in the output
(dynamic partition overwrite), so rerunning a batch or a report date
replaces it instead of adding to it.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meteolake.sources.tables import path_exists


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; jobs never fall back to local disk."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs that write need shared storage")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/meteolake/{name}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` evaluated once and kept in a work folder of its own, for results
    that read it several times."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str, partition_cols: Sequence[str] = ()) -> Iterator[DataFrame]:
    """``df`` evaluated once and kept in a work folder of its own, which is
    removed at the end. Several outputs can then be built from it, and a lost
    executor costs none of it."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    rows = df.hint("rebalance", *partition_cols) if partition_cols else df
    rows.write.partitionBy(*partition_cols).parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def replace_partitions(df: DataFrame, path: str, partition_cols, fmt: str = "parquet", **options) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing exactly the
    partitions it contains; other partitions under ``path`` are kept.

    Rows are first rebalanced on the partition columns: every partition
    value is written by one task (or a few, when adaptive execution splits a
    hot one), instead of one file per task per partition value.
    """
    writer = (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def clear_partition(spark: SparkSession, folder: str, schema, fmt: str = "parquet", **options) -> None:
    """Replace the rows of one partition folder by none; a folder that does
    not exist stays absent. Partition-replacing writes cannot do this, as
    they only touch partitions that have rows."""
    if path_exists(spark, folder):
        spark.createDataFrame([], schema).write.mode("overwrite").format(fmt).options(**options).save(folder)
