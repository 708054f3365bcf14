"""Merging the many small files of a streamed bronze archive into one file per batch.

The archive itself is never rewritten: a writer can go on adding files, and a
stream that reads it sees no merged row. Merged batches lie in a folder of
their own::

    <merged>/data/run=<n>/batch_id=<id>/   one Parquet file
    <merged>/log/                          batch_id, run, and the archive files in it

A run writes its data first and its log rows, in one file, last. A run that
stopped midway has no log rows, so its data is never read and the next run
merges the same files again. Files that arrive later for a batch are merged with
what was merged before. Archive files listed in the log hold nothing that the
merged ones don't, so a retention rule may remove them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.schemas import BRONZE
from meteolake.sources.bronze import JSON_OPTIONS
from meteolake.sources.tables import path_exists

LOG = "batch_id string, run bigint, files array<string>"
COLUMNS = BRONZE.fieldNames()
FILE = "_metadata.file_path"


def _log(spark: SparkSession, merged: str) -> DataFrame:
    if not path_exists(spark, merged + "/log"):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(merged + "/log")


def _merged_rows(spark: SparkSession, merged: str) -> DataFrame:
    """The newest merged rows of every batch, with their data ``file``."""
    if not path_exists(spark, merged + "/log"):
        return spark.createDataFrame([], BRONZE).withColumn("file", F.lit(""))
    newest = _log(spark, merged).groupBy("batch_id").agg(F.max("run").alias("run"))
    rows = spark.read.schema(f"{BRONZE.simpleString()[7:-1]}, run bigint".replace(":", " ")).parquet(merged + "/data")
    return rows.withColumn("file", F.col(FILE)).join(newest, ["batch_id", "run"]).select(*COLUMNS, "file")


def _new_rows(spark: SparkSession, archive: str, merged: str) -> DataFrame:
    """Rows of the archive files that no run has merged, with their ``file``."""
    empty = spark.createDataFrame([], BRONZE).withColumn("file", F.lit(""))
    if not path_exists(spark, archive):
        return empty
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.json").load(archive)
    files = files.select("path", F.col(FILE).alias("file"))
    done = _log(spark, merged).select(F.explode("files").alias("file"))
    paths = [row["path"] for row in files.join(done, "file", "left_anti").collect()]
    if not paths:
        return empty
    rows = spark.read.schema(BRONZE).options(basePath=archive, **JSON_OPTIONS).json(paths)
    return rows.select(*COLUMNS, F.col(FILE).alias("file"))


def read_archive(spark: SparkSession, archive: str, merged: str) -> DataFrame:
    """Every archived row once, merged or not, with the data ``file`` that holds it."""
    return _merged_rows(spark, merged).union(_new_rows(spark, archive, merged))


def compact(spark: SparkSession, archive: str, merged: str) -> None:
    """Merge all files that arrived in ``archive`` since the last run into one
    file per batch below ``merged``. One run at a time; without new files it
    changes nothing."""
    new = _new_rows(spark, archive, merged)
    if new.isEmpty():
        return
    log = new.groupBy("batch_id").agg(F.collect_set("file").alias("files"))
    # Numbers go up by one; an unfinished run's number is used again and its data replaced.
    run = (_log(spark, merged).agg(F.max("run")).first()[0] or 0) + 1
    touched = new.select("batch_id").distinct()
    rows = new.union(_merged_rows(spark, merged).join(touched, "batch_id", "left_semi").select(new.columns)).select(COLUMNS)
    one_task_each = rows.repartition("batch_id").sortWithinPartitions("batch_id", "record_seq")
    one_task_each.write.mode("overwrite").partitionBy("batch_id").parquet(f"{merged}/data/run={run}")
    log.select("batch_id", F.lit(run).cast("bigint").alias("run"), "files").coalesce(1).write.mode("append").parquet(merged + "/log")
