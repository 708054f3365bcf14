"""Bringing existing archives, written as plain files by an earlier collector, into the lake.

Both archives name their files by the local time of the run: bronze as one JSON
array per run, silver as CSV files in daily folders. Importing again adds no rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.numeric import coerce_integral, coerce_numeric
from meteolake.functions.text import null_tokens
from meteolake.functions.time import LOCAL_ZONE, batch_id_of_local_time, parse_local_timestamp
from meteolake.schemas import SILVER, SILVER_COLUMNS
from meteolake.sources import bronze as bronze_io
from meteolake.sources import history
from meteolake.sources import silver as silver_io
from meteolake.sources.lake import staged
from meteolake.sources.tables import path_exists

#: Archive files by the local time of their run; the groups are year, month, day, hour, minute and second.
BRONZE_NAME = r"^raw_weather_data_(\d{4})_(\d{2})_(\d{2})_(\d{2})(\d{2})(\d{2})\.json$"
SILVER_NAME = r"year=(\d{4})/month=(\d{2})/day=(\d{2})/clean_weather_data_(\d{2})_(\d{2})_(\d{2})\.csv$"
IMPORTED = "path string, length long, modified timestamp, batch_id string"


def _batch_id(name: Column, pattern: str, zone: str) -> Column:
    """The batch id that a file's name stands for, or null if it names no time."""
    year, month, day, hour, minute, second = (F.regexp_extract(name, pattern, i) for i in range(1, 7))
    local = F.concat(F.concat_ws("-", year, month, day), F.lit("T"), F.concat_ws(":", hour, minute, second))
    return batch_id_of_local_time(parse_local_timestamp(local), zone)


def import_bronze_archive(spark: SparkSession, archive: str, out_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Clean every ``raw_weather_data_*.json`` file below ``archive`` into silver.

    Each file is one batch; a record's ``record_seq`` is its position, from 1.
    Silver and the rejected elements go to ``out_dir/silver`` and
    ``out_dir/quarantine``, where each import replaces its batches. Files that
    are no JSON array, or whose name holds no time, are listed with the reason
    in ``out_dir/unreadable`` and the others go on. Returns the silver rows.
    """
    elements = bronze_io.read_bronze_arrays(spark, archive, "raw_weather_data_*.json")
    elements = elements.withColumn("batch_id", _batch_id(F.col("file_name"), BRONZE_NAME, zone))
    reason = F.when(F.col("record_seq").isNull(), "not a JSON array").when(F.col("batch_id").isNull(), "no run time in the name")
    with staged(elements.withColumn("unreadable", reason), "archive") as rows:
        unreadable = rows.where("unreadable IS NOT NULL").select("file_name", F.col("unreadable").alias("reason")).distinct()
        unreadable.write.mode("overwrite").parquet(out_dir + "/unreadable")
        good = rows.where("unreadable IS NULL").select(
            (F.col("record_seq") + 1).alias("record_seq"), "batch_id", "file_name", F.lit(None).cast("timestamp").alias("arrived_at"), "raw"
        )
        silver_io.publish(good, out_dir + "/silver", out_dir + "/quarantine", zone)
    return silver_io.read_silver(spark, out_dir + "/silver")


def _typed(rows: DataFrame) -> DataFrame:
    """Silver columns from CSV text. Missing text was written as ``None``, except
    for countries; numbers may have gained a fraction."""
    typed = {"city": null_tokens("city", ("", "None")), "weather_desc": null_tokens("weather_desc", ("", "None"))}
    typed |= {"country": null_tokens("country"), "aqi": coerce_integral("aqi")}
    typed["processed_timestamp"] = parse_local_timestamp("processed_timestamp")
    typed |= {f.name: coerce_numeric(f.name) for f in SILVER.fields if isinstance(f.dataType, T.DoubleType)}
    return rows.withColumns(typed)


def import_silver_archive(spark: SparkSession, archive: str, history_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Load the daily CSV files below ``archive`` into the history table.

    Each file, ``year=/month=/day=/clean_weather_data_HH_mm_ss.csv``, is one
    batch with a row in the load ledger. ``history_dir/imported`` lists the
    files already loaded, so a later import reads only new and changed ones; a
    changed file replaces its batch. Returns the history table.
    """
    table, ledger, imported = (f"{history_dir}/{name}" for name in ("table", "ledger", "imported"))
    files = (
        spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="clean_weather_data_*.csv").load(archive)
        .select("path", "length", F.col("modificationTime").alias("modified"), _batch_id(F.col("path"), SILVER_NAME, zone).alias("batch_id"))
        .where("batch_id IS NOT NULL")
    )
    if path_exists(spark, imported):
        files = files.join(spark.read.schema(IMPORTED).parquet(imported), ["path", "length", "modified"], "left_anti").select(files.columns)
    new = files.collect()  # one file for each hourly run
    if new:
        text = T.StructType([T.StructField(c, T.StringType()) for c in SILVER_COLUMNS])
        rows = spark.read.schema(text).options(**silver_io.READ_OPTIONS).csv([row["path"] for row in new])
        rows = rows.withColumn("batch_id", _batch_id(F.col("_metadata.file_path"), SILVER_NAME, zone))
        history.load_batches(_typed(rows).select(*SILVER_COLUMNS, "batch_id"), table, ledger)
        spark.createDataFrame(new, IMPORTED).coalesce(1).write.mode("append").parquet(imported)
    return history.read_history(spark, table)
