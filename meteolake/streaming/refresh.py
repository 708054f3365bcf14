"""Incremental refresh of silver, history and daily reports from a bronze stream.

Bronze rows arrive in any order: a batch can be spread over several
micro-batches and rows can arrive a day late. Cleaning deduplicates within a
whole batch, so a micro-batch is used only to learn which batch ids it
touched; those batches are then rebuilt whole from the bronze archive kept by
the stream itself. The archive is appended to and read back without repeats
(by ``record_seq``); every other write replaces what it writes (the batches'
silver and history partitions, the dates' reports). A micro-batch replayed
after a failure therefore leaves the same result, and the checkpoint makes
the job resume without loss.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.time import LOCAL_ZONE
from meteolake.operators.readings import empty_to_null
from meteolake.operators.reports import daily_reports
from meteolake.operators.silver import quarantine_from_split, silver_from_flat, split_bronze, with_date_keys
from meteolake.schemas import BRONZE, SILVER_COLUMNS, SILVER_WITH_KEYS
from meteolake.sources import gold, history
from meteolake.sources import silver as silver_io
from meteolake.sources.bronze import JSON_OPTIONS
from meteolake.sources.lake import replace_partitions, staged
from meteolake.sources.tables import path_exists


class Layout:
    """Folders written by the refresh under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.archive = self.root + "/bronze"
        self.silver = self.root + "/silver"
        self.quarantine = self.root + "/quarantine"
        self.cleaned = self.root + "/cleaned"
        self.history = self.root + "/history/table"
        self.ledger = self.root + "/history/ledger"
        self.ranking = self.root + "/gold/ranking"
        self.summary = self.root + "/gold/summary"
        self.checkpoint = self.root + "/_checkpoint"


def bronze_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze rows as a stream of parquet files landing in ``source``."""
    reader = spark.readStream.schema(BRONZE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def archive_epoch(rows: DataFrame, layout: Layout, epoch_id: int) -> None:
    """Append a micro-batch's rows to the archive, one folder per batch id.

    The folders stay bounded by the number of batches (hours), and rows are
    brought together by batch first, so the files don't multiply with the
    number of tasks that read the micro-batch. An epoch
    replayed after a failure appends its rows again; readers drop those
    repeats by ``record_seq``, which is unique per bronze row.
    """
    together = rows.select(*BRONZE.fieldNames()).hint("rebalance", "batch_id")
    together.write.mode("append").options(**JSON_OPTIONS).partitionBy("batch_id").json(layout.archive)


def archived_batches(spark: SparkSession, layout: Layout, batch_ids) -> DataFrame:
    """Every archived row of ``batch_ids`` so far, each record once. Only
    the folders of those batches are listed, however long the archive."""
    paths = [f"{layout.archive}/batch_id={b}" for b in batch_ids]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], BRONZE)
    rows = spark.read.schema(BRONZE).options(basePath=layout.archive, **JSON_OPTIONS).json(paths)
    return rows.dropDuplicates(["record_seq"]).select(*BRONZE.fieldNames())


def batch_dates(spark: SparkSession, batch_ids, zone: str = LOCAL_ZONE) -> dict:
    """Local (year, month, day) of each batch id that names a run time."""
    ids = spark.createDataFrame([(b,) for b in batch_ids], "batch_id string")
    dated = with_date_keys(ids, zone).where(F.col("year").isNotNull())
    return {r["batch_id"]: (r["year"], r["month"], r["day"]) for r in dated.collect()}


def silver_of_dates(spark: SparkSession, layout: Layout, dates) -> DataFrame:
    """Silver rows of the given local dates, listing only their folders."""
    paths = [f"{layout.silver}/year={y}/month={m:02d}/day={d:02d}" for y, m, d in dates]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], SILVER_WITH_KEYS)
    return silver_io.read_silver(spark, paths, base=layout.silver)


def touched_batch_ids(rows: DataFrame) -> list:
    """Batch ids present in a micro-batch (a handful per trigger)."""
    return sorted(r["batch_id"] for r in rows.select("batch_id").distinct().collect())


def rebuild_silver(bronze: DataFrame, layout: Layout, zone: str = LOCAL_ZONE) -> DataFrame:
    """Clean ``bronze`` and replace its batches' silver and quarantine
    partitions. Returns the cleaned rows, kept until the next micro-batch."""
    with staged(split_bronze(bronze, zone), "flattened") as split:
        silver_from_flat(split.where(F.col("accepted")), zone).write.mode("overwrite").parquet(layout.cleaned)
        replace_partitions(quarantine_from_split(split), layout.quarantine, ["batch_id"], fmt="json")
    cleaned = bronze.sparkSession.read.schema(SILVER_WITH_KEYS).parquet(layout.cleaned)
    silver_io.write_silver(cleaned, layout.silver)
    return cleaned


def process_micro_batch(rows: DataFrame, epoch_id: int, layout: Layout, zone: str = LOCAL_ZONE) -> None:
    """foreachBatch body: archive, rebuild touched batches, load, report.

    A late row can take a batch's last survivor away, because the first of
    repeated readings counts even when it is out of range. Such a batch is
    left empty in silver and history, and its date's reports follow."""
    spark = rows.sparkSession
    ids = touched_batch_ids(rows)
    if not ids:
        return
    archive_epoch(rows, layout, epoch_id)
    cleaned = rebuild_silver(archived_batches(spark, layout, ids), layout, zone)
    dates = batch_dates(spark, ids, zone)
    emptied = sorted(set(ids) - set(touched_batch_ids(cleaned)))
    for batch_id in emptied:
        if batch_id in dates:
            silver_io.clear_batch(spark, layout.silver, dates[batch_id], batch_id)
    history.clear_batches(spark, emptied, layout.history, layout.ledger)
    if len(emptied) < len(ids):
        loaded = empty_to_null(cleaned).select(*SILVER_COLUMNS, "batch_id")
        history.load_batches(loaded, layout.history, layout.ledger, rebuild=True)
    days = sorted(set(dates.values()))
    ranking, summary = daily_reports(silver_of_dates(spark, layout, days))
    report_dates = ["%04d-%02d-%02d" % day for day in days]
    gold.replace_reports(ranking, layout.ranking, report_dates)
    gold.replace_reports(summary, layout.summary, report_dates)


def run_refresh(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Process every bronze file available in ``source`` (``availableNow``)
    and return the silver table. Call again after more files land: the
    checkpoint under ``root`` resumes where the last run stopped."""
    layout = Layout(root)
    query = (
        bronze_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, epoch: process_micro_batch(df, epoch, layout, zone))
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return silver_io.read_silver(spark, layout.silver)
