"""The history table of loaded silver rows and its load ledger.

The history is a table partitioned by ``batch_id``. Loading a batch writes
its partition in one job (all or nothing) and then records the batch in a
ledger; a rerun rewrites the same partition instead of adding rows, so a
crash between the two writes never duplicates data.

``append_jdbc`` is the relational variant: one batch per call, written from
one partition, so the batch commits in a single transaction.
"""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from meteolake.schemas import SILVER
from meteolake.sources.lake import clear_partition, replace_partitions
from meteolake.sources.tables import path_exists

HISTORY_SCHEMA = StructType(SILVER.fields + [StructField("batch_id", StringType(), True)])
LEDGER_SCHEMA = StructType(
    [
        StructField("batch_id", StringType(), True),
        StructField("rows", LongType(), True),
        StructField("outcome", StringType(), True),
        StructField("loaded_at", TimestampType(), True),
        StructField("run_id", StringType(), True),
    ]
)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_SCHEMA.fieldNames())


def load_batches(rows: DataFrame, history_path: str, ledger_path: str, rebuild: bool = False) -> DataFrame:
    """Write ``rows`` (history columns) into the history, one partition per
    batch, then add an ``ok`` ledger row per batch with its row count. Every
    load stays on record, except that a ``rebuild`` replaces the batch's
    earlier ledger rows.

    The batch ids written are observed during the write itself, so the
    input is evaluated once; the counts are read back from just those
    partitions. Returns the ledger rows written (batch_id, rows, outcome,
    loaded_at, run_id).
    """
    from pyspark.sql import Observation

    from py4j.protocol import Py4JJavaError

    spark = rows.sparkSession
    rows = rows.select(*[f.name for f in HISTORY_SCHEMA.fields])
    seen = Observation("loaded_batches")
    replace_partitions(rows.observe(seen, F.collect_set("batch_id").alias("ids")), history_path, ["batch_id"])
    try:
        ids = sorted(seen.get.get("ids") or [])
    except Py4JJavaError:
        # No metrics row (an input without rows): ask the input itself.
        ids = sorted(r["batch_id"] for r in rows.select("batch_id").distinct().collect())
    if not ids:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    loaded = read_history(spark, history_path).where(F.col("batch_id").isin(ids))
    counts = loaded.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return _record(counts, ledger_path, rebuild)


def clear_batches(spark: SparkSession, batch_ids: list[str], history_path: str, ledger_path: str) -> None:
    """Leave batches that have lost all their rows empty in the history, and
    say so in the ledger rows of those that were loaded before."""
    loaded = [b for b in batch_ids if path_exists(spark, f"{history_path}/batch_id={b}")]
    for batch_id in loaded:
        clear_partition(spark, f"{history_path}/batch_id={batch_id}", SILVER)
    if loaded:
        _record(spark.createDataFrame([(b, 0) for b in loaded], "batch_id string, rows bigint"), ledger_path, rebuild=True)


def _record(counts: DataFrame, ledger_path: str, rebuild: bool) -> DataFrame:
    """Add a ledger row for every batch in ``counts``, or replace its rows; returns the new ones."""
    now, run_id = datetime.now(timezone.utc), uuid.uuid4().hex
    # One row per loaded batch, whose ids the caller has already listed.
    entries = [(r["batch_id"], r["rows"], "ok", now, run_id) for r in counts.collect()]
    recorded = counts.sparkSession.createDataFrame(entries, LEDGER_SCHEMA)
    if rebuild:
        replace_partitions(recorded, ledger_path, ["batch_id"])
    else:
        recorded.coalesce(1).write.mode("append").partitionBy("batch_id").parquet(ledger_path)
    return recorded


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000) -> int:
    """Append one batch to a relational table over JDBC, creating it when
    absent. The rows are written from a single partition so the batch
    commits in one transaction. Returns the number of rows appended."""
    rows = rows.select(*[f.name for f in HISTORY_SCHEMA.fields])
    n = rows.count()
    if n == 0:
        return 0
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    props.setdefault("isolationLevel", "READ_COMMITTED")
    rows.coalesce(1).write.mode("append").jdbc(url, table, properties=props)
    return n
