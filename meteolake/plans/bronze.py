"""Jobs over the bronze archive: parsing, cleaning, silver and accounting.

The bronze table holds one envelope per row. The transform step cleans the
newest batch (``bronze_to_silver``); ``backfill_silver`` rebuilds every
batch, each deduplicated on its own. Both write silver partitioned by local
date and batch and put rejected envelopes, with a reason, in a quarantine
folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import batches as B
from meteolake.operators import envelope as E
from meteolake.operators import quality as Q
from meteolake.sources import bronze as bronze_io
from meteolake.sources import silver as silver_io
from meteolake.sources import tables
from meteolake.sources.lake import replace_partitions, work_folder

_MEASURES = [
    "temperature_c", "feels_like_c", "humidity_pct", "pressure_hpa", "wind_speed_ms",
    "aqi", "co_level", "no2_level", "o3_level", "pm2_5_level", "pm10_level",
]


def _bronze(spark, tables_dir):
    return tables.bronze(spark, tables_dir)


def _typed(spark, tables_dir):
    return Q.type_and_normalise(E.accepted_flat(_bronze(spark, tables_dir)).drop("from_fallback"))


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of JSON value held by every bronze line."""
    return E.read_kinds(_bronze(spark, tables_dir))


def latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest bronze batch (largest batch id), late rows included."""
    bronze = _bronze(spark, tables_dir)
    newest = bronze.agg(F.max("batch_id").alias("b")).first()["b"]
    if newest is None:
        return bronze.select("record_seq", "batch_id", "file_name", "raw").limit(0)
    return bronze.where(F.col("batch_id") == F.lit(newest)).select("record_seq", "batch_id", "file_name", "raw")


def reject_malformed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per bronze line: accepted, or the reason it goes to quarantine.

    The rejected lines are kept with their reason, a folder per batch."""
    bronze = _bronze(spark, tables_dir)
    replace_partitions(E.quarantine(bronze), out_dir or work_folder(spark, "quarantine"), ["batch_id"], fmt="json")
    return E.reject_malformed(bronze)


def flatten_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place name and seven weather fields of each accepted envelope, as text."""
    return E.flatten_weather(_bronze(spark, tables_dir))


def flatten_pollution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AQI and five pollutants of each accepted envelope, as text."""
    return E.flatten_pollution(_bronze(spark, tables_dir))


def stamp_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing timestamp of each accepted envelope, from its own ingestion time."""
    return E.stamp_processed(_bronze(spark, tables_dir))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion time text of each accepted envelope, parsed and flagged."""
    return E.parse_ingestion(_bronze(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure of each accepted envelope as a double (aqi an int)."""
    return _typed(spark, tables_dir).select("record_seq", *_MEASURES)


def strip_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, country and description stripped of surrounding white space."""
    from meteolake.functions.text import strip_text as strip

    flat = E.accepted_flat(_bronze(spark, tables_dir))
    return flat.select("record_seq", *[strip(c).alias(c) for c in ("city", "country", "weather_desc")])


def fill_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country with NULL filled as 'Unknown' before stripping."""
    return _typed(spark, tables_dir).select("record_seq", "country")


def capitalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions stripped and in sentence case."""
    return _typed(spark, tables_dir).select("record_seq", "weather_desc")


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First reading per (batch, city, timestamp), before validation."""
    typed = _typed(spark, tables_dir).select("record_seq", "batch_id", "city", "processed_timestamp", "temperature_c")
    return Q.dedup_first(typed)


def drop_missing(spark: SparkSession, tables_dir: str, required=("temperature_c",)) -> DataFrame:
    """Typed readings that have every required value (default: temperature)."""
    typed = _typed(spark, tables_dir).select("record_seq", "batch_id", "city", "temperature_c")
    return Q.drop_missing(typed, required)


def filter_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with -90 < temperature < 60."""
    typed = _typed(spark, tables_dir).select("record_seq", "batch_id", "temperature_c")
    return Q.filter_range(typed)


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, normalised, deduplicated and validated readings of every batch."""
    flat = E.accepted_flat(_bronze(spark, tables_dir)).drop("from_fallback")
    return Q.silver_columns(Q.clean_observations(flat))


def publish_silver(bronze: DataFrame, out_dir: str) -> DataFrame:
    """Clean ``bronze`` to silver, write it under ``out_dir/silver`` (one
    partition per date and batch, replaced on rerun) and the rejected
    envelopes under ``out_dir/quarantine``. Returns the silver rows read
    back; a batch with no surviving row publishes nothing."""
    silver_io.publish(bronze, out_dir + "/silver", out_dir + "/quarantine")
    return silver_io.read_silver(bronze.sparkSession, out_dir + "/silver")


def bronze_to_silver(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the newest bronze batch into silver (see :func:`publish_silver`)."""
    bronze = _bronze(spark, tables_dir)
    newest = bronze.agg(F.max("batch_id").alias("b")).first()["b"]
    out = out_dir or work_folder(spark, "silver")
    if newest is None:
        return silver_io.read_silver(spark, out + "/silver")
    return publish_silver(bronze.where(F.col("batch_id") == F.lit(newest)), out)


def backfill_silver(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    first_batch: str | None = None,
    last_batch: str | None = None,
) -> DataFrame:
    """Rebuild silver from every bronze batch, each batch cleaned on its own.

    Batches are independent, so a very large history can be rebuilt in
    chunks: ``first_batch`` and ``last_batch`` (inclusive batch ids) limit
    the run, and the range filter reaches the scan. Returns the silver
    folder's content.
    """
    out = out_dir or work_folder(spark, "silver")
    bronze = _bronze(spark, tables_dir)
    if first_batch is not None:
        bronze = bronze.where(F.col("batch_id") >= F.lit(first_batch))
    if last_batch is not None:
        bronze = bronze.where(F.col("batch_id") <= F.lit(last_batch))
    return publish_silver(bronze, out)


def write_silver(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver of every batch written as partitioned CSV and read back."""
    return backfill_silver(spark, tables_dir, out_dir)


def write_bronze(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every bronze row as JSON Lines per batch and read it back."""
    root = out_dir or work_folder(spark, "bronze")
    bronze_io.write_bronze(_bronze(spark, tables_dir), root)
    back = bronze_io.read_bronze(spark, root)
    return back.select("record_seq", "batch_id", F.col("raw").alias("raw_value"))


def time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local date keys and file and report name suffixes of every batch."""
    return B.time_keys(_bronze(spark, tables_dir))


def late_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each batch's rows arrived relative to its run."""
    return B.late_batch_report(_bronze(spark, tables_dir))


def batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fate of every bronze row per batch: rejected, duplicate, missing
    temperature, out of range, or published."""
    return B.row_fates(_bronze(spark, tables_dir)).select(
        "batch_id", "rows_in", "rejected", "duplicates", "missing_temp", "out_of_range", "rows_out"
    )


def skip_empty_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each batch publishes anything, and the batch readers then see."""
    return B.skip_empty_batch(_bronze(spark, tables_dir)).select(
        "batch_id", "rows_in", "rows_out", "published", "current_batch"
    )


TIME_KEYS_SQL = """
SELECT batch_id, batch_ts, local_ts, CAST(year(local_ts) AS INTEGER) AS year, strftime(local_ts, '%m') AS month,
  strftime(local_ts, '%d') AS day, strftime(local_ts, '%Y_%m_%d_%H%M%S') AS bronze_suffix,
  strftime(local_ts, '%H_%M_%S') AS silver_suffix, CAST(local_ts AS DATE) AS report_date,
  strftime(local_ts, '%Y-%m-%dT%H:%M:%S') AS iso_text
FROM (SELECT DISTINCT batch_id, strptime(batch_id, '%Y%m%dT%H%M%SZ')::TIMESTAMP AS utc_wall,
        timezone('UTC', strptime(batch_id, '%Y%m%dT%H%M%SZ')::TIMESTAMP) AS batch_ts,
        timezone('America/Santiago', timezone('UTC', strptime(batch_id, '%Y%m%dT%H%M%SZ')::TIMESTAMP)) AS local_ts
      FROM bronze_records)
"""

LATE_BATCH_REPORT_SQL = """
WITH b AS (SELECT batch_id, timezone('UTC', strptime(batch_id, '%Y%m%dT%H%M%SZ')::TIMESTAMP) AS batch_ts,
             count(*) AS rows, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
             count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(timezone('UTC', strptime(batch_id, '%Y%m%dT%H%M%SZ')::TIMESTAMP)) > 3600000000) AS late_rows
           FROM bronze_records GROUP BY batch_id)
SELECT batch_id, batch_ts, rows, first_arrival, last_arrival,
  CAST(floor((epoch_us(last_arrival) - epoch_us(batch_ts)) / 60000000) AS BIGINT) AS max_lag_minutes, late_rows,
  coalesce(min(first_arrival) OVER (ORDER BY batch_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < last_arrival, false) AS out_of_order
FROM b
"""

LATEST_BATCH_SQL = """
SELECT record_seq, batch_id, file_name, raw FROM bronze_records
WHERE batch_id = (SELECT max(batch_id) FROM bronze_records)
"""


READ_BRONZE_SQL = """
SELECT record_seq, batch_id,
  CASE WHEN NOT coalesce(json_valid(raw), false) THEN 'invalid'
       WHEN json_type(raw) = 'OBJECT' THEN 'object'
       WHEN json_type(raw) = 'ARRAY' THEN 'array'
       WHEN json_type(raw) = 'VARCHAR' THEN 'string'
       WHEN json_type(raw) = 'BOOLEAN' THEN 'boolean'
       WHEN json_type(raw) = 'NULL' THEN 'null'
       ELSE 'number' END AS kind
FROM bronze_records
"""
