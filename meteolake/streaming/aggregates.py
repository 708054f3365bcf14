"""Streaming aggregates over bronze as it arrives.

``reject_counts`` is a plain stateful streaming aggregation: per batch, rows
and rejected rows, kept in Spark's checkpointed state store; each trigger's
updated totals are upserted into a table keyed by batch (hash buckets), so
the table holds one row per batch however many triggers ran.

``hourly_by_country`` and ``latest_by_city`` depend on cleaned rows, which
need whole batches (deduplication), so they share the refresh design: the
touched batches are rebuilt whole and their per-batch partial results
(sums and counts per country-hour, best reading per city) replace the
batches' partitions of a partials table. Final results merge partials, which
are small (one row per batch and group), and are rewritten for the groups a
trigger touched. Both follow when a late row empties a batch.

``band_changes_by_city`` keeps the cleaned readings themselves, by day, and
compares them anew from the earliest touched day on.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from meteolake.functions.time import LOCAL_ZONE
from meteolake.operators.envelope import classify, quarantine
from meteolake.operators.patterns import READING_ORDER, band_changes
from meteolake.operators.readings import known
from meteolake.operators.silver import bronze_to_silver_rows
from meteolake.sources.lake import replace_partitions
from meteolake.sources.tables import path_exists
from meteolake.streaming.refresh import (
    Layout,
    archive_epoch,
    archived_batches,
    bronze_stream,
    touched_batch_ids,
)

COUNT_SCHEMA = StructType(
    [
        StructField("batch_id", StringType(), True),
        StructField("rows", LongType(), True),
        StructField("rejected", LongType(), True),
        StructField("epoch", LongType(), True),
        StructField("bucket", IntegerType(), True),
    ]
)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- accepted and rejected envelopes per batch ---------------------------


def reject_counts(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per batch: bronze rows, accepted and rejected, counted as rows arrive.
    Rejected envelopes go to a quarantine partitioned by batch and trigger."""
    layout = Layout(root)
    path = f"{root}/counts"
    stream = bronze_stream(spark, source, max_files_per_trigger)
    counts = classify(stream).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.col("accepted"), True)).alias("rejected"),
    )

    def upsert(updated: DataFrame, epoch_id: int) -> None:
        fresh = updated.withColumns({"epoch": F.lit(epoch_id).cast("bigint"), "bucket": _bucket("batch_id")})
        buckets = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        if not buckets:
            return
        merged = fresh
        if path_exists(spark, path):
            current = spark.read.schema(COUNT_SCHEMA).parquet(path).where(F.col("bucket").isin(buckets))
            merged = current.unionByName(fresh)
        latest = merged.groupBy("batch_id").agg(F.max_by(F.struct("rows", "rejected", "epoch", "bucket"), "epoch").alias("t"))
        rows = latest.select("batch_id", "t.rows", "t.rejected", "t.epoch", "t.bucket").checkpoint()
        replace_partitions(rows, path, ["bucket"])

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), layout.checkpoint + "/counts")

    rejects = bronze_stream(spark, source, max_files_per_trigger).writeStream
    _run(rejects.foreachBatch(lambda rows, epoch: keep_rejected(rows, epoch, layout.quarantine)), layout.checkpoint + "/quarantine")
    return read_reject_counts(spark, root)


def keep_rejected(rows: DataFrame, epoch_id: int, path: str) -> None:
    """Put the rejected envelopes of one trigger into the quarantine. A
    trigger that is replayed after a failure replaces its own rows."""
    replace_partitions(quarantine(rows).withColumn("epoch", F.lit(epoch_id)), path, ["batch_id", "epoch"], fmt="json")


def read_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], "batch_id string, rows bigint, accepted bigint, rejected bigint")
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{root}/counts")
    return counts.select("batch_id", "rows", (F.col("rows") - F.col("rejected")).alias("accepted"), "rejected")


# --- partials rebuilt per touched batch ----------------------------------


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _replace(rows: DataFrame, path: str, partition_cols: list[str], schema: str, partitions: set[tuple]) -> None:
    """Replace ``partitions`` and those present in ``rows``. Each of
    ``partitions`` gets a row without values, so that one which has lost all
    its rows is replaced too; readers skip these rows."""
    spark = rows.sparkSession
    empty = spark.createDataFrame([], schema)
    keys = spark.createDataFrame(sorted(partitions), empty.select(partition_cols).schema)
    marked = rows.unionByName(keys, allowMissingColumns=True)
    replace_partitions(marked.select(empty.columns), path, partition_cols)


def _rebuilt_batches(rows: DataFrame, layout: Layout, epoch_id: int, zone: str) -> tuple[list[str], DataFrame]:
    """Archive a micro-batch; returns the batch ids it touched and all their cleaned rows."""
    ids = touched_batch_ids(rows)
    if ids:
        archive_epoch(rows, layout, epoch_id)
    return ids, bronze_to_silver_rows(archived_batches(rows.sparkSession, layout, ids), zone)


_HOUR_PARTIALS = """country string, window_start timestamp_ntz, readings bigint, pm_sum double, pm_n bigint,
    window_day date, batch_id string"""
_HOURS = """country string, window_start timestamp_ntz, window_end timestamp_ntz, readings bigint,
    mean_pm2_5 double, window_day date"""


def _country_hour_partials(cleaned: DataFrame) -> DataFrame:
    # Cuts the wall clock itself; date_trunc would go through the session's time zone.
    start = F.expr("processed_timestamp - make_dt_interval(0, 0, minute(processed_timestamp), extract(SECOND FROM processed_timestamp))")
    pm = F.col("pm2_5_level")
    return cleaned.groupBy("batch_id", "country", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(pm).alias("pm_sum"),
        F.count(pm).alias("pm_n"),
    ).withColumn("window_day", F.to_date("window_start"))


def _merge_country_hours(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_day", "country", "window_start").agg(
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.sum("readings").alias("readings"),
        (F.sum("pm_sum") / F.sum("pm_n")).alias("mean_pm2_5"),
    )


def hourly_by_country(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per country and hour of processed_timestamp: cleaned readings and
    mean PM2.5, late rows included. After every trigger the windows of the
    touched days are rewritten in ``root/country_hour`` (one partition per
    day of window start), from the partial sums of those days alone."""
    layout, partials, result = Layout(root), f"{root}/country_hour_partials", f"{root}/country_hour"

    def partitions(ids: list[str]) -> set[tuple]:
        mine = _read(spark, partials, _HOUR_PARTIALS).where(F.col("batch_id").isin(ids))
        return {tuple(r) for r in mine.select("window_day", "batch_id").distinct().collect()}

    def process(rows: DataFrame, epoch_id: int) -> None:
        ids, cleaned = _rebuilt_batches(rows, layout, epoch_id, zone)
        if not ids:
            return
        _replace(_country_hour_partials(cleaned), partials, ["window_day", "batch_id"], _HOUR_PARTIALS, partitions(ids))
        days = {day for day, _ in partitions(ids)}
        if days:
            touched = _read(spark, partials, _HOUR_PARTIALS).where(F.col("window_day").isin(list(days)) & F.col("readings").isNotNull())
            _replace(_merge_country_hours(touched), result, ["window_day"], _HOURS, {(day,) for day in days})

    _run(bronze_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process), layout.checkpoint + "/country_hour")
    return _read(spark, result, _HOURS).where(F.col("readings").isNotNull()).drop("window_day")


_LATEST = ["processed_timestamp", "batch_id", "record_seq", "temperature_c", "pm2_5_level"]
_CITY_ROWS = """city string, record_seq bigint, processed_timestamp timestamp_ntz, temperature_c double,
    pm2_5_level double, batch_id string"""
KEY_BUCKETS = 16


def _best_of(rows: DataFrame, *keys: str) -> DataFrame:
    """The latest reading of every group of ``keys``."""
    best = rows.groupBy(*keys).agg(F.max(F.struct(*_LATEST)).alias("best"))
    return best.select("city", *[F.col(f"best.{c}").alias(c) for c in _LATEST])


def _bucket(key="city"):
    """Hash bucket of a key column, for tables upserted by key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(KEY_BUCKETS)).cast("int")


def latest_by_city(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each city's latest cleaned reading; a late row wins only when it is
    later by (processed_timestamp, batch_id, record_seq).

    A trigger merges the best readings of its batches into a table keyed by
    city. The other batches' readings are read again only for cities whose
    latest one came from a touched batch that no longer has it or a later one."""
    layout, partials, result = Layout(root), f"{root}/city_latest_partials", f"{root}/city_latest"
    stored_rows = _CITY_ROWS + ", bucket int"

    def process(rows: DataFrame, epoch_id: int) -> None:
        ids, cleaned = _rebuilt_batches(rows, layout, epoch_id, zone)
        if not ids:
            return
        named = cleaned.where(F.col("city").isNotNull())
        _replace(_best_of(named, "batch_id", "city"), partials, ["batch_id"], _CITY_ROWS, {(b,) for b in ids})
        history = _read(spark, partials, _CITY_ROWS).where(F.col("city").isNotNull())
        fresh = _best_of(history.where(F.col("batch_id").isin(ids)), "city")
        current = _read(spark, result, stored_rows).where(F.col("city").isNotNull()).drop("bucket")
        from_touched = F.col("batch_id").isin(ids)
        newer = fresh.select("city", F.struct(*_LATEST[:3]).alias("new"))
        gone = current.where(from_touched).join(newer, "city", "left").where(
            F.col("new").isNull() | (F.col("new") < F.struct(*_LATEST[:3]))
        ).select("city").checkpoint()
        merged = current.where(~from_touched).unionByName(fresh)
        if not gone.isEmpty():
            merged = merged.unionByName(history.join(gone, "city", "left_semi"))
        latest = _best_of(merged, "city").withColumn("bucket", _bucket()).checkpoint()
        _replace(latest, result, ["bucket"], stored_rows, {(b,) for b in range(KEY_BUCKETS)})

    _run(bronze_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process), layout.checkpoint + "/city_latest")
    latest = _read(spark, result, stored_rows).where(F.col("city").isNotNull())
    return latest.select("city", "batch_id", "record_seq", "processed_timestamp", "temperature_c", "pm2_5_level")


_BAND_READINGS = """city string, record_seq bigint, processed_timestamp timestamp_ntz, pm2_5_level double,
    day int, batch_id string"""
_BAND_CHANGES = """record_seq bigint, batch_id string, city string, processed_timestamp timestamp_ntz,
    pm2_5_level double, previous_band string, band string, worse boolean, day int"""


def _day():
    """Days from 1970 to a reading; one without a time comes before all others."""
    return F.coalesce(F.unix_date(F.to_date("processed_timestamp")), F.lit(-1_000_000))


def _last_of_days(readings: DataFrame, before: DataFrame, days: list[int]) -> DataFrame:
    """Each city's last reading as of the end of each of ``days``, also of days on which it has none."""
    reading = F.struct(*READING_ORDER, "pm2_5_level").alias("_last")
    place = F.array_position(F.lit(days), F.col("day")).cast("int")
    last = readings.groupBy("city", place.alias("_from")).agg(F.max(reading).alias("_last"))
    last = last.unionByName(before.select("city", F.lit(0).alias("_from"), reading))
    following = F.lead("_from", 1, len(days) + 1).over(Window.partitionBy("city").orderBy("_from"))
    until = last.withColumns({"_from": F.greatest("_from", F.lit(1)), "_until": following}).where("_until > _from")
    held = until.withColumn("_day", F.explode(F.sequence("_from", F.col("_until") - 1)))
    return held.select("city", "_last.*", F.element_at(F.lit(days), F.col("_day")).alias("day"))


def band_changes_by_city(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each time a city's PM2.5 moved into another band, by the readings' own
    order, however late they arrive.

    After every trigger the changes in ``root/band_changes`` are rewritten
    from the earliest day it touched on; a row that is days late corrects the
    changes since then. What came earlier counts only by each city's last
    reading, stored for the end of every day."""
    layout = Layout(root)
    readings, standing, result = f"{root}/band_readings", f"{root}/band_standing", f"{root}/band_changes"

    def partitions(ids: list[str]) -> set[tuple]:
        mine = _read(spark, readings, _BAND_READINGS).where(F.col("batch_id").isin(ids))
        return {tuple(r) for r in mine.select("day", "batch_id").distinct().collect()}

    def process(rows: DataFrame, epoch_id: int) -> None:
        ids, cleaned = _rebuilt_batches(rows, layout, epoch_id, zone)
        if not ids:
            return
        usable = cleaned.where(F.col("city").isNotNull() & known("pm2_5_level").isNotNull()).withColumn("day", _day())
        _replace(usable.select("city", *READING_ORDER, "pm2_5_level", "day"), readings, ["day", "batch_id"], _BAND_READINGS, partitions(ids))
        start = min((day for day, _ in partitions(ids)), default=None)
        if start is None:
            return
        since = _read(spark, readings, _BAND_READINGS).where(F.col("day") >= F.lit(start))
        days = sorted(r["day"] for r in since.select("day").distinct().collect())
        since = since.where("city IS NOT NULL")
        earlier = _read(spark, standing, _BAND_READINGS).where(F.col("day") < F.lit(start))
        last_day = earlier.agg(F.max("day")).first()[0]
        before = earlier.where((F.col("day") == F.lit(last_day)) & F.col("city").isNotNull()).checkpoint()
        touched = {(day,) for day in days}
        _replace(_last_of_days(since, before, days), standing, ["day"], _BAND_READINGS, touched)
        _replace(band_changes(since, before).withColumn("day", _day()), result, ["day"], _BAND_CHANGES, touched)

    _run(bronze_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process), layout.checkpoint + "/band_changes")
    return _read(spark, result, _BAND_CHANGES).where("city IS NOT NULL").drop("day")
