"""Per-batch accounting over bronze: arrival lateness, row fate, publication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.time import LOCAL_ZONE, batch_instant, batch_local_time, iso_text
from meteolake.operators.envelope import classify, flatten_classified
from meteolake.operators.quality import DEDUP_KEYS, TEMPERATURE_RANGE, type_and_normalise


def time_keys(batch_ids: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Partition keys and name suffixes of each batch from its run time."""
    local = batch_local_time("batch_id", zone)
    return batch_ids.select("batch_id").distinct().select(
        "batch_id",
        batch_instant("batch_id").alias("batch_ts"),
        local.alias("local_ts"),
        F.year(local).alias("year"),
        F.date_format(local, "MM").alias("month"),
        F.date_format(local, "dd").alias("day"),
        F.date_format(local, "yyyy_MM_dd_HHmmss").alias("bronze_suffix"),
        F.date_format(local, "HH_mm_ss").alias("silver_suffix"),
        F.to_date(local).alias("report_date"),
        iso_text(local).alias("iso_text"),
    )


def late_batch_report(bronze: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Arrival of each batch against its run time.

    ``out_of_order`` asks whether any larger batch had a row arrive before
    this batch's last row: a suffix minimum of first arrivals over batches
    in id order, computed on one row per batch.
    """
    ts = batch_instant("batch_id")
    per_batch = bronze.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count(F.when(F.unix_micros("arrived_at") - F.unix_micros(ts) > F.lit(late_minutes * 60_000_000), True)).alias("late_rows"),
    )
    later = Window.orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    out = per_batch.withColumns(
        {
            "batch_ts": ts,
            "_later_first": F.min("first_arrival").over(later),
        }
    )
    max_lag = F.floor((F.unix_micros("last_arrival") - F.unix_micros("batch_ts")) / F.lit(60_000_000)).cast("bigint")
    return out.select(
        "batch_id",
        "batch_ts",
        "rows",
        "first_arrival",
        "last_arrival",
        max_lag.alias("max_lag_minutes"),
        "late_rows",
        F.coalesce(F.col("_later_first") < F.col("last_arrival"), F.lit(False)).alias("out_of_order"),
    )


def row_fates(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per batch, how many bronze rows were rejected, removed as duplicates,
    lacked a temperature, were out of range, or were published.

    One pass: rejected rows are grouped under their own record_seq so that a
    single aggregate keyed like the deduplication counts every fate; the
    per-batch totals are then a small second aggregate.
    """
    flat = type_and_normalise(flatten_classified(classify(bronze), zone))
    ok = F.col("accepted")
    keyed = flat.select(
        "batch_id",
        F.when(~ok, F.col("record_seq")).alias("_rejected_seq"),
        F.when(ok, F.col("city")).alias("city"),
        F.when(ok, F.col("processed_timestamp")).alias("processed_timestamp"),
        F.when(ok, F.col("record_seq")).alias("record_seq"),
        F.when(ok, F.col("temperature_c")).alias("temperature_c"),
    )
    groups = keyed.groupBy(*DEDUP_KEYS, "_rejected_seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("record_seq", "temperature_c")).alias("first"),
    )
    t = F.col("first.temperature_c")
    lo, hi = TEMPERATURE_RANGE
    is_rejected = F.col("_rejected_seq").isNotNull()
    return groups.groupBy("batch_id").agg(
        F.sum("n").alias("rows_in"),
        F.coalesce(F.sum(F.when(is_rejected, F.col("n"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(~is_rejected, F.col("n") - 1)), F.lit(0)).alias("duplicates"),
        F.count(F.when(~is_rejected & t.isNull(), True)).alias("missing_temp"),
        F.count(F.when(~is_rejected & ((t <= lo) | (t >= hi)), True)).alias("out_of_range"),
        F.count(F.when(~is_rejected & (t > lo) & (t < hi), True)).alias("rows_out"),
    )


def skip_empty_batch(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Whether each batch publishes anything, and which batch readers see
    after it: the latest published batch up to and including it."""
    fates = row_fates(bronze, zone).select("batch_id", "rows_in", "rows_out")
    published = F.col("rows_out") > 0
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return fates.withColumn("published", published).withColumn(
        "current_batch", F.max(F.when(published, F.col("batch_id"))).over(upto)
    )
