"""Analytics over the silver history: daily and monthly summaries, latest
readings, exceedances, rolling means, episodes and load audits.

Every operator first reduces the history to distinct readings (a batch
loaded twice counts once), projects only the columns it needs, and groups on
keys that spread a hot city or country over many tasks where that matters.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.bands import pm25_label
from meteolake.functions.time import wall_micros
from meteolake.operators.readings import DATE_KEYS, distinct_readings, known, valid_country
from meteolake.operators.reports import group_means, top_k_per_group
from meteolake.schemas import SUMMARY_MEASURES

HARMFUL_PM25 = 35.0
DAY_MICROS = 24 * 3600 * 1_000_000


def mean_by_group(obs: DataFrame, group: str = "country") -> DataFrame:
    rows = distinct_readings(obs, [group, *SUMMARY_MEASURES]).where(valid_country(group))
    return group_means(rows, [group], count_as="readings")


def batch_row_count(obs: DataFrame) -> DataFrame:
    """rows = distinct record_seq per batch; stored_rows counts repeats.

    Two-level aggregate: (batch_id, record_seq) counts first, combined
    map-side, then per batch; no count-distinct expansion.
    """
    per_reading = obs.groupBy("batch_id", "record_seq").agg(F.count(F.lit(1)).alias("n"))
    return per_reading.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").alias("stored_rows")
    )


def daily_country_summary(obs: DataFrame) -> DataFrame:
    rows = distinct_readings(obs, [*DATE_KEYS, "country", *SUMMARY_MEASURES]).where(valid_country())
    return rows.groupBy(*DATE_KEYS, "country").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("batch_id").alias("batches"),
        *[F.avg(known(m)).alias(m) for m in SUMMARY_MEASURES],
    )


def city_latest_reading(obs: DataFrame) -> DataFrame:
    """Latest reading per city: max over (timestamp, batch, row), combined
    map-side so a hot city never lands whole on one task."""
    payload = ["country", "temperature_c", "pm2_5_level", "aqi"]
    latest = (
        obs.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.max(F.struct("processed_timestamp", "batch_id", "record_seq", *payload)).alias("m"))
    )
    return latest.select(
        "city",
        F.col("m.batch_id").alias("batch_id"),
        F.col("m.record_seq").alias("record_seq"),
        F.col("m.processed_timestamp").alias("processed_timestamp"),
        *[F.col("m." + c).alias(c) for c in payload],
    )


def pollution_label_counts(obs: DataFrame, default_country: str = "Unknown") -> DataFrame:
    rows = distinct_readings(obs, [*DATE_KEYS, "country", "pm2_5_level"])
    country = F.when(valid_country(), F.col("country")).otherwise(F.lit(default_country))
    return (
        rows.withColumns({"country": country, "pm25_label": pm25_label("pm2_5_level")})
        .groupBy(*DATE_KEYS, "country", "pm25_label")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def exceedance_hours(obs: DataFrame, threshold: float = HARMFUL_PM25) -> DataFrame:
    rows = distinct_readings(obs, ["city", *DATE_KEYS, "pm2_5_level"]).where(F.col("city").isNotNull())
    pm = known("pm2_5_level")
    return rows.groupBy("city", *DATE_KEYS).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(pm).alias("known"),
        F.count(F.when(pm > F.lit(threshold), True)).alias("exceeding"),
        F.max(pm).alias("max_pm2_5"),
    )


def daily_pollution_ranking(obs: DataFrame, k: int = 5) -> DataFrame:
    rows = distinct_readings(obs, [*DATE_KEYS, "city", "country", "pm2_5_level"])
    ranked = top_k_per_group(rows, DATE_KEYS, k)
    return ranked.select(
        *DATE_KEYS, "rank", "batch_id", "record_seq", "city", "country", "pm2_5_level",
        pm25_label("pm2_5_level").alias("pm25_label"),
    )


def rolling_24h_pm25(obs: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing-window mean PM2.5 per city: rows with t in (r.t - 24h, r.t].

    Rows are bucketed by window-length spans of time, with the previous span's
    rows copied in as context, so a hot city is split by time. By offset within
    its span, a row's window is its own span up to that offset and the context
    after it: two frames that only grow, so the work follows the rows.
    """
    span = hours * 3600 * 1_000_000
    rows = distinct_readings(obs, ["city", "processed_timestamp", "pm2_5_level"]).where(
        F.col("city").isNotNull()
    )
    rows = rows.withColumns({"_t": wall_micros("processed_timestamp"), "_pm": known("pm2_5_level")})
    bucket = F.floor(F.col("_t") / F.lit(span))
    copies = F.explode(
        F.array(
            F.struct(bucket.alias("b"), F.lit(True).alias("home")),
            F.struct((bucket + 1).alias("b"), F.lit(False).alias("home")),
        )
    )
    rows = rows.withColumn("_copy", copies).withColumns(
        {"_bucket": F.col("_copy.b"), "_home": F.col("_copy.home"), "_offset": F.pmod("_t", F.lit(span))}
    )
    own, context = F.when(F.col("_home"), F.col("_pm")), F.when(~F.col("_home"), F.col("_pm"))
    city_span = Window.partitionBy("city", "_bucket")
    upto = city_span.orderBy("_offset").rangeBetween(Window.unboundedPreceding, 0)
    after = city_span.orderBy(F.col("_offset").desc()).rangeBetween(Window.unboundedPreceding, -1)
    n = F.count(own).over(upto) + F.count(context).over(after)
    total = F.coalesce(F.sum(own).over(upto), F.lit(0.0)) + F.coalesce(F.sum(context).over(after), F.lit(0.0))
    framed = rows.withColumns({"n_24h": n, "_sum": total}).withColumn(
        "mean_24h", F.when(F.col("n_24h") > 0, F.col("_sum") / F.col("n_24h"))
    )
    return framed.where("_home").select(
        "batch_id", "record_seq", "city", "processed_timestamp", "pm2_5_level", "mean_24h", "n_24h"
    )


def pollution_episodes(obs: DataFrame, threshold: float = HARMFUL_PM25) -> DataFrame:
    """Maximal runs of consecutive high batches per city (gaps and islands).

    Readings are first reduced to one row per (city, batch), so the
    per-city window runs over batches, not readings.
    """
    rows = distinct_readings(obs, ["city", "pm2_5_level"]).where(F.col("city").isNotNull())
    per_batch = rows.groupBy("city", "batch_id").agg(F.max(known("pm2_5_level")).alias("peak"))
    w = Window.partitionBy("city").orderBy("batch_id")
    flagged = per_batch.withColumns(
        {
            "_pos": F.row_number().over(w),
            "_high": F.coalesce(F.col("peak") > F.lit(threshold), F.lit(False)),
        }
    )
    high = flagged.where("_high")
    wh = Window.partitionBy("city").orderBy("batch_id")
    islands = high.withColumn("_island", F.col("_pos") - F.row_number().over(wh))
    return islands.groupBy("city", "_island").agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count(F.lit(1)).alias("batches"),
        F.max("peak").alias("peak_pm2_5"),
    ).drop("_island")


def city_temperature_extremes(obs: DataFrame) -> DataFrame:
    rows = distinct_readings(obs, ["city", *DATE_KEYS, "temperature_c"]).where(F.col("city").isNotNull())
    t = known("temperature_c")
    return rows.groupBy("city", *DATE_KEYS).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.avg(t).alias("mean_temp"),
    )


def country_month_trend(obs: DataFrame) -> DataFrame:
    rows = distinct_readings(obs, ["country", "year", "month", "pm2_5_level"]).where(valid_country())
    monthly = rows.groupBy("country", "year", "month").agg(F.avg(known("pm2_5_level")).alias("mean_pm2_5"))
    w = Window.partitionBy("country").orderBy("year", "month")
    return monthly.withColumn("prev_mean", F.lag("mean_pm2_5").over(w)).withColumn(
        "change", F.col("mean_pm2_5") - F.col("prev_mean")
    )


def duplicate_load_audit(obs: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per batch: ok and failed loads, stored and distinct rows, a status."""
    loads = load_log.groupBy("batch_id").agg(
        F.count(F.when(F.col("outcome") == "ok", True)).alias("ok_loads"),
        F.count(F.when(F.col("outcome") == "failed", True)).alias("failed_loads"),
    )
    stored = batch_row_count(obs).withColumnsRenamed({"rows": "distinct_rows"})
    joined = loads.join(stored, "batch_id", "full_outer").fillna(
        0, subset=["ok_loads", "failed_loads", "stored_rows", "distinct_rows"]
    )
    status = (
        F.when(F.col("ok_loads") == 0, F.lit("missing"))
        .when(F.col("ok_loads") > 1, F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "batch_id", "ok_loads", "failed_loads", "stored_rows", "distinct_rows", status.alias("status")
    )


def approx_distinct_cities_daily(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cities per day; exact row count."""
    return obs.groupBy(*DATE_KEYS).agg(
        F.approx_count_distinct("city", rsd).alias("cities"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_pm25_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of PM2.5 per country from a bounded-size
    quantile sketch (rank error at most n / accuracy)."""
    rows = distinct_readings(obs, ["country", "pm2_5_level"]).where(valid_country())
    rows = rows.withColumn("pm", known("pm2_5_level")).where(F.col("pm").isNotNull())
    q = F.percentile_approx("pm", [0.5, 0.95], accuracy)
    return rows.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "country", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def country_for_report(c: str = "country"):
    """Country as the reports read it: empty text is NULL."""
    return F.when(F.col(c) != F.lit(""), F.col(c))


__all__ = [
    "approx_distinct_cities_daily",
    "approx_pm25_quantiles",
    "batch_row_count",
    "city_latest_reading",
    "city_temperature_extremes",
    "country_for_report",
    "country_month_trend",
    "daily_country_summary",
    "daily_pollution_ranking",
    "duplicate_load_audit",
    "exceedance_hours",
    "mean_by_group",
    "pollution_episodes",
    "pollution_label_counts",
    "rolling_24h_pm25",
]


def city_run_gaps(obs: DataFrame) -> DataFrame:
    """Per city: published runs between its first and last reading in which
    it has no reading, and its longest such stretch.

    The distinct batch ids (one per hourly run) are numbered once; each
    city's batches are then compared with their predecessor in that
    numbering by a window over the city's own batches, so no city x batch
    pairs are ever generated.
    """
    batches = obs.select("batch_id").distinct()
    numbered = batches.withColumn("_run", F.row_number().over(Window.orderBy("batch_id")))
    seen = obs.where(F.col("city").isNotNull()).select("city", "batch_id").distinct()
    runs = seen.join(numbered, "batch_id")
    w = Window.partitionBy("city").orderBy("_run")
    gaps = runs.withColumn("_gap", F.coalesce(F.col("_run") - F.lag("_run").over(w) - 1, F.lit(0)))
    return gaps.groupBy("city").agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count(F.lit(1)).alias("runs_with_reading"),
        F.sum("_gap").cast("bigint").alias("missed_runs"),
        F.max("_gap").cast("bigint").alias("longest_gap"),
    )


def daily_aqi_distribution(obs: DataFrame, levels=(1, 2, 3, 4, 5)) -> DataFrame:
    """Per local day and country: readings, and readings per AQI value the
    endpoint reported (1 good ... 5 very poor), plus readings without one.
    Null or empty countries count as 'Unknown'."""
    rows = distinct_readings(obs, [*DATE_KEYS, "country", "aqi"])
    country = F.when(valid_country(), F.col("country")).otherwise(F.lit("Unknown"))
    counts = [F.count(F.when(F.col("aqi") == level, True)).alias(f"aqi_{level}") for level in levels]
    missing = F.count(F.when(~F.col("aqi").isin(list(levels)) | F.col("aqi").isNull(), True)).alias("aqi_other")
    return rows.withColumn("country", country).groupBy(*DATE_KEYS, "country").agg(
        F.count(F.lit(1)).alias("readings"), *counts, missing
    )
