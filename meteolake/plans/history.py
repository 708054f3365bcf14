"""Jobs over the silver history (``observations``) and the load log.

Each job takes ``(spark, tables_dir)``. The ``*_SQL`` constants beside them
state the same result in plain SQL over the stored tables (registered as
views under their table names); the test suite runs them in DuckDB and
compares.
"""

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import history as H
from meteolake.operators.readings import distinct_readings
from meteolake.operators.reports import top_k
from meteolake.sources import tables

# Distinct readings of the history; NaN measures read as NULL.
_READINGS = """
WITH r AS (
  SELECT DISTINCT ON (batch_id, record_seq)
    record_seq, batch_id, city, country, year, month, day, processed_timestamp, aqi,
    weather_desc, feels_like_c, pressure_hpa, wind_speed_ms, pm2_5_level AS pm2_5_stored,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(pm2_5_level) THEN NULL ELSE pm2_5_level END AS pm2_5_level,
    CASE WHEN isnan(pm10_level) THEN NULL ELSE pm10_level END AS pm10_level,
    CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
    CASE WHEN isnan(co_level) THEN NULL ELSE co_level END AS co_level,
    CASE WHEN isnan(no2_level) THEN NULL ELSE no2_level END AS no2_level,
    CASE WHEN isnan(o3_level) THEN NULL ELSE o3_level END AS o3_level
  FROM observations
)
"""

_MEANS = """avg(temperature_c) AS temperature_c, avg(pm2_5_level) AS pm2_5_level,
  avg(pm10_level) AS pm10_level, avg(humidity_pct) AS humidity_pct, avg(co_level) AS co_level,
  avg(no2_level) AS no2_level, avg(o3_level) AS o3_level"""

_PM25_LABEL = """CASE WHEN pm2_5_level IS NULL THEN 'Desconocido' WHEN pm2_5_level < 12 THEN 'Buena'
  WHEN pm2_5_level <= 35 THEN 'Moderada' WHEN pm2_5_level <= 55 THEN 'Dañina' ELSE 'Peligrosa' END"""


def mean_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country means of the seven summary measures over all history."""
    return H.mean_by_group(tables.observations(spark, tables_dir))


MEAN_BY_GROUP_SQL = _READINGS + f"""
SELECT country, count(*) AS readings, {_MEANS}
FROM r WHERE country IS NOT NULL AND country <> '' GROUP BY country
"""


def batch_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per silver batch, and rows stored including repeated loads."""
    return H.batch_row_count(tables.observations(spark, tables_dir))


BATCH_ROW_COUNT_SQL = """
SELECT batch_id, count(DISTINCT record_seq) AS rows, count(*) AS stored_rows
FROM observations GROUP BY batch_id
"""


def top_k_readings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most PM2.5-polluted readings of the whole history."""
    rows = distinct_readings(
        tables.observations(spark, tables_dir), ["city", "country", "pm2_5_level"]
    )
    return top_k(rows, k).select("rank", "batch_id", "record_seq", "city", "country", "pm2_5_level")


TOP_K_READINGS_SQL = _READINGS + """
SELECT CAST(row_number() OVER (ORDER BY pm2_5_level DESC NULLS LAST, city ASC NULLS LAST,
         batch_id, record_seq) AS INTEGER) AS rank,
       batch_id, record_seq, city, country, pm2_5_level
FROM r ORDER BY pm2_5_level DESC NULLS LAST, city ASC NULLS LAST, batch_id, record_seq LIMIT 5
"""


def means_with_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History means per country, numbered from 0 in country order."""
    from meteolake.operators.reports import with_row_index

    means = H.mean_by_group(tables.observations(spark, tables_dir)).drop("readings")
    return with_row_index(means, "country")


MEANS_WITH_INDEX_SQL = _READINGS + f"""
SELECT CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS row_index, country, {_MEANS}
FROM r WHERE country IS NOT NULL AND country <> '' GROUP BY country
"""


def round_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History means per country rounded half to even at two decimals."""
    from meteolake.functions.numeric import round_half_even
    from meteolake.schemas import SUMMARY_MEASURES

    means = H.mean_by_group(tables.observations(spark, tables_dir))
    return means.select("country", *[round_half_even(m).alias(m) for m in SUMMARY_MEASURES])


def daily_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day and country: readings, batches and means over the whole day."""
    return H.daily_country_summary(tables.observations(spark, tables_dir))


DAILY_COUNTRY_SUMMARY_SQL = _READINGS + f"""
SELECT year, month, day, country, count(*) AS readings, count(DISTINCT batch_id) AS batches, {_MEANS}
FROM r WHERE country IS NOT NULL AND country <> '' GROUP BY year, month, day, country
"""


def city_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent reading of every city."""
    return H.city_latest_reading(tables.observations(spark, tables_dir))


CITY_LATEST_READING_SQL = """
SELECT city, batch_id, record_seq, processed_timestamp, country, temperature_c, pm2_5_level, aqi
FROM observations WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city
  ORDER BY processed_timestamp DESC, batch_id DESC, record_seq DESC) = 1
"""


def pollution_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per local day, country and PM2.5 band."""
    return H.pollution_label_counts(tables.observations(spark, tables_dir))


POLLUTION_LABEL_COUNTS_SQL = _READINGS + f"""
SELECT year, month, day, CASE WHEN country IS NULL OR country = '' THEN 'Unknown' ELSE country END AS country,
       {_PM25_LABEL} AS pm25_label, count(*) AS readings
FROM r GROUP BY ALL
"""


def exceedance_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day, readings above the harmful PM2.5 level of 35."""
    return H.exceedance_hours(tables.observations(spark, tables_dir))


EXCEEDANCE_HOURS_SQL = _READINGS + """
SELECT city, year, month, day, count(*) AS readings, count(pm2_5_level) AS known,
       count(*) FILTER (WHERE pm2_5_level > 35) AS exceeding, max(pm2_5_level) AS max_pm2_5
FROM r WHERE city IS NOT NULL GROUP BY city, year, month, day
"""


def daily_pollution_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most PM2.5-polluted readings of each local day."""
    return H.daily_pollution_ranking(tables.observations(spark, tables_dir))


DAILY_POLLUTION_RANKING_SQL = _READINGS + f"""
SELECT year, month, day, CAST(rank AS INTEGER) AS rank, batch_id, record_seq, city, country, pm2_5_level,
       {_PM25_LABEL} AS pm25_label
FROM (SELECT *, row_number() OVER (PARTITION BY year, month, day
        ORDER BY pm2_5_level DESC NULLS LAST, city ASC NULLS LAST, batch_id, record_seq) AS rank FROM r)
WHERE rank <= 5
"""


def rolling_24h_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its city's trailing 24-hour mean PM2.5."""
    return H.rolling_24h_pm25(tables.observations(spark, tables_dir))


ROLLING_24H_PM25_SQL = _READINGS + """
SELECT a.batch_id, a.record_seq, a.city, a.processed_timestamp, a.pm2_5_stored AS pm2_5_level,
  (SELECT avg(b.pm2_5_level) FROM r b WHERE b.city = a.city
     AND b.processed_timestamp > a.processed_timestamp - INTERVAL 24 HOURS
     AND b.processed_timestamp <= a.processed_timestamp) AS mean_24h,
  (SELECT count(b.pm2_5_level) FROM r b WHERE b.city = a.city
     AND b.processed_timestamp > a.processed_timestamp - INTERVAL 24 HOURS
     AND b.processed_timestamp <= a.processed_timestamp) AS n_24h
FROM r a WHERE a.city IS NOT NULL
"""


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of a city's batches with PM2.5 above 35."""
    return H.pollution_episodes(tables.observations(spark, tables_dir))


POLLUTION_EPISODES_SQL = _READINGS + """
, b AS (SELECT city, batch_id, max(pm2_5_level) AS peak,
          row_number() OVER (PARTITION BY city ORDER BY batch_id) AS pos
        FROM r WHERE city IS NOT NULL GROUP BY city, batch_id),
h AS (SELECT *, pos - row_number() OVER (PARTITION BY city ORDER BY batch_id) AS island
      FROM b WHERE peak > 35)
SELECT city, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS batches,
       max(peak) AS peak_pm2_5
FROM h GROUP BY city, island
"""


def city_temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day: lowest, highest and mean temperature."""
    return H.city_temperature_extremes(tables.observations(spark, tables_dir))


CITY_TEMPERATURE_EXTREMES_SQL = _READINGS + """
SELECT city, year, month, day, count(*) AS readings, min(temperature_c) AS min_temp,
       max(temperature_c) AS max_temp, avg(temperature_c) AS mean_temp
FROM r WHERE city IS NOT NULL GROUP BY city, year, month, day
"""


def country_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean PM2.5 per country and its change from the previous month."""
    return H.country_month_trend(tables.observations(spark, tables_dir))


COUNTRY_MONTH_TREND_SQL = _READINGS + """
, m AS (SELECT country, year, month, avg(pm2_5_level) AS mean_pm2_5
        FROM r WHERE country IS NOT NULL AND country <> '' GROUP BY country, year, month)
SELECT country, year, month, mean_pm2_5,
  lag(mean_pm2_5) OVER (PARTITION BY country ORDER BY year, month) AS prev_mean,
  mean_pm2_5 - lag(mean_pm2_5) OVER (PARTITION BY country ORDER BY year, month) AS change
FROM m
"""


def duplicate_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver batches against the load log: repeated, failed or missing loads."""
    return H.duplicate_load_audit(
        tables.observations(spark, tables_dir), tables.load_log(spark, tables_dir)
    )


DUPLICATE_LOAD_AUDIT_SQL = """
WITH l AS (SELECT batch_id, count(*) FILTER (WHERE outcome = 'ok') AS ok_loads,
                  count(*) FILTER (WHERE outcome = 'failed') AS failed_loads
           FROM load_log GROUP BY batch_id),
o AS (SELECT batch_id, count(*) AS stored_rows, count(DISTINCT record_seq) AS distinct_rows
      FROM observations GROUP BY batch_id)
SELECT coalesce(l.batch_id, o.batch_id) AS batch_id, coalesce(ok_loads, 0) AS ok_loads,
       coalesce(failed_loads, 0) AS failed_loads, coalesce(stored_rows, 0) AS stored_rows,
       coalesce(distinct_rows, 0) AS distinct_rows,
       CASE WHEN coalesce(ok_loads, 0) = 0 THEN 'missing' WHEN ok_loads > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM l FULL OUTER JOIN o ON l.batch_id = o.batch_id
"""


def approx_distinct_cities_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cities per local day, with exact row counts."""
    return H.approx_distinct_cities_daily(tables.observations(spark, tables_dir))


def approx_pm25_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of PM2.5 per country."""
    return H.approx_pm25_quantiles(tables.observations(spark, tables_dir))


ROUND_MEANS_SQL = _READINGS + """
SELECT country, """ + ", ".join(
    f"round_even(avg({m}) * 100, 0) / 100 + 0.0 AS {m}"
    for m in ["temperature_c", "pm2_5_level", "pm10_level", "humidity_pct", "co_level", "no2_level", "o3_level"]
) + """
FROM r WHERE country IS NOT NULL AND country <> '' GROUP BY country
"""


def city_run_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, runs missed between its first and last reading."""
    return H.city_run_gaps(tables.observations(spark, tables_dir))


CITY_RUN_GAPS_SQL = """
WITH b AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS run FROM (SELECT DISTINCT batch_id FROM observations)),
s AS (SELECT DISTINCT city, batch_id FROM observations WHERE city IS NOT NULL),
r AS (SELECT s.city, s.batch_id, b.run FROM s JOIN b USING (batch_id)),
g AS (SELECT *, coalesce(run - lag(run) OVER (PARTITION BY city ORDER BY run) - 1, 0) AS gap FROM r)
SELECT city, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS runs_with_reading,
       CAST(sum(gap) AS BIGINT) AS missed_runs, CAST(max(gap) AS BIGINT) AS longest_gap
FROM g GROUP BY city
"""


def daily_aqi_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per reported AQI value, per local day and country."""
    return H.daily_aqi_distribution(tables.observations(spark, tables_dir))


DAILY_AQI_DISTRIBUTION_SQL = _READINGS + """
SELECT year, month, day, CASE WHEN country IS NULL OR country = '' THEN 'Unknown' ELSE country END AS country,
  count(*) AS readings,
  count(*) FILTER (WHERE aqi = 1) AS aqi_1, count(*) FILTER (WHERE aqi = 2) AS aqi_2,
  count(*) FILTER (WHERE aqi = 3) AS aqi_3, count(*) FILTER (WHERE aqi = 4) AS aqi_4,
  count(*) FILTER (WHERE aqi = 5) AS aqi_5,
  count(*) FILTER (WHERE aqi IS NULL OR aqi NOT IN (1, 2, 3, 4, 5)) AS aqi_other
FROM r GROUP BY ALL
"""
