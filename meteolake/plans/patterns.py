"""Jobs that look for patterns in the silver history, and in the format of the archive.

Each takes ``(spark, tables_dir)``. The ``*_SQL`` constants state the same
results over the stored tables, as in :mod:`meteolake.plans.history`.
"""

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import patterns, payloads, silver
from meteolake.sources import tables

# Distinct readings of the history; NaN measures read as NULL.
_READINGS = """
WITH r AS (SELECT DISTINCT ON (batch_id, record_seq) * REPLACE (
    CASE WHEN isnan(pm2_5_level) THEN NULL ELSE pm2_5_level END AS pm2_5_level,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
    CASE WHEN isnan(pressure_hpa) THEN NULL ELSE pressure_hpa END AS pressure_hpa,
    CASE WHEN isnan(wind_speed_ms) THEN NULL ELSE wind_speed_ms END AS wind_speed_ms)
  FROM observations)
"""


def unusual_readings(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """Readings whose PM2.5 is far from what is usual for their city."""
    return patterns.unusual_readings(tables.observations(spark, tables_dir), threshold)


UNUSUAL_READINGS_SQL = _READINGS + """
, m AS (SELECT city, median(pm2_5_level) AS median_pm25 FROM r WHERE city IS NOT NULL AND pm2_5_level IS NOT NULL GROUP BY city),
d AS (SELECT r.city, median(abs(pm2_5_level - median_pm25)) AS mad FROM r JOIN m USING (city)
      WHERE pm2_5_level IS NOT NULL GROUP BY r.city)
SELECT batch_id, record_seq, city, processed_timestamp, pm2_5_level, median_pm25, mad,
  0.6745 * (pm2_5_level - median_pm25) / mad AS score
FROM r JOIN m USING (city) JOIN d USING (city)
WHERE mad > 0 AND pm2_5_level IS NOT NULL AND abs(0.6745 * (pm2_5_level - median_pm25) / mad) > 3.5
"""


def hourly_city_series(spark: SparkSession, tables_dir: str, max_gap: int = 24) -> DataFrame:
    """Hourly PM2.5 of every city, short gaps filled."""
    return patterns.hourly_city_series(tables.observations(spark, tables_dir), max_gap)


HOURLY_CITY_SERIES_SQL = _READINGS + """
, h AS (SELECT city, date_trunc('hour', processed_timestamp) AS hour, avg(pm2_5_level) AS level, count(*) AS n
        FROM r WHERE city IS NOT NULL AND pm2_5_level IS NOT NULL GROUP BY ALL),
g AS (SELECT *, lead(level) OVER w AS next_level, date_diff('hour', hour, lead(hour) OVER w) AS gap
      FROM h WINDOW w AS (PARTITION BY city ORDER BY hour)),
f AS (SELECT *, unnest(CASE WHEN gap BETWEEN 2 AND 24 THEN range(gap) ELSE [0] END) AS step FROM g)
SELECT city, hour + to_hours(step) AS hour, CASE WHEN step = 0 THEN level ELSE level + (next_level - level) * step / gap END AS pm2_5_level,
  CASE WHEN step = 0 THEN n ELSE 0 END AS readings, step > 0 AS filled
FROM f
"""


def weekly_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typical week of every city, by weekday and local hour."""
    return patterns.weekly_pattern(tables.observations(spark, tables_dir))


WEEKLY_PATTERN_SQL = _READINGS + """
SELECT city, isodow(processed_timestamp)::INTEGER AS weekday, hour(processed_timestamp)::INTEGER AS hour, count(*) AS readings,
  count(pm2_5_level) AS known, avg(pm2_5_level) AS pm2_5_level,
  count(*) FILTER (WHERE pm2_5_level > 35) / nullif(count(pm2_5_level), 0) AS harmful_share, avg(temperature_c) AS temperature_c
FROM r WHERE city IS NOT NULL GROUP BY ALL
"""


def pm25_weather_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly PM2.5 goes with four weather measures, per country."""
    return patterns.pm25_weather_correlation(tables.observations(spark, tables_dir))


PM25_WEATHER_CORRELATION_SQL = _READINGS + """
, p AS (UNPIVOT (SELECT country, pm2_5_level, temperature_c, humidity_pct, pressure_hpa, wind_speed_ms
                 FROM r WHERE country IS NOT NULL AND country <> '')
        ON temperature_c, humidity_pct, pressure_hpa, wind_speed_ms INTO NAME measure VALUE level),
c AS (SELECT country, measure, count(*) AS pairs, CASE WHEN min(level) < max(level) AND min(pm2_5_level) < max(pm2_5_level)
        THEN corr(level, pm2_5_level) END AS correlation
      FROM p WHERE pm2_5_level IS NOT NULL GROUP BY ALL)
SELECT country, measure, coalesce(pairs, 0) AS pairs, correlation
FROM (SELECT DISTINCT country FROM r WHERE country IS NOT NULL AND country <> '')
CROSS JOIN (SELECT unnest(['temperature_c', 'humidity_pct', 'pressure_hpa', 'wind_speed_ms']) AS measure)
LEFT JOIN c USING (country, measure)
"""


def aqi_band_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the reported AQI value and the PM2.5 band disagree, per country."""
    return patterns.aqi_band_agreement(tables.observations(spark, tables_dir))


AQI_BAND_AGREEMENT_SQL = _READINGS + """
, b AS (SELECT country, CASE WHEN aqi BETWEEN 1 AND 5 AND pm2_5_level IS NOT NULL THEN least(aqi, 4) END AS a,
          CASE WHEN pm2_5_level < 12 THEN 1 WHEN pm2_5_level <= 35 THEN 2 WHEN pm2_5_level <= 55 THEN 3 ELSE 4 END AS p
        FROM r WHERE country IS NOT NULL AND country <> '')
SELECT country, count(*) AS readings, count(a) AS compared, count(*) FILTER (WHERE a > p) AS aqi_worse,
  count(*) FILTER (WHERE a < p) AS pm25_worse, count(*) FILTER (WHERE a <> p) AS disagreements,
  count(*) FILTER (WHERE a <> p) / nullif(count(a), 0) AS disagreement_share
FROM b GROUP BY country
"""


def link_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver reading with its entry in the list of polled places."""
    return silver.link_places(tables.bronze(spark, tables_dir), tables.read_locations(spark, tables_dir))


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field found in the archived envelopes, and when it was seen."""
    return payloads.payload_fields(tables.bronze(spark, tables_dir))
