"""Ingest jobs: replayed endpoint answers, pairing, bronze envelopes and the
hourly run that chains ingest, transform, load and reports.

The stored response tables stand for the two HTTP endpoints (current
weather in metric units, and air pollution; 10 s timeout each): one row per
request made, including timeouts, error statuses and retries.
:func:`poll_and_ingest` asks the live endpoints instead.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.time import LOCAL_ZONE, batch_local_time
from meteolake.operators import responses as R
from meteolake.operators.readings import empty_to_null
from meteolake.operators.reports import country_summary
from meteolake.plans.reports import publish_daily_reports
from meteolake.schemas import SILVER_COLUMNS
from meteolake.sources import bronze as bronze_io
from meteolake.sources import gold, history, http, tables
from meteolake.sources import silver as silver_io
from meteolake.sources.lake import work_folder


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places to poll, as listed, with a declared schema."""
    return tables.read_locations(spark, tables_dir)


def fetch_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and run, the usable weather body or NULL."""
    return R.fetch(tables.weather_responses(spark, tables_dir), "weather")


def fetch_pollution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and run, the usable air-pollution body or NULL."""
    return R.fetch(tables.pollution_responses(spark, tables_dir), "pollution")


def _chosen(spark, tables_dir):
    return R.choose(tables.weather_responses(spark, tables_dir), tables.pollution_responses(spark, tables_dir))


def pair_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and run: which endpoints answered and which failed."""
    return R.pair_status(_chosen(spark, tables_dir))


def endpoint_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and endpoint: how requests failed."""
    return R.failure_summary(tables.weather_responses(spark, tables_dir), tables.pollution_responses(spark, tables_dir))


def run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled run: how many listed places were polled and paired, and
    which endpoint failed for the rest."""
    return R.run_coverage(_chosen(spark, tables_dir), tables.read_locations(spark, tables_dir))


def build_envelope(spark: SparkSession, tables_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per paired location-run, the bronze envelope as JSON text."""
    pairs = R.paired_runs(_chosen(spark, tables_dir), tables.read_locations(spark, tables_dir))
    return pairs.select("location_id", "run_ts", R.envelope_text(zone).alias("envelope"))


def _bronze_rows(pairs: DataFrame, zone: str) -> DataFrame:
    """Bronze rows of paired runs; record_seq is the position of the
    location within its run, in location_id order. Positions are found on the
    keys alone, so no task sorts the bodies of a whole run."""
    seq = F.row_number().over(Window.partitionBy("batch_id").orderBy("location_id")).cast("bigint")
    positions = pairs.select("batch_id", "location_id", seq.alias("record_seq"))
    return pairs.join(positions, ["batch_id", "location_id"]).select(
        "record_seq",
        "batch_id",
        R.archive_file_name("run_ts").alias("file_name"),
        F.col("ingestion_ts").alias("arrived_at"),
        R.envelope_text(zone).alias("raw"),
    )


def ingest_bronze(spark: SparkSession, tables_dir: str, out_dir: str | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Pair both endpoints' stored answers per location-run into bronze
    envelopes; see :func:`archive_answers`."""
    locations = tables.read_locations(spark, tables_dir)
    root = out_dir or work_folder(spark, "ingest")
    return archive_answers(_chosen(spark, tables_dir), locations, root + "/bronze", root, zone)


def archive_answers(chosen: DataFrame, locations: DataFrame, archive: str, run_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Write the paired runs to ``run_dir`` once, then from them the envelopes
    to the bronze ``archive`` as JSON Lines, one folder per batch, and the
    skipped location-runs with the failing endpoint to ``run_dir``. Returns
    the written pairs (no endpoint key is ever part of the data)."""
    found = R.paired_runs(chosen, locations)
    found.write.mode("overwrite").parquet(run_dir + "/pairs")
    pairs = chosen.sparkSession.read.schema(found.schema).parquet(run_dir + "/pairs")
    bronze_io.write_bronze(_bronze_rows(pairs, zone), archive)
    R.skipped_runs(chosen, locations).write.mode("overwrite").parquet(run_dir + "/skipped")
    return pairs


def poll_and_ingest(
    locations: DataFrame, base_url: str, api_key: str | None, out_dir: str, run_ts=None, transport=http.get, zone: str = LOCAL_ZONE,
    more_params: tuple[str, ...] = (),
) -> DataFrame:
    """One live run: ask both endpoints about every location, keep the answers
    under ``out_dir``, and archive the pairs as bronze.

    Sent requests are recorded and the answers stored before anything reads
    them, so each place costs one request per endpoint, also when tasks are
    retried or the run is started again with the same ``run_ts``. A place that an endpoint fails for is skipped, the
    others go on. Without a key nothing is requested and a ValueError is raised.
    """
    if not api_key:
        raise ValueError("an API key is needed to poll the endpoints")
    run_ts = run_ts or datetime.now(timezone.utc).replace(microsecond=0)
    run_dir = f"{out_dir}/runs/{run_ts.astimezone(timezone.utc):%Y%m%dT%H%M%SZ}"
    answers = []
    for endpoint in http.ENDPOINTS:
        polled = http.fetch_endpoint(
            locations, endpoint, base_url, api_key, transport, run_ts, sent=run_dir + "/sent", more_params=more_params
        )
        polled.write.mode("overwrite").parquet(f"{run_dir}/{endpoint}")
        answers.append(locations.sparkSession.read.schema(polled.schema).parquet(f"{run_dir}/{endpoint}"))
    return archive_answers(R.choose(*answers), locations, out_dir + "/bronze", run_dir, zone)


def hourly_run(spark: SparkSession, tables_dir: str, run_ts=None, out_dir: str | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """One scheduled hour: ingest the run's answers to bronze, clean them to
    silver, load them into the history once, and publish the ranking and
    the country summary for the run's local date.

    ``run_ts`` defaults to the latest run in the weather answers. Stages run
    in order, each reading what the previous one wrote, and an error stops
    the later ones. Returns the run's country summary (no rows when nothing
    was paired or nothing survived cleaning).
    """
    weather = tables.weather_responses(spark, tables_dir)
    pollution = tables.pollution_responses(spark, tables_dir)
    if run_ts is None:
        run_ts = weather.agg(F.max("run_ts").alias("m")).first()["m"]
    root = out_dir or work_folder(spark, "hourly")
    empty = spark.createDataFrame([], gold.SUMMARY_SCHEMA).drop("report_date")
    if run_ts is None:
        return empty
    at_run = F.col("run_ts") == F.lit(run_ts)
    chosen = R.choose(weather.where(at_run), pollution.where(at_run))
    pairs = R.paired_runs(chosen, tables.read_locations(spark, tables_dir))
    bronze = R.dense_position(
        pairs.withColumn("raw", R.envelope_text(zone)), F.floor(F.col("location_id") / R.ID_RANGE), "location_id"
    ).select(
        "record_seq", "batch_id", R.archive_file_name("run_ts").alias("file_name"),
        F.col("ingestion_ts").alias("arrived_at"), "raw",
    )
    keys = spark.range(1).select(R.utc_batch_id(F.lit(run_ts)).alias("b"))
    keys = keys.select("b", batch_local_time("b", zone).alias("t")).first()
    date = (keys["t"].year, keys["t"].month, keys["t"].day)
    bronze_io.write_bronze(bronze, root + "/bronze")
    archived = bronze_io.read_bronze(spark, root + "/bronze").where(F.col("batch_id") == F.lit(keys["b"]))
    silver_io.publish(archived, root + "/silver", root + "/quarantine", zone)
    rows = silver_io.read_batch(spark, root + "/silver", date, keys["b"])
    if rows.isEmpty():
        return empty
    history.load_batches(empty_to_null(rows).select(*SILVER_COLUMNS, "batch_id"), root + "/history/table", root + "/history/ledger")
    publish_daily_reports(spark, root + "/silver", root + "/gold", date)
    return country_summary(rows.withColumn("country", F.when(F.col("country") != "", F.col("country"))))


def stale_locations(spark: SparkSession, tables_dir: str, min_runs: int = 3) -> DataFrame:
    """Listed places not paired in the last ``min_runs`` runs, or never."""
    return R.stale_locations(_chosen(spark, tables_dir), tables.read_locations(spark, tables_dir), min_runs)


def fill_failed_pollution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where only the pollution request failed, the air quality of the nearest place answered in that run."""
    return R.fill_failed_pollution(_chosen(spark, tables_dir), tables.read_locations(spark, tables_dir))


def country_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country that each place is listed under against the one its weather answers report."""
    return R.country_mismatches(
        tables.read_locations(spark, tables_dir),
        tables.read_table(spark, tables_dir, "location_countries"),
        tables.weather_responses(spark, tables_dir),
    )


COUNTRY_MISMATCHES_SQL = r"""
WITH e AS (SELECT location_id, nullif(upper(regexp_replace(country, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') AS expected_country
           FROM location_countries),
w AS (SELECT location_id, CASE WHEN coalesce(json_valid(body), false) THEN
        CASE WHEN json_type(body, '$.sys.country') = 'VARCHAR' THEN
          nullif(upper(regexp_replace(json_extract_string(body, '$.sys.country'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') END END AS code
      FROM weather_responses WHERE http_status = 200),
n AS (SELECT location_id, code, count(*) AS n FROM w WHERE code IS NOT NULL GROUP BY ALL),
r AS (SELECT n.location_id, arg_min(code, (-n, code)) AS reported_country, sum(n)::BIGINT AS answers,
        coalesce(sum(n) FILTER (WHERE code <> expected_country), 0)::BIGINT AS differ
      FROM n LEFT JOIN e USING (location_id) GROUP BY n.location_id)
SELECT l.location_id, expected_country, reported_country, coalesce(answers, 0) AS answers,
  CASE WHEN expected_country IS NOT NULL THEN coalesce(differ, 0) END AS mismatches
FROM locations l LEFT JOIN e USING (location_id) LEFT JOIN r USING (location_id)
"""


# A usable answer: status 200 and a body that is one JSON object with a key.
_USABLE = """(http_status = 200 AND CASE WHEN coalesce(json_valid(body), false)
  THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 ELSE false END)"""

_CHOSEN_SQL = f"""
WITH t AS (
  SELECT 'weather' AS endpoint, *, coalesce({_USABLE}, false) AS usable FROM weather_responses
  UNION ALL
  SELECT 'pollution' AS endpoint, *, coalesce({_USABLE}, false) AS usable FROM pollution_responses)
"""

FETCH_WEATHER_SQL = f"""
WITH t AS (SELECT *, coalesce({_USABLE}, false) AS usable FROM weather_responses)
SELECT location_id, run_ts,
  arg_max(body, (fetched_at, response_id)) FILTER (WHERE usable) AS weather_json,
  bool_or(usable) AS ok, count(*) AS attempts
FROM t GROUP BY location_id, run_ts
"""

FETCH_POLLUTION_SQL = FETCH_WEATHER_SQL.replace("weather_responses", "pollution_responses").replace(
    "AS weather_json", "AS pollution_json"
)

PAIR_RESPONSES_SQL = _CHOSEN_SQL + """
, k AS (SELECT location_id, run_ts,
          coalesce(bool_or(usable) FILTER (WHERE endpoint = 'weather'), false) AS weather_ok,
          coalesce(bool_or(usable) FILTER (WHERE endpoint = 'pollution'), false) AS pollution_ok
        FROM t GROUP BY location_id, run_ts)
SELECT location_id, run_ts, weather_ok, pollution_ok, weather_ok AND pollution_ok AS paired,
  CASE WHEN weather_ok AND pollution_ok THEN NULL WHEN pollution_ok THEN 'weather'
       WHEN weather_ok THEN 'pollution' ELSE 'both' END AS failed
FROM k
"""

ENDPOINT_FAILURE_SUMMARY_SQL = _CHOSEN_SQL + """
, r AS (SELECT location_id, endpoint, run_ts, count(*) AS requests,
          count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
          count(*) FILTER (WHERE http_status <> 200) AS http_errors,
          count(*) FILTER (WHERE http_status = 200 AND NOT usable) AS bad_bodies,
          count(*) FILTER (WHERE usable) AS usable
        FROM t GROUP BY location_id, endpoint, run_ts)
SELECT location_id, endpoint, sum(requests)::BIGINT AS requests, sum(timeouts)::BIGINT AS timeouts,
  sum(http_errors)::BIGINT AS http_errors, sum(bad_bodies)::BIGINT AS bad_bodies, sum(usable)::BIGINT AS usable,
  count(*) AS runs, count(*) FILTER (WHERE usable = 0) AS failed_runs, count(*) FILTER (WHERE requests > 1) AS retried_runs
FROM r GROUP BY location_id, endpoint
"""

_PER_KEY_SQL = _CHOSEN_SQL + """
, k AS (SELECT location_id, run_ts,
          coalesce(bool_or(usable) FILTER (WHERE endpoint = 'weather'), false) AS w,
          coalesce(bool_or(usable) FILTER (WHERE endpoint = 'pollution'), false) AS p,
          count(*) FILTER (WHERE endpoint = 'weather') AS wa,
          count(*) FILTER (WHERE endpoint = 'pollution') AS pa
        FROM t GROUP BY location_id, run_ts)
"""

RUN_COVERAGE_SQL = _PER_KEY_SQL + """
SELECT strftime(timezone('UTC', run_ts), '%Y%m%dT%H%M%SZ') AS batch_id, run_ts, count(*) AS locations,
  count(*) FILTER (WHERE w AND p) AS paired, count(*) FILTER (WHERE NOT w AND p) AS weather_failed,
  count(*) FILTER (WHERE w AND NOT p) AS pollution_failed, count(*) FILTER (WHERE NOT w AND NOT p) AS both_failed,
  count(*) FILTER (WHERE wa > 1 OR pa > 1) AS retried
FROM k WHERE location_id IN (SELECT location_id FROM locations) GROUP BY run_ts
"""

STALE_LOCATIONS_SQL = _PER_KEY_SQL + """
, runs AS (SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS n FROM (SELECT DISTINCT run_ts FROM k)),
last AS (SELECT location_id, max(n) AS last_n, max(run_ts) AS last_paired_run
         FROM k JOIN runs USING (run_ts) WHERE w AND p GROUP BY location_id),
total AS (SELECT max(n) AS m FROM runs)
SELECT l.location_id, l.name, last.last_paired_run,
  CAST((SELECT m FROM total) - last.last_n AS BIGINT) AS runs_since
FROM locations l LEFT JOIN last USING (location_id)
WHERE last.last_n IS NULL OR (SELECT m FROM total) - last.last_n >= 3
"""

# Compares every pair of places of a run.
FILL_FAILED_POLLUTION_SQL = _CHOSEN_SQL + """
, c AS (SELECT location_id, run_ts, coalesce(bool_or(usable) FILTER (WHERE endpoint = 'weather'), false) AS w,
          arg_max(body, (fetched_at, response_id)) FILTER (WHERE endpoint = 'pollution' AND usable) AS body
        FROM t GROUP BY location_id, run_ts),
a AS (SELECT c.*, radians(lat) AS lat, radians(lon) AS lon, CASE WHEN json_type(body, '$.list[0].components.pm2_5') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
          THEN CAST(json_extract(body, '$.list[0].components.pm2_5') AS DOUBLE) END AS pm,
        CASE WHEN json_type(body, '$.list[0].main.aqi') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.list[0].main.aqi') AS INTEGER) END AS aqi
      FROM c JOIN locations USING (location_id) WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
p AS (SELECT f.location_id, f.run_ts, d.location_id AS donor_id, d.aqi, d.pm, round(2 * 6371 * asin(sqrt(least(1,
        pow(sin((d.lat - f.lat) / 2), 2) + cos(f.lat) * cos(d.lat) * pow(sin((d.lon - f.lon) / 2), 2)))), 3) AS km
      FROM a AS f LEFT JOIN a AS d ON f.run_ts = d.run_ts AND d.pm IS NOT NULL WHERE f.w AND f.body IS NULL)
SELECT DISTINCT ON (location_id, run_ts) location_id, run_ts, donor_id, km AS distance_km, aqi, pm AS pm2_5_level
FROM p ORDER BY location_id, run_ts, km, donor_id
"""
