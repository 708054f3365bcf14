"""Daily gold reports and serving jobs over the silver history.

The daily job works on one batch: the largest batch id of the newest local
date. That batch is resolved first with a four-column aggregate, and the
scan is then filtered on literals, so a date-partitioned history prunes to
one partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.text import null_tokens as null_tokens_col
from meteolake.operators import history as H
from meteolake.operators.readings import (
    DATE_KEYS,
    batch_rows,
    distinct_readings,
    empty_to_null,
    known,
    newest_batch,
    newest_batches_of_day,
)
from meteolake.operators.reports import (
    LABELS,
    country_summary as summarise,
    daily_reports,
    enrich_labels,
    pollution_ranking as rank_pollution,
)
from meteolake.schemas import OBSERVATIONS, RANKING_COLUMNS, SILVER_COLUMNS, SUMMARY_MEASURES
from meteolake.sources import gold, history, tables
from meteolake.sources.lake import staged, work_folder


def _empty(spark: SparkSession, columns_of: DataFrame) -> DataFrame:
    return spark.createDataFrame([], columns_of.schema)


def newest_batch_rows(obs: DataFrame, columns=None) -> DataFrame:
    """Distinct readings of the largest batch of the newest local date
    (no rows for an empty history)."""
    newest = newest_batch(obs)
    if newest is None:
        return distinct_readings(obs.limit(0), columns)
    year, month, day, batch_id = newest
    return distinct_readings(batch_rows(obs, batch_id, (year, month, day)), columns)


def _report_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("country", H.country_for_report())


# --- daily reports -------------------------------------------------------


def _publish_newest(spark, obs, report: DataFrame, root: str, schema) -> DataFrame:
    """Write a report of the newest batch under its local date and read it back."""
    date, _ = newest_batches_of_day(obs, 1)
    if date is None:
        return report
    report_date = "%04d-%02d-%02d" % date
    gold.write_report(report, root, report_date)
    back = gold.read_report(spark, root, schema).where(F.col("report_date") == F.lit(report_date).cast("date"))
    return back.select(report.columns)


def pollution_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the top five PM2.5 readings of the newest batch, with their labels."""
    obs = tables.observations(spark, tables_dir)
    cols = ["city", "country", "pm2_5_level", "co_level", "no2_level", "o3_level", "temperature_c"]
    report = rank_pollution(_report_rows(newest_batch_rows(obs, cols)))
    return _publish_newest(spark, obs, report, out_dir or work_folder(spark, "ranking"), gold.RANKING_SCHEMA)


_NEWEST = """
WITH nb AS (SELECT batch_id FROM observations ORDER BY year DESC, month DESC, day DESC, batch_id DESC LIMIT 1),
b AS (SELECT DISTINCT ON (batch_id, record_seq) record_seq, batch_id, city,
        CASE WHEN country = '' THEN NULL ELSE country END AS country,
        CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
        CASE WHEN isnan(pm2_5_level) THEN NULL ELSE pm2_5_level END AS pm2_5_level,
        CASE WHEN isnan(pm10_level) THEN NULL ELSE pm10_level END AS pm10_level,
        CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
        CASE WHEN isnan(co_level) THEN NULL ELSE co_level END AS co_level,
        CASE WHEN isnan(no2_level) THEN NULL ELSE no2_level END AS no2_level,
        CASE WHEN isnan(o3_level) THEN NULL ELSE o3_level END AS o3_level
      FROM observations WHERE batch_id = (SELECT batch_id FROM nb))
"""


def _band_sql(col: str, bands, top: str) -> str:
    parts = [f"WHEN {col} IS NULL THEN 'Desconocido'"]
    for bound, inclusive, label in bands:
        parts.append(f"WHEN {col} {'<=' if inclusive else '<'} {bound} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{top}' END"


def _labels_sql() -> dict:
    from meteolake.functions import bands as B

    return {
        "weather_label": _band_sql("temperature_c", B.TEMPERATURE_BANDS, B.TEMPERATURE_TOP),
        "pm25_label": _band_sql("pm2_5_level", B.PM25_BANDS, B.PM25_TOP),
        "co_label": _band_sql("co_level", B.CO_BANDS, B.CO_TOP),
        "no2_label": _band_sql("no2_level", B.NO2_BANDS, B.NO2_TOP),
        "o3_label": _band_sql("o3_level", B.O3_BANDS, B.O3_TOP),
    }


_L = _labels_sql()
_RANK_ORDER_SQL = "pm2_5_level DESC NULLS LAST, city ASC NULLS LAST, batch_id, record_seq"

POLLUTION_RANKING_SQL = _NEWEST + f"""
SELECT city, country, pm2_5_level, {_L['pm25_label']} AS pm25_label, co_level, {_L['co_label']} AS co_label,
       no2_level, {_L['no2_label']} AS no2_label, o3_level, {_L['o3_label']} AS o3_label,
       temperature_c, {_L['weather_label']} AS weather_label,
       CAST(row_number() OVER (ORDER BY {_RANK_ORDER_SQL}) AS INTEGER) AS rank
FROM b ORDER BY {_RANK_ORDER_SQL} LIMIT 5
"""


def country_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish per-country rounded means of the newest batch, numbered by country."""
    obs = tables.observations(spark, tables_dir)
    report = summarise(_report_rows(newest_batch_rows(obs, ["country", *SUMMARY_MEASURES])))
    return _publish_newest(spark, obs, report, out_dir or work_folder(spark, "summary"), gold.SUMMARY_SCHEMA)


_ROUNDED = ", ".join(f"round_even(avg({m}) * 100, 0) / 100 + 0.0 AS {m}" for m in SUMMARY_MEASURES)

COUNTRY_SUMMARY_SQL = _NEWEST + f"""
SELECT CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS row_index, country, {_ROUNDED}
FROM b WHERE country IS NOT NULL GROUP BY country
"""


def summary_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first five rows of the daily country summary."""
    return country_summary(spark, tables_dir).where(F.col("row_index") < n)


SUMMARY_PREVIEW_SQL = f"SELECT * FROM ({COUNTRY_SUMMARY_SQL}) WHERE row_index < 5"


def read_silver_day(spark: SparkSession, tables_dir: str, date=None) -> DataFrame:
    """Rows of the newest batch of one local date (default: the newest date)."""
    obs = tables.observations(spark, tables_dir)
    if date is None:
        newest = newest_batch(obs)
        if newest is None:
            return _empty(spark, obs)
        date = newest[:3]
    year, month, day = date
    day_rows = obs.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
    top = day_rows.agg(F.max("batch_id").alias("b")).first()["b"]
    if top is None:
        return _empty(spark, obs)
    return distinct_readings(batch_rows(obs, top, (year, month, day))).select(*OBSERVATIONS.fieldNames())


READ_SILVER_DAY_SQL = """
WITH nb AS (SELECT batch_id FROM observations ORDER BY year DESC, month DESC, day DESC, batch_id DESC LIMIT 1)
SELECT DISTINCT ON (batch_id, record_seq) * FROM observations WHERE batch_id = (SELECT batch_id FROM nb)
"""


def ranking_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of the newest batch, labelled, in ranking column order."""
    obs = tables.observations(spark, tables_dir)
    rows = newest_batch_rows(obs, ["city", "country", "pm2_5_level", "co_level", "no2_level", "o3_level", "temperature_c"])
    rows = rows.withColumns({m: known(m) for m in ("pm2_5_level", "co_level", "no2_level", "o3_level", "temperature_c")})
    return enrich_labels(rows).select(*RANKING_COLUMNS, "batch_id", "record_seq")


RANKING_COLUMNS_SQL = (
    _NEWEST.replace("CASE WHEN country = '' THEN NULL ELSE country END AS country", "country")
    + f"""
SELECT city, country, pm2_5_level, {_L['pm25_label']} AS pm25_label, co_level, {_L['co_label']} AS co_label,
       no2_level, {_L['no2_label']} AS no2_label, o3_level, {_L['o3_label']} AS o3_label,
       temperature_c, {_L['weather_label']} AS weather_label, batch_id, record_seq
FROM b
"""
)


def backfill_daily_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The country summary of every local date, each from that date's newest
    batch, published one partition per report date."""
    obs = tables.observations(spark, tables_dir)
    rows = distinct_readings(obs, [*DATE_KEYS, "city", "country", *SUMMARY_MEASURES])
    _, out = daily_reports(rows)
    root = out_dir or work_folder(spark, "daily_reports")
    gold.write_reports(out, root + "/summary")
    back = gold.read_report(spark, root + "/summary", gold.SUMMARY_SCHEMA)
    return back.select("report_date", "row_index", "country", *SUMMARY_MEASURES)


BACKFILL_DAILY_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT ON (batch_id, record_seq) * FROM observations),
nb AS (SELECT year, month, day, max(batch_id) AS batch_id FROM r GROUP BY year, month, day),
b AS (SELECT r.* FROM r JOIN nb USING (year, month, day, batch_id) WHERE country IS NOT NULL AND country <> '')
SELECT make_date(year, month, day) AS report_date,
  CAST(row_number() OVER (PARTITION BY year, month, day ORDER BY country) - 1 AS INTEGER) AS row_index, country,
""" + ", ".join(
    f"round_even(avg(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) * 100, 0) / 100 + 0.0 AS {m}"
    for m in SUMMARY_MEASURES
) + """
FROM b GROUP BY year, month, day, country
"""


# --- labels --------------------------------------------------------------


def _label_job(name: str):
    source, fn = LABELS[name]

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        rows = distinct_readings(tables.observations(spark, tables_dir), [source])
        return rows.select("batch_id", "record_seq", source, fn(source).alias(name))

    job.__name__ = name
    job.__doc__ = f"Each distinct reading with its {name.replace('_', ' ')}."
    return job


pm25_label = _label_job("pm25_label")
weather_label = _label_job("weather_label")
co_label = _label_job("co_label")
no2_label = _label_job("no2_label")
o3_label = _label_job("o3_label")


def _label_sql(name: str) -> str:
    source = LABELS[name][0]
    expr = _L[name].replace(f"{source} IS NULL", f"({source} IS NULL OR isnan({source}))")
    return f"""SELECT DISTINCT ON (batch_id, record_seq) batch_id, record_seq, {source}, {expr} AS {name}
FROM observations"""


PM25_LABEL_SQL = _label_sql("pm25_label")
WEATHER_LABEL_SQL = _label_sql("weather_label")
CO_LABEL_SQL = _label_sql("co_label")
NO2_LABEL_SQL = _label_sql("no2_label")
O3_LABEL_SQL = _label_sql("o3_label")


def enrich_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reading with all five band labels."""
    cols = ["city", "country", "temperature_c", "pm2_5_level", "co_level", "no2_level", "o3_level"]
    rows = distinct_readings(tables.observations(spark, tables_dir), cols)
    return enrich_labels(rows).select("batch_id", "record_seq", *cols, *LABELS.keys())


ENRICH_LABELS_SQL = "SELECT DISTINCT ON (batch_id, record_seq) batch_id, record_seq, city, country, " \
    "temperature_c, pm2_5_level, co_level, no2_level, o3_level, " + ", ".join(
        _L[n].replace(f"{LABELS[n][0]} IS NULL", f"({LABELS[n][0]} IS NULL OR isnan({LABELS[n][0]}))") + f" AS {n}"
        for n in LABELS
    ) + " FROM observations"


def null_tokens(spark: SparkSession, tables_dir: str, tokens=("",)) -> DataFrame:
    """Silver text with missing-value tokens turned into NULL (default: '')."""
    rows = distinct_readings(tables.observations(spark, tables_dir), ["city", "country", "weather_desc"])
    return rows.select(
        "batch_id", "record_seq",
        *[null_tokens_col(c, tokens).alias(c) for c in ("city", "country", "weather_desc")],
    )


NULL_TOKENS_SQL = """SELECT DISTINCT ON (batch_id, record_seq) batch_id, record_seq, nullif(city, '') AS city,
  nullif(country, '') AS country, nullif(weather_desc, '') AS weather_desc FROM observations"""


# --- loads ---------------------------------------------------------------

_HISTORY_COLUMNS = [*SILVER_COLUMNS, "batch_id"]


def load_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Load the newest batch of the newest local date into the history table.

    Rows repeated by an earlier double load count once; empty text becomes
    NULL. The batch is written in one job and recorded in the load ledger;
    the returned rows are those loaded (none when there is no batch)."""
    obs = tables.observations(spark, tables_dir)
    rows = empty_to_null(newest_batch_rows(obs, SILVER_COLUMNS)).select(*_HISTORY_COLUMNS)
    root = history_dir or work_folder(spark, "history")
    if rows.isEmpty():
        return rows
    ledger = history.load_batches(rows, root + "/table", root + "/ledger")
    loaded_ids = [r["batch_id"] for r in ledger.select("batch_id").collect()]
    return history.read_history(spark, root + "/table").where(F.col("batch_id").isin(loaded_ids))


LOAD_HISTORY_SQL = """
WITH nb AS (SELECT batch_id FROM observations ORDER BY year DESC, month DESC, day DESC, batch_id DESC LIMIT 1)
SELECT nullif(city, '') AS city, nullif(country, '') AS country, temperature_c, feels_like_c, humidity_pct,
  pressure_hpa, wind_speed_ms, nullif(weather_desc, '') AS weather_desc, aqi, co_level, no2_level, o3_level,
  pm2_5_level, pm10_level, processed_timestamp, batch_id
FROM (SELECT DISTINCT ON (batch_id, record_seq) * FROM observations WHERE batch_id = (SELECT batch_id FROM nb))
"""


def pending_batches(obs: DataFrame, load_log: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Distinct history rows of batches with no successful load yet."""
    done = load_log.where(F.col("outcome") == F.lit("ok")).select("batch_id")
    if ledger is not None:
        done = done.unionByName(ledger.where(F.col("outcome") == F.lit("ok")).select("batch_id"))
    rows = distinct_readings(obs.join(done, "batch_id", "left_anti"), SILVER_COLUMNS)
    return empty_to_null(rows).select(*_HISTORY_COLUMNS)


def resume_loads(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Load every silver batch that has no successful load yet, once each.

    Batches are loaded one after another, the oldest first, and each is in the
    ledger before the next one starts. Those already loaded by the load log or
    by an earlier run of this job (its ledger) are skipped: a run that was
    stopped goes on where it ended, and one after success loads nothing."""
    obs = tables.observations(spark, tables_dir)
    root = history_dir or work_folder(spark, "history")
    ledger = history.read_ledger(spark, root + "/ledger")
    rows = pending_batches(obs, tables.load_log(spark, tables_dir), ledger)
    with staged(rows, "pending", ["batch_id"]) as pending:
        ids = [r["batch_id"] for r in pending.select("batch_id").distinct().orderBy("batch_id").collect()]
        for batch_id in ids:
            history.load_batches(pending.where(F.col("batch_id") == F.lit(batch_id)), root + "/table", root + "/ledger")
    return history.read_history(spark, root + "/table").where(F.col("batch_id").isin(ids))


RESUME_LOADS_SQL = """
SELECT nullif(city, '') AS city, nullif(country, '') AS country, temperature_c, feels_like_c, humidity_pct,
  pressure_hpa, wind_speed_ms, nullif(weather_desc, '') AS weather_desc, aqi, co_level, no2_level, o3_level,
  pm2_5_level, pm10_level, processed_timestamp, batch_id
FROM (SELECT DISTINCT ON (batch_id, record_seq) * FROM observations)
WHERE batch_id NOT IN (SELECT batch_id FROM load_log WHERE outcome = 'ok')
"""


def merge_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Upsert silver into a history table keyed by (batch_id, record_seq).

    Each batch's partition is replaced by its distinct rows, so merging the
    same input again changes nothing and a changed batch replaces its rows.
    """
    from meteolake.sources.lake import replace_partitions

    obs = tables.observations(spark, tables_dir)
    rows = distinct_readings(obs, SILVER_COLUMNS).select("batch_id", "record_seq", *SILVER_COLUMNS)
    root = history_dir or work_folder(spark, "merged_history")
    replace_partitions(rows, root, ["batch_id"])
    back = spark.read.schema(rows.schema).parquet(root)
    return back.select("batch_id", "record_seq", *SILVER_COLUMNS)


MERGE_HISTORY_SQL = """SELECT DISTINCT ON (batch_id, record_seq) batch_id, record_seq, city, country, temperature_c,
  feels_like_c, humidity_pct, pressure_hpa, wind_speed_ms, weather_desc, aqi, co_level, no2_level, o3_level,
  pm2_5_level, pm10_level, processed_timestamp FROM observations"""


def append_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None, batches: int = 2) -> DataFrame:
    """Append the ``batches`` largest batch ids, oldest first, one load per
    batch, to an initially absent history table; return its content."""
    obs = tables.observations(spark, tables_dir)
    ids = [r["batch_id"] for r in obs.select("batch_id").distinct().orderBy(F.col("batch_id").desc()).limit(batches).collect()]
    root = history_dir or work_folder(spark, "appended_history")
    for batch_id in sorted(ids):
        rows = distinct_readings(obs.where(F.col("batch_id") == batch_id), SILVER_COLUMNS)
        history.load_batches(rows.select(*_HISTORY_COLUMNS), root + "/table", root + "/ledger")
    return history.read_history(spark, root + "/table").select(*_HISTORY_COLUMNS)


APPEND_HISTORY_SQL = """
WITH ids AS (SELECT DISTINCT batch_id FROM observations ORDER BY batch_id DESC LIMIT 2)
SELECT DISTINCT ON (batch_id, record_seq) city, country, temperature_c, feels_like_c, humidity_pct, pressure_hpa,
  wind_speed_ms, weather_desc, aqi, co_level, no2_level, o3_level, pm2_5_level, pm10_level, processed_timestamp,
  batch_id FROM observations WHERE batch_id IN (SELECT batch_id FROM ids)
"""


def _report_twice(spark, tables_dir, out_dir, name, build, schema):
    obs = tables.observations(spark, tables_dir)
    date, ids = newest_batches_of_day(obs, 2)
    root = out_dir or work_folder(spark, name)
    if not ids:
        return spark.createDataFrame([], schema)
    for batch_id in ids:
        rows = _report_rows(distinct_readings(batch_rows(obs, batch_id, date)))
        gold.write_report(build(rows), root, "%04d-%02d-%02d" % date)
    return gold.read_report(spark, root, schema)


def write_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the ranking of the newest date's second-newest batch, then its
    newest, under the same report date; the later run replaces the earlier."""
    back = _report_twice(spark, tables_dir, out_dir, "ranking", rank_pollution, gold.RANKING_SCHEMA)
    return back.select("report_date", "rank", *RANKING_COLUMNS)


WRITE_RANKING_SQL = _NEWEST + f"""
SELECT (SELECT make_date(year, month, day) FROM observations WHERE batch_id = (SELECT batch_id FROM nb) LIMIT 1)
         AS report_date,
       CAST(row_number() OVER (ORDER BY {_RANK_ORDER_SQL}) AS INTEGER) AS rank,
       city, country, pm2_5_level, {_L['pm25_label']} AS pm25_label, co_level, {_L['co_label']} AS co_label,
       no2_level, {_L['no2_label']} AS no2_label, o3_level, {_L['o3_label']} AS o3_label,
       temperature_c, {_L['weather_label']} AS weather_label
FROM b ORDER BY {_RANK_ORDER_SQL} LIMIT 5
"""


def write_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`write_ranking`, for the country summary."""
    back = _report_twice(spark, tables_dir, out_dir, "summary", summarise, gold.SUMMARY_SCHEMA)
    return back.select("report_date", "row_index", "country", *SUMMARY_MEASURES)


WRITE_SUMMARY_SQL = _NEWEST + f"""
SELECT (SELECT make_date(year, month, day) FROM observations WHERE batch_id = (SELECT batch_id FROM nb) LIMIT 1)
         AS report_date,
       CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS row_index, country, {_ROUNDED}
FROM b WHERE country IS NOT NULL GROUP BY country
"""


# --- the same steps over a silver lake -----------------------------------


def load_silver_day(spark: SparkSession, silver_root: str, history_dir: str, date=None) -> DataFrame:
    """Load the newest silver batch of a local date (default: the newest)
    from a silver lake into the history table, once, with a ledger row.
    Returns the ledger rows written (none when the date has no batch)."""
    from meteolake.sources import silver as silver_io

    rows = silver_io.read_day(spark, silver_root, date)
    if rows.isEmpty():
        return spark.createDataFrame([], history.LEDGER_SCHEMA)
    loaded = empty_to_null(rows).select(*_HISTORY_COLUMNS)
    return history.load_batches(loaded, history_dir + "/table", history_dir + "/ledger")


def publish_daily_reports(spark: SparkSession, silver_root: str, gold_root: str, date=None):
    """Write the pollution ranking and the country summary of a local date
    (default: the newest) from that date's newest silver batch, replacing
    the date's earlier reports. Returns the report date, or None."""
    from meteolake.sources import silver as silver_io

    rows = silver_io.read_day(spark, silver_root, date)
    first = rows.select("year", "month", "day").first()
    if first is None:
        return None
    report_date = "%04d-%02d-%02d" % (first["year"], first["month"], first["day"])
    report_rows = _report_rows(rows)
    gold.write_report(rank_pollution(report_rows), gold_root + "/ranking", report_date)
    gold.write_report(summarise(report_rows), gold_root + "/summary", report_date)
    return report_date
