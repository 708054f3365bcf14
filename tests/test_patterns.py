"""Patterns in the history against plain SQL, and on small made-up tables."""

import json
import math
import statistics

import pytest
from pyspark.sql import functions as F

from meteolake.operators import medians, patterns, payloads
from meteolake.plans import ingest
from meteolake.plans import patterns as P
from meteolake.schemas import OBSERVATIONS
from tests.conftest import assert_same_rows, spark_rows, tables_dir

CASES = [
    (P.unusual_readings, P.UNUSUAL_READINGS_SQL),
    (P.hourly_city_series, P.HOURLY_CITY_SERIES_SQL),
    (P.weekly_pattern, P.WEEKLY_PATTERN_SQL),
    (P.pm25_weather_correlation, P.PM25_WEATHER_CORRELATION_SQL),
    (P.aqi_band_agreement, P.AQI_BAND_AGREEMENT_SQL),
    (ingest.country_mismatches, ingest.COUNTRY_MISMATCHES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql, dataset):
    got = job(spark, tables_dir(dataset))
    cols, expected = duck(sql, tables_dir(dataset))
    assert got.columns == cols
    assert_same_rows(spark_rows(got), expected)


def readings(spark, rows, columns):
    empty = spark.createDataFrame([], OBSERVATIONS)
    rows = [("20260101T000000Z", i, *row) for i, row in enumerate(rows)]
    given = spark.createDataFrame(rows, empty.select("batch_id", "record_seq", *columns).schema)
    return empty.unionByName(given, allowMissingColumns=True)


def test_medians_of_large_and_small_groups(spark, monkeypatch):
    monkeypatch.setattr(medians, "ACCURACY", 50)  # leaves most values of the large groups uncounted
    values = {"large": [(i * 7919) % 10007 / 7 for i in range(5000)], "even": [3.0, 1.0, 2.0, 10.0], "one": [5.0],
              "equal": [2.5] * 2000 + [9.0], "halves": [1.0] * 1000 + [2.0] * 1000, "ends": [-math.inf, 1.0, math.inf]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double").repartition(5)
    found = {r["g"]: r["median"] for r in medians.exact_medians(rows, "g", "v").collect()}
    assert found == {g: statistics.median(vs) for g, vs in values.items()}


def test_gaps_are_filled_up_to_the_limit(spark):
    from datetime import datetime

    at = lambda day, hour, minute=0: datetime(2026, 1, day, hour, minute)
    rows = [("A", at(1, 0), 10.0), ("A", at(1, 0, 59), 20.0), ("A", at(1, 3), 30.0), ("A", at(1, 4), float("nan")),
            ("A", at(1, 8), 0.0), ("B", at(1, 0), 1.0), (None, at(1, 1), 1.0)]
    obs = readings(spark, rows, ["city", "processed_timestamp", "pm2_5_level"])
    found = [tuple(r) for r in patterns.hourly_city_series(obs, max_gap=3).orderBy("city", "hour").collect()]
    assert found == [("A", at(1, 0), 15.0, 2, False), ("A", at(1, 1), 20.0, 0, True), ("A", at(1, 2), 25.0, 0, True),
                     ("A", at(1, 3), 30.0, 1, False), ("A", at(1, 8), 0.0, 1, False), ("B", at(1, 0), 1.0, 1, False)]


def test_correlation_without_enough_values(spark):
    rows = [("CL", 1.0, 2.0), ("CL", 2.0, 4.0), ("CL", 3.0, None), ("PE", 1.0, 1.0), ("AR", 1.0, 5.0), ("AR", 2.0, 5.0)]
    obs = readings(spark, rows, ["country", "pm2_5_level", "temperature_c"])
    found = {r["country"]: (r["pairs"], r["correlation"]) for r in patterns.pm25_weather_correlation(obs, ("temperature_c",)).collect()}
    assert found == {"CL": (2, pytest.approx(1.0)), "PE": (1, None), "AR": (2, None)}


def test_fields_at_any_depth(spark):
    deep = {"leaf": True}
    for _ in range(200):
        deep = {"d": [deep]}
    lines = [
        ("b1", '{"a": 1, "a": {"x": [1, "s", null, {"y": 1.5}]}, "e": [], "o": {}}'),
        ("b2", '{"a": {"x": [2, 3]}, " A ": false}'),
        ("b0", "[1]"), ("b0", '{"a": 1} x'), ("b0", '{"a": NaN}'), ("b3", json.dumps(deep)),
    ]
    bronze = spark.createDataFrame(lines, "batch_id string, raw string").repartition(3)
    found = {(r["path"], r["kind"]): tuple(r)[2:] for r in payloads.payload_fields(bronze).collect()}
    below = {key: value for key, value in found.items() if key[0][0] != "d"}
    assert below == {
        ("a", "object"): (2, "b1", "b2"), ("a.x", "array"): (2, "b1", "b2"), ("a.x[]", "number"): (2, "b1", "b2"),
        ("a.x[]", "string"): (1, "b1", "b1"), ("a.x[]", "null"): (1, "b1", "b1"), ("a.x[]", "object"): (1, "b1", "b1"),
        ("a.x[].y", "number"): (1, "b1", "b1"), ("e", "array"): (1, "b1", "b1"), ("o", "object"): (1, "b1", "b1"),
        (" A ", "boolean"): (1, "b2", "b2"),
    }
    assert found["d[]" + ".d[]" * 199 + ".leaf", "boolean"] == (1, "b3", "b3")


def test_fields_of_the_stored_archive(spark):
    bronze = P.tables.bronze(spark, tables_dir("odd"))
    counts, seen = {}, bronze.select("batch_id", "raw").collect()
    for row in seen:
        try:
            value = json.loads(row["raw"])
        except ValueError:
            continue
        for path in value if isinstance(value, dict) else ():
            counts[path] = counts.get(path, 0) + 1
    found = P.payload_fields(spark, tables_dir("odd")).where(~F.col("path").rlike(r"[.\[]"))
    assert {r["path"]: r["n"] for r in found.groupBy("path").agg(F.sum("envelopes").alias("n")).collect()} == counts
