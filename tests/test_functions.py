"""Scalar rules: cleaning of a two-row dirty frame, band edges, rounding,
text cleaning and JSON shape tests, on small rows built here."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meteolake.functions import bands, json as J, numeric, text, time as T
from meteolake.operators import quality as Q


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_cleaning_types_and_normalises(spark):
    # Made-up readings: padded text, numbers as text, a missing and a blank country.
    rows = [
        (7, "b9", "\tPuerto Azul ", "-3.25", "41.5", "bad", None, "LIGHT snow ", "2026-02-03 04:05:06"),
        (8, "b9", "Vado", "31", None, "2.75", " ", "mist", "2026-02-03 04:05:06"),
        (9, "b9", "Vado Sur", "n/a", "50", "1", "PE", "fog", "2026-02-03 04:05:06"),
    ]
    schema = ("record_seq long, batch_id string, city string, temperature_c string, humidity_pct string, "
              "wind_speed_ms string, country string, weather_desc string, processed_timestamp string")
    df = spark.createDataFrame(rows, schema).withColumn(
        "processed_timestamp", T.parse_local_timestamp("processed_timestamp")
    )
    out = {r["record_seq"]: r for r in Q.clean_observations(df).collect()}
    assert sorted(out) == [7, 8]
    assert (out[7]["city"], out[7]["country"], out[8]["country"]) == ("Puerto Azul", "Unknown", "")
    assert (out[7]["temperature_c"], out[7]["humidity_pct"], out[7]["wind_speed_ms"]) == (-3.25, 41.5, None)
    assert (out[7]["weather_desc"], out[8]["weather_desc"]) == ("Light snow", "Mist")
    assert out[8]["processed_timestamp"] == datetime(2026, 2, 3, 4, 5, 6)


def test_dedup_before_validation(spark):
    # Made-up readings. Same key: an invalid first row and a valid second row are both lost.
    rows = [(1, "b", " Lima", "99", "2026-01-01 00:00:00"), (2, "b", "Lima", "20", "2026-01-01 00:00:00"),
            (3, "b", "LIMA", "20", "2026-01-01 00:00:00"), (4, "b", None, "10", "2026-01-01 00:00:00"),
            (5, "b", None, "11", "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "record_seq long, batch_id string, city string, temperature_c string, ts string")
    df = df.withColumn("processed_timestamp", T.parse_local_timestamp("ts")).drop("ts")
    kept = sorted(r["record_seq"] for r in Q.clean_observations(df).collect())
    assert kept == [3, 4]


@pytest.mark.parametrize(
    "fn,value,label",
    [
        (bands.pm25_label, -1.0, "Buena"), (bands.pm25_label, 11.99, "Buena"), (bands.pm25_label, 12.0, "Moderada"),
        (bands.pm25_label, 35.0, "Moderada"), (bands.pm25_label, 35.01, "Dañina"), (bands.pm25_label, 55.0, "Dañina"),
        (bands.pm25_label, 55.01, "Peligrosa"), (bands.pm25_label, None, "Desconocido"),
        (bands.pm25_label, float("nan"), "Desconocido"),
        (bands.co_label, 4399.99, "Buena"), (bands.co_label, 4400.0, "Moderada"), (bands.co_label, 9400.0, "Moderada"),
        (bands.co_label, 9400.01, "Dañina"), (bands.co_label, 12400.0, "Dañina"), (bands.co_label, 12400.01, "Peligrosa"),
        (bands.no2_label, 39.99, "Buena"), (bands.no2_label, 40.0, "Moderada"), (bands.no2_label, 90.0, "Moderada"),
        (bands.no2_label, 90.01, "Dañina"), (bands.no2_label, 120.0, "Dañina"), (bands.no2_label, 120.01, "Peligrosa"),
        (bands.o3_label, 59.99, "Buena"), (bands.o3_label, 60.0, "Moderada"), (bands.o3_label, 120.0, "Moderada"),
        (bands.o3_label, 120.01, "Dañina"), (bands.o3_label, 180.0, "Dañina"), (bands.o3_label, 180.01, "Peligrosa"),
        (bands.weather_label, 9.99, "Frío"), (bands.weather_label, 10.0, "Fresco"), (bands.weather_label, 19.99, "Fresco"),
        (bands.weather_label, 20.0, "Agradable"), (bands.weather_label, 29.99, "Agradable"),
        (bands.weather_label, 30.0, "Caluroso"), (bands.weather_label, None, "Desconocido"),
    ],
)
def test_band_edges(spark, fn, value, label):
    assert one(spark, fn, value, "double") == label


@pytest.mark.parametrize("x,expected", [(0.125, 0.12), (0.545, 0.55), (1.015, 1.01), (2.5e-3, 0.0), (-0.001, 0.0), (None, None)])
def test_round_half_even(spark, x, expected):
    got = one(spark, numeric.round_half_even, x, "double")
    assert got == expected
    if got == 0.0:
        assert math.copysign(1.0, got) == 1.0


@pytest.mark.parametrize(
    "raw,expected",
    [("15.5", 15.5), (" 80 ", 80.0), ("-1e2", -100.0), ("80.0", 80.0), (".5", 0.5), (" 12 ", 12.0),
     ("bad", None), ("", None), ("NaN", None), ("inf", None), ("Infinity", None), ("1d", None), ("0x10", None),
     ("true", None), ("1e400", None), (None, None)],
)
def test_coerce_numeric(spark, raw, expected):
    assert one(spark, numeric.coerce_numeric, raw) == expected


def test_coerce_integral(spark):
    assert one(spark, numeric.coerce_integral, "3") == 3
    assert one(spark, numeric.coerce_integral, "3.0") == 3
    assert one(spark, numeric.coerce_integral, "3.5") is None


@pytest.mark.parametrize(
    "raw,expected",
    [("  Lima\t", "Lima"), (" Lima　", "Lima"), ("\x1cLima\n", "Lima"), ("La  Paz", "La  Paz"),
     ("   ", ""), (None, None)],
)
def test_strip_text(spark, raw, expected):
    assert one(spark, text.strip_text, raw) == expected


@pytest.mark.parametrize("raw,expected", [("heavy rain", "Heavy rain"), ("Light Rain", "Light rain"), ("", ""), (None, None), ("éCLAIR", "Éclair")])
def test_capitalize(spark, raw, expected):
    assert one(spark, text.capitalize, raw) == expected


def test_fill_default_and_null_tokens(spark):
    assert one(spark, lambda c: text.fill_default(c), None) == "Unknown"
    assert one(spark, lambda c: text.fill_default(c), "  ") == "  "
    assert one(spark, lambda c: text.null_tokens(c), "") is None
    assert one(spark, lambda c: text.null_tokens(c), "NA") == "NA"


@pytest.mark.parametrize(
    "raw,kind",
    [('{"a":1}', "object"), (" {} ", "object"), ("[1,2]", "array"), ('"s"', "string"), ("42", "number"),
     ("1.5e3", "number"), ("true", "boolean"), ("null", "null"), ('{"a":', "invalid"), ('{"a":1} x', "invalid"),
     ('{"a":1}{"b":2}', "invalid"), ('{"a":1}]', "invalid"), ("42 43", "invalid"), ("", "invalid"), ("{'a':1}", "invalid")],
)
def test_json_kind(spark, raw, kind):
    assert one(spark, lambda c: J.json_kind(J.parse_strict(c)), raw) == kind


@pytest.mark.parametrize(
    "text_value,expected",
    [("2026-01-20T12:00:01.25", datetime(2026, 1, 20, 12, 0, 1, 250000)), ("2026-01-20 12:00:01", datetime(2026, 1, 20, 12, 0, 1)),
     ("2026-01-20T12:00:01.123456", datetime(2026, 1, 20, 12, 0, 1, 123456)), ("2026-01-20T12:00:01.1234567", None),
     ("2026-02-30T00:00:00", None), ("yesterday", None), ("2026-01-20T12:00:01Z", None), (None, None)],
)
def test_parse_local_timestamp(spark, text_value, expected):
    assert one(spark, T.parse_local_timestamp, text_value) == expected


def test_iso_text(spark):
    def fmt(c):
        return T.iso_text(T.parse_local_timestamp(c))

    assert one(spark, fmt, "2026-01-20T12:00:00") == "2026-01-20T12:00:00"
    assert one(spark, fmt, "2026-01-20T12:00:00.5") == "2026-01-20T12:00:00.500000"


def test_batch_local_time(spark):
    assert one(spark, T.batch_local_time, "20260120T120000Z") == datetime(2026, 1, 20, 9, 0, 0)
    assert one(spark, T.batch_local_time, "not a batch") is None


def test_last_value_of_a_repeated_key_counts(spark):
    from meteolake.operators.envelope import classify, flatten_classified
    from meteolake.operators.responses import tag_usable

    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    raw = '{"city_metadata": 1, "city_metadata": {"name": "A", "name": "B"}}'
    rows = spark.createDataFrame([(1, "20260120T120000Z", raw)], "record_seq long, batch_id string, raw string")
    found = flatten_classified(classify(rows)).first()
    assert (found["accepted"], found["city"]) == (True, "B")
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    answers = spark.createDataFrame([(200, '{"a": 1, "a": 2}')], "http_status int, body string")
    assert tag_usable(answers, "weather").first()["usable"]
