"""Large hours, exact JSON, instants and text that sinks must not change."""

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from meteolake.functions import json as J
from meteolake.operators.history import rolling_24h_pm25
from meteolake.operators.responses import dense_position, utc_batch_id
from meteolake.plans import ingest
from meteolake.schemas import BRONZE, RANKING_COLUMNS
from meteolake.sources import bronze as bronze_io
from meteolake.sources import gold, history
from meteolake.sources import silver as silver_io

#: 2026-01-01 in seconds.
T_BASE = 1767225600


def test_hour_with_many_locations_loses_nothing(spark, tmp_path):
    # Made-up answers of 5,000 places, each with text that does not compress.
    n, run = 5000, datetime(2026, 1, 5, 12, tzinfo=timezone.utc)
    noise = F.concat_ws("", *[F.sha2(F.concat(F.lit(str(k)), F.col("id").cast("string")), 256) for k in range(24)])
    ids = spark.range(1, n + 1)
    ids.select(F.col("id").alias("location_id"), F.concat(F.lit("Place "), F.col("id")).alias("name"),
               F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon")).write.parquet(str(tmp_path / "locations.parquet"))
    bodies = {
        "weather_responses": F.concat(F.lit('{"main":{"temp":12.5},"x":"'), noise, F.lit('"}')),
        "pollution_responses": F.lit('{"list":[{"main":{"aqi":1},"components":{"pm2_5":3.5}}]}'),
    }
    for name, body in bodies.items():
        ids.select(F.col("id").alias("response_id"), F.col("id").alias("location_id"), F.lit(run).alias("run_ts"),
                   F.lit(run).alias("fetched_at"), F.lit(200).alias("http_status"), body.alias("body")
                   ).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = str(tmp_path / "out")
    ingest.hourly_run(spark, str(tmp_path), out_dir=out)
    silver = silver_io.read_silver(spark, out + "/silver")
    assert sorted(r["record_seq"] for r in silver.select("record_seq").collect()) == list(range(1, n + 1))
    assert history.read_history(spark, out + "/history/table").count() == n


def test_positions_are_dense_over_many_groups(spark):
    df = spark.range(0, 70_000, 7).repartition(13)
    got = dense_position(df, F.floor(F.col("id") / 1000), "id", "n").orderBy("id").select("n").collect()
    assert [r["n"] for r in got] == list(range(1, 10_001))


def test_text_after_a_json_value_is_invalid(spark):
    # Deliberately broken lines, made up for the test.
    texts = ['{"a":1},{"b":2}]', '{"a":1},0] junk', '{"a":1} x', '{"a":1}}', '{"a":1}', " null ", "42", '"s"', "[1,2]", "", "{"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kinds = [r[0] for r in df.select(J.json_kind(J.parse_strict("t"))).collect()]
    assert kinds == ["invalid"] * 4 + ["object", "null", "number", "string", "array", "invalid", "invalid"]
    assert [r[0] for r in df.select(J.usable_body("t")).collect()] == [t == '{"a":1}' for t in texts]


def test_runs_get_their_own_ids_when_clocks_are_set_back(spark):
    df = spark.createDataFrame([(1775354400,), (1775358000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        ids = [r[0] for r in df.select(utc_batch_id("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert ids == ["20260405T020000Z", "20260405T030000Z"]


def test_bronze_archive_keeps_microseconds(spark, tmp_path):
    row = (1, "20260101T000000Z", "f.json", datetime(2026, 1, 1, 0, 0, 1, 123456), "{}")
    df = spark.createDataFrame([row], "record_seq long, batch_id string, file_name string, arrived_at timestamp, raw string")
    df = df.select(*BRONZE.fieldNames())
    bronze_io.write_bronze(df, str(tmp_path / "b"))
    assert bronze_io.read_bronze(spark, str(tmp_path / "b")).collect() == df.collect()


def test_reports_keep_empty_text_and_line_breaks(spark, tmp_path):
    # Made-up place names that a text format could damage.
    names = ["", 'Two\nlines, "quoted"', " padded ", None]
    fields = [f for f in gold.RANKING_SCHEMA.fields if f.name != "report_date"]
    rows = [tuple(k if f.name == "rank" else name if f.name == "city" else None for f in fields) for k, name in enumerate(names)]
    df = spark.createDataFrame(rows, type(gold.RANKING_SCHEMA)(fields))
    gold.write_report(df, str(tmp_path / "r"), "2026-01-02")
    back = gold.read_report(spark, str(tmp_path / "r"), gold.RANKING_SCHEMA).orderBy("rank").collect()
    assert [r["city"] for r in back] == names and set(RANKING_COLUMNS) <= set(back[0].asDict())


def test_rolling_mean_equals_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(k, "b", "A", T_BASE + rng.randrange(4 * 86400), float(rng.randrange(100))) for k in range(400)]
    df = spark.createDataFrame(rows, "record_seq long, batch_id string, city string, s long, pm2_5_level double")
    df = df.withColumn("processed_timestamp", F.timestamp_seconds("s").cast("timestamp_ntz")).drop("s")
    got = {r["record_seq"]: (r["mean_24h"], r["n_24h"]) for r in rolling_24h_pm25(df).collect()}
    for seq, _, _, at, _ in rows:
        window = [pm for _, _, _, t, pm in rows if at - 86400 < t <= at]
        assert got[seq][1] == len(window) and abs(got[seq][0] - sum(window) / len(window)) < 1e-9
