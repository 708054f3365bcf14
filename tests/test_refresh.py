"""Micro-batch refresh: late rows and a replayed epoch give the batch result."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from meteolake.operators.silver import bronze_to_silver_rows
from meteolake.schemas import BRONZE
from meteolake.sources import gold, history, tables
from meteolake.sources import silver as silver_io
from meteolake.streaming import aggregates
from meteolake.streaming.refresh import Layout, archive_epoch, process_micro_batch, rebuild_silver, run_refresh
from tests.conftest import tables_dir


def test_replayed_and_late_micro_batches(spark, tmp_path):
    bronze = tables.bronze(spark, tables_dir("sf0.001"))
    cut = bronze.approxQuantile("record_seq", [0.6], 0.0)[0]
    early = bronze.where(F.col("record_seq") <= cut)
    late = bronze.where(F.col("record_seq") > cut)
    layout = Layout(str(tmp_path / "lake"))
    process_micro_batch(late, 0, layout)
    process_micro_batch(late, 0, layout)
    process_micro_batch(early, 1, layout)
    got = silver_io.read_silver(spark, layout.silver)
    want = bronze_to_silver_rows(bronze)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    loaded = history.read_history(spark, layout.history)
    assert loaded.count() == want.count()
    assert spark.read.csv(layout.summary, header=True).count() > 0


def _empty_envelopes(spark, count):
    """Made-up bronze rows of four batches."""
    return spark.range(count).selectExpr(
        "id AS record_seq", "concat('2026010', 1 + id % 4, 'T000000Z') AS batch_id", "'f' AS file_name",
        "timestamp '2026-01-09 00:00:00' AS arrived_at", "'{}' AS raw",
    ).select(*BRONZE.fieldNames())


def test_archived_files_do_not_multiply_with_tasks(spark, tmp_path):
    archive_epoch(_empty_envelopes(spark, 400).repartition(20), Layout(str(tmp_path)), 0)
    assert len(list(tmp_path.glob("bronze/batch_id=*/*.json"))) == 4


def test_a_rebuild_evaluates_its_rows_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def look(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = _empty_envelopes(spark, 50)
    rebuild_silver(rows.mapInArrow(look, rows.schema), Layout(str(tmp_path)))
    assert seen.value == 50


def _arrivals(spark, folder):
    """Made-up bronze: one rejected row lands first, then two hours of one
    city, then a late first copy of the second hour's reading with an
    impossible temperature, which takes that hour's only row away."""
    def envelope(hour, temp):
        return json.dumps({
            "city_metadata": {"name": "Arica"},
            "ingestion_timestamp": f"2026-01-20T{hour}:00:00",
            "weather_raw_data": {"name": "Arica", "main": {"temp": temp}, "sys": {"country": "CL"}},
            "pollution_raw_data": {"list": [{"main": {"aqi": 1}, "components": {"pm2_5": 5.0}}]},
        })

    slices = [
        [(7, "20260120T110000Z", "not json")],
        [(8, "20260120T120000Z", envelope("09", 20.0)), (9, "20260120T130000Z", envelope("10", 21.0))],
        [(1, "20260120T130000Z", envelope("10", 99.0))],
    ]
    for number, rows in enumerate(slices):
        made = [(seq, batch, "a.json", datetime(2026, 1, 20, 12, number), raw) for seq, batch, raw in rows]
        df = spark.createDataFrame(made, "record_seq long, batch_id string, file_name string, arrived_at timestamp, raw string")
        df.select(*BRONZE.fieldNames()).coalesce(1).write.parquet(f"{folder}/{number}")
        yield f"{folder}/*"


def test_a_late_row_that_empties_a_batch_reaches_every_output(spark, tmp_path):
    root = str(tmp_path)
    seen = []
    for source in _arrivals(spark, root + "/landing"):
        silver = run_refresh(spark, source, root + "/refresh")
        hours = aggregates.hourly_by_country(spark, source, root + "/hours")
        latest = aggregates.latest_by_city(spark, source, root + "/latest")
        seen.append([silver.count(), hours.count(), [r["batch_id"] for r in latest.collect()]])
    assert seen == [[0, 0, []], [2, 2, ["20260120T130000Z"]], [1, 1, ["20260120T120000Z"]]]
    layout = Layout(root + "/refresh")
    assert history.read_history(spark, layout.history).count() == 1
    ledger = {r["batch_id"]: r["rows"] for r in history.read_ledger(spark, layout.ledger).collect()}
    assert ledger == {"20260120T120000Z": 1, "20260120T130000Z": 0}
    assert history.read_ledger(spark, layout.ledger).count() == 2
    assert silver_io.read_day(spark, layout.silver).first()["batch_id"] == "20260120T120000Z"
    assert gold.read_report(spark, layout.ranking, gold.RANKING_SCHEMA).first()["temperature_c"] == 20.0
