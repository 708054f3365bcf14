"""Sink behaviour: reruns replace, loads happen once, empty batches publish nothing."""

import json
import os

import pytest
from pyspark.sql import functions as F

from meteolake.plans import bronze as B
from meteolake.plans import reports as R
from meteolake.schemas import BRONZE
from meteolake.sources import gold, history
from meteolake.streaming.aggregates import keep_rejected
from tests.conftest import tables_dir


def test_bronze_to_silver_rerun_replaces(spark, tmp_path):
    out = str(tmp_path / "lake")
    first = B.bronze_to_silver(spark, tables_dir("sf0.01"), out).count()
    second = B.bronze_to_silver(spark, tables_dir("sf0.01"), out).count()
    assert first == second > 0
    rejected = B.reject_malformed(spark, tables_dir("sf0.01")).where("NOT accepted")
    newest = B.latest_batch(spark, tables_dir("sf0.01")).select("batch_id", "record_seq")
    assert spark.read.json(out + "/quarantine").count() == rejected.join(newest, ["batch_id", "record_seq"]).count() > 0


def test_resume_loads_runs_once(spark, tmp_path):
    history_dir = str(tmp_path / "history")
    first = R.resume_loads(spark, tables_dir("sf0.01"), history_dir)
    assert first.count() > 0
    assert R.resume_loads(spark, tables_dir("sf0.01"), history_dir).count() == 0


def test_a_stopped_resume_goes_on_in_order(spark, tmp_path, monkeypatch):
    history_dir, load, loaded = str(tmp_path / "history"), history.load_batches, []

    def stops_after_two(rows, *paths):
        if len(loaded) == 2:
            raise RuntimeError("stopped")
        loaded.extend(r["batch_id"] for r in load(rows, *paths).collect())

    wanted = [r["batch_id"] for r in R.resume_loads(spark, tables_dir("sf0.01")).select("batch_id").distinct().orderBy("batch_id").collect()]
    monkeypatch.setattr(history, "load_batches", stops_after_two)
    with pytest.raises(RuntimeError, match="stopped"):
        R.resume_loads(spark, tables_dir("sf0.01"), history_dir)
    assert [r["batch_id"] for r in history.read_ledger(spark, history_dir + "/ledger").orderBy("loaded_at").collect()] == wanted[:2]
    monkeypatch.undo()
    rest = R.resume_loads(spark, tables_dir("sf0.01"), history_dir)
    assert {r["batch_id"] for r in rest.select("batch_id").distinct().collect()} == set(wanted[2:])
    ledger = [r["batch_id"] for r in history.read_ledger(spark, history_dir + "/ledger").orderBy("loaded_at").collect()]
    assert ledger == wanted and len(wanted) > 2


def test_a_replayed_trigger_rejects_nothing_twice(spark, tmp_path):
    rows, path = B.latest_batch(spark, tables_dir("sf0.01")), str(tmp_path / "quarantine")
    for epoch in (0, 0, 1):
        keep_rejected(rows.where(F.col("record_seq") % 2 == epoch), epoch, path)
    kept = [r["record_seq"] for r in spark.read.json(path).collect()]
    rejected = B.reject_malformed(spark, tables_dir("sf0.01")).where("NOT accepted").join(rows.select("record_seq"), "record_seq")
    assert sorted(kept) == sorted(r["record_seq"] for r in rejected.collect()) != []


def test_merge_history_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "merged")
    n = R.merge_history(spark, tables_dir("odd"), path).count()
    assert R.merge_history(spark, tables_dir("odd"), path).count() == n


def test_load_history_appends_newest_batch_once(spark, tmp_path):
    history_dir = str(tmp_path / "history")
    rows = R.load_history(spark, tables_dir("sf0.01"), history_dir)
    n = rows.count()
    assert n > 0 and rows.select("batch_id").distinct().count() == 1
    R.load_history(spark, tables_dir("sf0.01"), history_dir)
    assert spark.read.parquet(history_dir + "/table").count() == n
    ledger = spark.read.parquet(history_dir + "/ledger")
    assert ledger.where(F.col("outcome") == "ok").count() == 2


def test_reports_replace_only_their_date(spark, tmp_path):
    out = str(tmp_path / "ranking")
    other_rows = R.pollution_ranking(spark, tables_dir("sf0.01")).limit(1)
    gold.write_report(other_rows, out, "2000-01-01")
    back = R.write_ranking(spark, tables_dir("sf0.01"), out)
    dates = {r["report_date"].isoformat() for r in back.collect()}
    assert "2000-01-01" in dates and len(dates) == 2
    newest = back.where(F.col("report_date") != F.lit("2000-01-01").cast("date"))
    assert newest.count() == R.pollution_ranking(spark, tables_dir("sf0.01")).count()


def test_fully_filtered_batch_publishes_nothing(spark, tmp_path):
    # Made-up envelopes: every reading is out of range, so nothing survives.
    envelopes = [
        (i, "20260120T120000Z", "f.json", None,
         json.dumps({"city_metadata": {"name": f"P{i}"}, "weather_raw_data": {"main": {"temp": 75.0}}}))
        for i in range(1, 4)
    ]
    bronze = spark.createDataFrame(envelopes, BRONZE)
    out = str(tmp_path / "lake")
    silver = B.publish_silver(bronze, out)
    assert silver.count() == 0
    assert not os.path.exists(os.path.join(out, "silver", "year=2026"))


def test_report_text_kept_as_stored(spark, tmp_path):
    # Made-up summary rows: countries with surrounding spaces, a quote and a comma.
    rows = spark.createDataFrame(
        [(0, " CL ", 1.5), (1, 'A "B", C', None)], "row_index int, country string, temperature_c double"
    )
    gold.write_report(rows, str(tmp_path / "r"), "2026-01-20")
    back = spark.read.options(**gold.CSV_OPTIONS).schema(
        "row_index int, country string, temperature_c double, report_date date"
    ).csv(str(tmp_path / "r"))
    assert sorted(r["country"] for r in back.collect()) == [" CL ", 'A "B", C']


def test_read_day_reads_newest_batch_of_date(spark, tmp_path):
    from meteolake.sources import silver as S

    silver = B.backfill_silver(spark, tables_dir("sf0.01"), str(tmp_path / "lake"))
    newest = silver.agg(F.max(F.struct("year", "month", "day", "batch_id")).alias("m")).first()["m"]
    got = S.read_day(spark, str(tmp_path / "lake" / "silver"))
    assert {r["batch_id"] for r in got.collect()} == {newest["batch_id"]}
    assert got.count() == silver.where(F.col("batch_id") == newest["batch_id"]).count()
    assert S.read_day(spark, str(tmp_path / "lake" / "silver"), (1999, 1, 1)).count() == 0


def test_backfill_in_chunks_equals_one_run(spark, tmp_path):
    whole = B.backfill_silver(spark, tables_dir("sf0.001"), str(tmp_path / "whole"))
    ids = sorted(r["batch_id"] for r in whole.select("batch_id").distinct().collect())
    middle = ids[len(ids) // 2]
    chunked = str(tmp_path / "chunked")
    B.backfill_silver(spark, tables_dir("sf0.001"), chunked, last_batch=middle)
    both = B.backfill_silver(spark, tables_dir("sf0.001"), chunked, first_batch=middle)
    assert both.count() == whole.count()
    assert both.exceptAll(whole).count() == 0


def test_loading_no_rows_writes_no_ledger_rows(spark, tmp_path):
    from meteolake.sources import history

    empty = spark.createDataFrame([], history.HISTORY_SCHEMA)
    assert history.load_batches(empty, str(tmp_path / "t"), str(tmp_path / "l")).count() == 0


def test_rerun_clears_what_a_batch_no_longer_has(spark, tmp_path):
    # Made-up envelopes: one good reading and one that is no object, then the other way round.
    def run(first, second):
        good = json.dumps({"city_metadata": {"name": "P"}, "weather_raw_data": {"main": {"temp": 15.0}}})
        raw = {"good": good, "rejected": "42"}
        rows = [(1, "20260120T120000Z", "f.json", None, raw[first]), (2, "20260120T130000Z", "g.json", None, raw[second])]
        return B.publish_silver(spark.createDataFrame(rows, BRONZE), str(tmp_path))

    for first, second in [("good", "rejected"), ("rejected", "good"), ("good", "good"), ("rejected", "rejected")]:
        kinds = [first, second]
        assert sorted(r["record_seq"] for r in run(first, second).collect()) == [i for i in (1, 2) if kinds[i - 1] == "good"]
        left = spark.read.schema("record_seq long, raw string").json(str(tmp_path / "quarantine")).collect()
        assert sorted(r["record_seq"] for r in left) == [i for i in (1, 2) if kinds[i - 1] == "rejected"]
