"""Bronze jobs against the plain-Python model of the same rules."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from meteolake.plans import bronze as P
from tests import bronze_model as M
from tests.conftest import assert_same_rows, spark_rows, tables_dir

DATASETS = ["sf0.01", "odd"]


def bronze_rows(dataset):
    t = pq.read_table(f"{tables_dir(dataset)}/bronze_records.parquet", columns=["record_seq", "batch_id", "raw"])
    return list(zip(*[t.column(c).to_pylist() for c in ("record_seq", "batch_id", "raw")]))


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    rows = bronze_rows(request.param)
    typed, deduped, kept = M.silver(rows)
    return request.param, rows, typed, deduped, kept


def test_read_bronze(spark, case):
    dataset, rows, *_ = case
    got = P.read_bronze(spark, tables_dir(dataset))
    assert_same_rows(spark_rows(got), [(s, b, M.kind(r)) for s, b, r in rows])


def test_reject_malformed(spark, case):
    dataset, rows, *_ = case
    got = {r["record_seq"]: (r["accepted"], r["reason"]) for r in P.reject_malformed(spark, tables_dir(dataset)).collect()}
    assert len(got) == len(rows)
    for s, _, raw in rows:
        ok, reason = got[s]
        assert ok == M.accepted(raw), raw[:200]
        assert (reason is None) == ok


def test_flatten(spark, case):
    dataset, rows, *_ = case
    weather = {r["record_seq"]: r for r in P.flatten_weather(spark, tables_dir(dataset)).collect()}
    pollution = {r["record_seq"]: r for r in P.flatten_pollution(spark, tables_dir(dataset)).collect()}
    accepted = [(s, b, r) for s, b, r in rows if M.accepted(r)]
    assert len(weather) == len(accepted) == len(pollution)
    for s, b, raw in accepted:
        flat = M.flatten(s, b, raw)
        for name in list(M.WEATHER) + list(M.POLLUTION):
            got = (weather if name in M.WEATHER else pollution)[s][name]
            want = flat[name]
            if isinstance(want, (int, float)) and not isinstance(want, bool):
                assert got is not None and float(got) == float(want), (name, got, want)
            else:
                assert got == M.as_text(want), (name, got, want)


def test_stamp_and_parse(spark, case):
    dataset, rows, typed, *_ = case
    stamps = {r["record_seq"]: r for r in P.stamp_processed(spark, tables_dir(dataset)).collect()}
    for row in typed:
        got = stamps[row["record_seq"]]
        assert got["processed_timestamp"] == row["processed_timestamp"]
        assert got["from_fallback"] == row["from_fallback"]
    parsed = P.parse_timestamp(spark, tables_dir(dataset))
    assert parsed.columns == ["record_seq", "ingestion_text", "parsed", "ok"]
    expected = []
    for s, b, raw in rows:
        if M.accepted(raw):
            text = M.ingestion_text(M.parse(raw))
            value = M.parse_local(text)
            expected.append((s, text, value, value is not None))
    assert_same_rows(spark_rows(parsed), expected)


def test_typed_columns(spark, case):
    dataset, rows, typed, *_ = case
    got = P.coerce_numeric(spark, tables_dir(dataset))
    cols = got.columns
    assert_same_rows(spark_rows(got), [tuple(r[c] for c in cols) for r in typed])
    for job, cols in [(P.fill_default, ["record_seq", "country"]), (P.capitalize, ["record_seq", "weather_desc"])]:
        assert_same_rows(spark_rows(job(spark, tables_dir(dataset))), [tuple(r[c] for c in cols) for r in typed])
    stripped = P.strip_text(spark, tables_dir(dataset))
    expected = []
    for s, b, raw in rows:
        if M.accepted(raw):
            flat = M.flatten(s, b, raw)
            expected.append((s, *[M.strip(M.as_text(flat[c])) for c in ("city", "country", "weather_desc")]))
    assert_same_rows(spark_rows(stripped), expected)


def test_dedup_and_filters(spark, case):
    dataset, rows, typed, deduped, kept = case
    tdir = tables_dir(dataset)
    cols = ["record_seq", "batch_id", "city", "processed_timestamp", "temperature_c"]
    assert_same_rows(spark_rows(P.dedup_first(spark, tdir)), [tuple(r[c] for c in cols) for r in deduped])
    assert_same_rows(
        spark_rows(P.drop_missing(spark, tdir)),
        [(r["record_seq"], r["batch_id"], r["city"], r["temperature_c"]) for r in typed if r["temperature_c"] is not None],
    )
    assert_same_rows(
        spark_rows(P.filter_range(spark, tdir)),
        [(r["record_seq"], r["batch_id"], r["temperature_c"]) for r in typed
         if r["temperature_c"] is not None and -90 < r["temperature_c"] < 60],
    )
    got = P.clean_observations(spark, tdir)
    assert_same_rows(spark_rows(got), [tuple(r[c] for c in got.columns) for r in kept])


def test_backfill_silver_round_trip(spark, case, tmp_path):
    dataset, rows, typed, deduped, kept = case
    got = P.backfill_silver(spark, tables_dir(dataset), str(tmp_path / "lake"))
    expected = []
    for r in kept:
        local = M.batch_local(r["batch_id"])
        expected.append(tuple(r[c] for c in got.columns[:-3]) + (local.year, local.month, local.day))
    assert_same_rows(spark_rows(got), expected)
    again = P.backfill_silver(spark, tables_dir(dataset), str(tmp_path / "lake"))
    assert again.count() == len(kept)


def test_batch_quality_law(spark, case):
    dataset, rows, typed, deduped, kept = case
    got = P.batch_quality_report(spark, tables_dir(dataset)).collect()
    assert sum(r["rows_in"] for r in got) == len(rows)
    assert sum(r["rows_out"] for r in got) == len(kept)
    assert sum(r["duplicates"] for r in got) == len(typed) - len(deduped)
    for r in got:
        assert r["rows_in"] == r["rejected"] + r["duplicates"] + r["missing_temp"] + r["out_of_range"] + r["rows_out"]


def test_skip_empty_batch(spark, case):
    dataset, rows, typed, deduped, kept = case
    out = {r["batch_id"]: r for r in P.skip_empty_batch(spark, tables_dir(dataset)).collect()}
    published = sorted({r["batch_id"] for r in kept})
    current = None
    for batch_id in sorted(out):
        if batch_id in published:
            current = batch_id
        assert out[batch_id]["current_batch"] == current
        assert out[batch_id]["published"] == (batch_id in published)


def test_write_bronze_round_trip(spark, case, tmp_path):
    dataset, rows, *_ = case
    got = P.write_bronze(spark, tables_dir(dataset), str(tmp_path / "bronze"))
    assert_same_rows(spark_rows(got), rows)


def test_time_keys_example(spark):
    tdir = tables_dir("sf0.01")
    row = P.time_keys(spark, tdir).where("batch_id = '20260101T000000Z'").first()
    assert row["local_ts"] == datetime(2025, 12, 31, 21, 0, 0)
    assert (row["year"], row["month"], row["day"]) == (2025, "12", "31")
    assert row["bronze_suffix"] == "2025_12_31_210000"
    assert row["silver_suffix"] == "21_00_00"
    assert str(row["report_date"]) == "2025-12-31"
    assert row["iso_text"] == "2025-12-31T21:00:00"
