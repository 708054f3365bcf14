"""Archives stored as JSON arrays, and choosing the newest archive file."""

import json
import os
import time

from meteolake.sources.bronze import newest_file, read_bronze_arrays


def test_read_arrays_keeps_order_nulls_and_bad_files(spark, tmp_path):
    # Made-up envelopes for the test; the second file is deliberately truncated.
    first = [
        {"city_metadata": {"name": "Santiago", "lat": -33.45, "lon": -70.66}, "ingestion_timestamp": "2026-01-20T12:00:01.250000",
         "weather_raw_data": {"main": {"temp": 25.0}, "extra": None}},
        {"city_metadata": {"name": "Lima"}, "pollution_raw_data": {"list": []}},
        42,
    ]
    (tmp_path / "raw_weather_data_2026_01_20_120000.json").write_text(json.dumps(first, indent=2))
    (tmp_path / "raw_weather_data_2026_01_20_130000.json").write_text('[{"city_metadata": {"name": "Li')
    (tmp_path / "notes.txt").write_text("not an archive")
    rows = read_bronze_arrays(spark, str(tmp_path)).collect()
    good = sorted((r for r in rows if r["record_seq"] is not None), key=lambda r: r["record_seq"])
    assert [json.loads(r["raw"]) for r in good] == first
    assert {r["file_name"] for r in good} == {"raw_weather_data_2026_01_20_120000.json"}
    bad = [r for r in rows if r["record_seq"] is None]
    assert len(bad) == 1 and bad[0]["file_name"].endswith("130000.json")


def test_each_file_is_read_once_and_an_empty_array_has_no_rows(spark, tmp_path):
    for name, text in [("a.json", "[]"), ("b.json", "[null, 1]"), ("c.json", "{}")]:
        (tmp_path / name).write_text(text)
    rows = read_bronze_arrays(spark, str(tmp_path))
    assert sorted(map(tuple, rows.collect()), key=str) == [(0, "b.json", "null"), (1, "b.json", "1"), (None, "c.json", "{}")]
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 1


def test_newest_file(spark, tmp_path):
    assert newest_file(spark, str(tmp_path / "absent")) is None
    older = tmp_path / "a.json"
    newer = tmp_path / "b.json"
    older.write_text("[]")
    newer.write_text("[]")
    now = time.time()
    os.utime(older, (now, now))
    os.utime(newer, (now - 100, now - 100))
    assert newest_file(spark, str(tmp_path)).endswith("a.json")
