"""Importing archives of plain files, and the record of sent requests. All content is made up."""

import json
from datetime import datetime, timezone

import pytest

from meteolake.plans.archives import import_bronze_archive, import_silver_archive
from meteolake.plans.ingest import poll_and_ingest
from meteolake.schemas import LOCATIONS, SILVER_COLUMNS
from meteolake.sources.sent import SentRequests


def envelope(name, temperature=15.0):
    return {"city_metadata": {"name": name}, "weather_raw_data": {"main": {"temp": temperature}}}


def test_bronze_archive(spark, tmp_path):
    archive, out = tmp_path / "archive", str(tmp_path / "out")
    archive.mkdir()
    write = lambda time, text: (archive / f"raw_weather_data_2026_{time}.json").write_text(text, encoding="utf-8")
    write("01_20_120000", json.dumps([envelope("Año"), 42, envelope("B", 99), envelope("C")], indent=4))
    write("04_04_233000", json.dumps([envelope("D")]))  # this local half hour occurs twice
    write("01_20_130000", '[{"city_metadata": {"name": "cut off')
    write("01_20_140000", "[{'city_metadata': 1}]")
    write("01_20_150000", "[] []")
    write("01_20_99", "[1]")
    for _ in range(2):
        rows = import_bronze_archive(spark, str(archive), out).collect()
        assert sorted((r["batch_id"], r["record_seq"], r["city"]) for r in rows) == [
            ("20260120T150000Z", 1, "Año"), ("20260120T150000Z", 4, "C"), ("20260405T023000Z", 1, "D"),
        ]
        rejected = spark.read.schema("record_seq long, reason string, batch_id string").json(out + "/quarantine")
        assert [tuple(r) for r in rejected.collect()] == [(2, "not_object", "20260120T150000Z")]
        reasons = {r["file_name"][-11:-5]: r["reason"] for r in spark.read.parquet(out + "/unreadable").collect()}
        assert reasons == {"130000": "not a JSON array", "140000": "not a JSON array", "150000": "not a JSON array",
                           "_20_99": "no run time in the name"}


def test_silver_archive(spark, tmp_path):
    folder, history = tmp_path / "archive/year=2026/month=04/day=04", tmp_path / "history"
    folder.mkdir(parents=True)
    header = ",".join(SILVER_COLUMNS)
    odd = '" He said ""hi"",\r\nleft\n",NA,15.5,,80.0,,1e-05,None,3.0,,,,-1.0,,2026-04-04 23:30:00.000250'
    (folder / "clean_weather_data_23_30_00.csv").write_bytes(f"{header}\n{odd}\n{odd}\n".encode())
    plain = "None,None,1,,,,,Clear sky,,,,,,,2026-04-04 10:00:00"
    other = folder / "clean_weather_data_10_00_00.csv"
    other.write_text(f"{header}\n{plain}\n")
    expected = (
        ' He said "hi",\r\nleft\n', "NA", 15.5, None, 80.0, None, 1e-05, None, 3, None, None, None, -1.0, None,
        datetime(2026, 4, 4, 23, 30, 0, 250), "20260405T023000Z",
    )
    run = lambda: sorted((tuple(r) for r in import_silver_archive(spark, str(tmp_path / "archive"), str(history)).collect()), key=repr)
    rows = run()
    assert rows[:2] == [expected, expected] and len(rows) == 3
    assert rows[2][:2] == (None, "None") and rows[2][7] == "Clear sky"
    loads = lambda: sorted((r["batch_id"], r["rows"]) for r in spark.read.parquet(str(history / "ledger")).collect())
    assert loads() == [("20260404T130000Z", 1), ("20260405T023000Z", 2)]
    assert run() == rows and len(loads()) == 2  # nothing new, nothing read
    other.write_text(f"{header}\n{plain}\n{plain}\n")
    assert len(run()) == 4 and loads()[1] == ("20260404T130000Z", 2) and len(loads()) == 3


def test_a_request_is_sent_once(tmp_path):
    sent = []

    def send():
        sent.append(1)
        return 200, "{}"

    assert [SentRequests(f"file:{tmp_path}").once("weather/1", send) for _ in range(3)] == [(200, "{}")] * 3
    assert len(sent) == 1

    def lost():
        sent.append(1)
        raise KeyboardInterrupt  # the task ends before the answer is noted

    with pytest.raises(KeyboardInterrupt):
        SentRequests(str(tmp_path)).once("weather/2", lost)
    assert SentRequests(str(tmp_path)).once("weather/2", send) == (None, None)
    assert len(sent) == 2


def test_a_run_started_again_asks_nobody_twice(spark, tmp_path):
    asked = tmp_path / "asked"
    asked.mkdir()

    def transport(url, params, timeout):
        with open(asked / f"{params['lat']}-{url[-9:].replace('/', '_')}", "a") as file:
            file.write("x")
        return 200, json.dumps({"lat": params["lat"]})

    places = spark.createDataFrame([(i, f"P{i}", float(i), 0.0) for i in range(6)], LOCATIONS)
    run_ts = datetime(2026, 1, 20, 12, tzinfo=timezone.utc)
    for _ in range(2):
        pairs = poll_and_ingest(places, "https://x.invalid", "key", str(tmp_path / "out"), run_ts, transport)
        assert pairs.count() == 6
    assert [f.read_text() for f in asked.iterdir()] == ["x"] * 12
