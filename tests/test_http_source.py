"""Live endpoint polling with an in-process fake transport (no network)."""

from datetime import datetime, timezone

import pytest

from meteolake.operators import responses as R
from meteolake.plans.ingest import poll_and_ingest
from meteolake.sources import bronze
from meteolake.sources.http import fetch_endpoint


def fake_transport(url, params, timeout):
    # Made-up answers for the test: location at lat 1 times out, lat 2 gets
    # an error status, lat 3 an empty object, the others a reading.
    if params["lat"] == 1.0:
        raise TimeoutError("timed out")
    if params["lat"] == 2.0:
        return 500, '{"message":"error"}'
    if params["lat"] == 3.0:
        return 200, "{}"
    return 200, '{"main":{"temp":%s},"sys":{"country":"CL"}}' % params["lat"]


def test_failures_drop_only_affected_locations(spark):
    locations = spark.createDataFrame(
        [(i, f"place {i}", float(i), -70.0) for i in range(1, 7)], "location_id long, name string, lat double, lon double"
    )
    run = datetime(2026, 1, 20, 12, tzinfo=timezone.utc)
    weather = fetch_endpoint(locations, "weather", "https://example.invalid", "secret-key", fake_transport, run, 3)
    pollution = fetch_endpoint(locations, "pollution", "https://example.invalid", "secret-key", fake_transport, run, 3)
    rows = weather.collect()
    assert len(rows) == 6 and all("secret-key" not in (r["body"] or "") for r in rows)
    paired = R.paired_runs(R.choose(weather, pollution), locations)
    assert sorted(r["location_id"] for r in paired.collect()) == [4, 5, 6]


def test_live_run_asks_once_per_place_and_endpoint(spark, tmp_path):
    locations = spark.createDataFrame(
        [(i, f"place {i}", float(i), -70.0) for i in range(1, 7)], "location_id long, name string, lat double, lon double"
    )
    log = tmp_path / "requests"
    log.write_text("")

    def counted(url, params, timeout):
        with open(log, "a") as file:
            file.write(f"{url.rsplit('/', 1)[1]} {params['lat']}\n")
        return fake_transport(url, params, timeout)

    run = datetime(2026, 1, 20, 12, tzinfo=timezone.utc)
    pairs = poll_and_ingest(locations, "https://example.invalid", "secret-key", str(tmp_path / "lake"), run, counted)
    assert sorted(r["location_id"] for r in pairs.collect()) == [4, 5, 6]
    archived = bronze.read_bronze(spark, str(tmp_path / "lake/bronze")).collect()
    assert len(archived) == 3 and all("secret-key" not in r["raw"] for r in archived)
    asked = log.read_text().splitlines()
    assert len(asked) == len(set(asked)) == 12
    with pytest.raises(ValueError):
        poll_and_ingest(locations, "https://example.invalid", None, str(tmp_path / "other"), run, counted)
    assert len(log.read_text().splitlines()) == 12
