"""Endpoint replay, pairing, envelopes and the hourly run against a
plain-Python statement of the same rules."""

import json
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from meteolake.plans import ingest as P
from tests import bronze_model as M
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def read(dataset, name):
    return pq.read_table(f"{tables_dir(dataset)}/{name}.parquet").to_pylist()


def usable(row):
    if row["http_status"] != 200:
        return False
    body = M.parse(row["body"]) if row["body"] is not None else M._ABSENT
    return isinstance(body, dict) and len(body) > 0


def choose(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r["location_id"], r["run_ts"].replace(tzinfo=None))].append(r)
    out = {}
    for key, group in by_key.items():
        good = [r for r in group if usable(r)]
        best = max(good, key=lambda r: (r["fetched_at"], r["response_id"])) if good else None
        out[key] = (best, len(group))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = request.param
    return d, choose(read(d, "weather_responses")), choose(read(d, "pollution_responses")), read(d, "locations")


def test_fetch(spark, case):
    d, weather, pollution, _ = case
    for job, chosen in [(P.fetch_weather, weather), (P.fetch_pollution, pollution)]:
        got = {(r[0], r[1].replace(tzinfo=None)): r for r in spark_rows(job(spark, tables_dir(d)))}
        assert len(got) == len(chosen)
        for key, (best, attempts) in chosen.items():
            row = got[key]
            assert row[3] == (best is not None) and row[4] == attempts
            if best is not None:
                assert json.loads(row[2]) == json.loads(best["body"])


def test_pair_responses(spark, case):
    d, weather, pollution, _ = case
    expected = []
    for key in set(weather) | set(pollution):
        w = key in weather and weather[key][0] is not None
        p = key in pollution and pollution[key][0] is not None
        failed = None if w and p else ("weather" if p else "pollution" if w else "both")
        expected.append((key[0], key[1], w, p, w and p, failed))
    got = [(r[0], r[1].replace(tzinfo=None), *r[2:]) for r in spark_rows(P.pair_responses(spark, tables_dir(d)))]
    assert_same_rows(got, expected)


def test_ingest_and_envelope(spark, case, tmp_path):
    d, weather, pollution, locations = case
    places = {r["location_id"]: r for r in locations}
    expected = {}
    for key in set(weather) & set(pollution):
        w, p = weather[key][0], pollution[key][0]
        if w is None or p is None or key[0] not in places:
            continue
        expected[key] = (w, p, places[key[0]])
    got = {(r["location_id"], r["run_ts"].replace(tzinfo=None)): r for r in P.ingest_bronze(spark, tables_dir(d), str(tmp_path)).collect()}
    assert set(got) == set(expected)
    for key, (w, p, place) in expected.items():
        row = got[key]
        assert row["batch_id"] == key[1].strftime("%Y%m%dT%H%M%SZ")
        assert (row["city_name"], row["lat"], row["lon"]) == (place["name"], place["lat"], place["lon"])
        assert row["ingestion_ts"].replace(tzinfo=None) == max(w["fetched_at"], p["fetched_at"]).replace(tzinfo=None)
        assert json.loads(row["weather_json"]) == json.loads(w["body"])
    envelopes = {(r[0], r[1].replace(tzinfo=None)): json.loads(r[2]) for r in spark_rows(P.build_envelope(spark, tables_dir(d)))}
    assert set(envelopes) == set(expected)
    for key, (w, p, place) in expected.items():
        env = envelopes[key]
        assert set(env) == {"city_metadata", "ingestion_timestamp", "weather_raw_data", "pollution_raw_data"}
        assert env["city_metadata"] == {"name": place["name"], "lat": place["lat"], "lon": place["lon"]}
        local = max(w["fetched_at"], p["fetched_at"]).replace(tzinfo=None) - timedelta(hours=3)
        assert env["ingestion_timestamp"] == local.isoformat()
        assert env["weather_raw_data"] == json.loads(w["body"])
        assert env["pollution_raw_data"] == json.loads(p["body"])


def test_endpoint_failure_summary(spark, case):
    d = case[0]
    expected = []
    for endpoint, name in [("weather", "weather_responses"), ("pollution", "pollution_responses")]:
        by_loc = defaultdict(list)
        for r in read(d, name):
            by_loc[r["location_id"]].append(r)
        for loc, rows in by_loc.items():
            runs = defaultdict(list)
            for r in rows:
                runs[r["run_ts"]].append(r)
            expected.append((
                loc, endpoint, len(rows),
                sum(r["http_status"] is None for r in rows),
                sum(r["http_status"] is not None and r["http_status"] != 200 for r in rows),
                sum(r["http_status"] == 200 and not usable(r) for r in rows),
                sum(usable(r) for r in rows),
                len(runs),
                sum(not any(usable(r) for r in g) for g in runs.values()),
                sum(len(g) > 1 for g in runs.values()),
            ))
    assert_same_rows(spark_rows(P.endpoint_failure_summary(spark, tables_dir(d))), expected)


def test_read_locations_missing_source(spark, tmp_path):
    assert P.read_locations(spark, str(tmp_path)).count() == 0
    got = P.read_locations(spark, tables_dir("odd"))
    assert got.count() == len(read("odd", "locations"))


def test_hourly_run_publishes_reports(spark, tmp_path):
    out = P.hourly_run(spark, tables_dir("sf0.01"), out_dir=str(tmp_path))
    rows = out.collect()
    assert rows and [r["row_index"] for r in rows] == sorted(r["row_index"] for r in rows)
    assert spark.read.parquet(str(tmp_path / "history" / "table")).count() > 0


def test_run_coverage(spark, case):
    d, weather, pollution, locations = case
    listed = {r["location_id"] for r in locations}
    raw_w = defaultdict(int)
    raw_p = defaultdict(int)
    for key, (_, attempts) in weather.items():
        raw_w[key] = attempts
    for key, (_, attempts) in pollution.items():
        raw_p[key] = attempts
    per_run = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for key in set(weather) | set(pollution):
        if key[0] not in listed:
            continue
        w = key in weather and weather[key][0] is not None
        p = key in pollution and pollution[key][0] is not None
        c = per_run[key[1]]
        c[0] += 1
        c[1] += w and p
        c[2] += (not w) and p
        c[3] += w and not p
        c[4] += not w and not p
        c[5] += raw_w[key] > 1 or raw_p[key] > 1
    expected = [(run.strftime("%Y%m%dT%H%M%SZ"), run, *c) for run, c in per_run.items()]
    got = [(r[0], r[1].replace(tzinfo=None), *r[2:]) for r in spark_rows(P.run_coverage(spark, tables_dir(d)))]
    assert_same_rows(got, expected)


def test_read_locations_yaml(spark, tmp_path):
    from meteolake.sources.tables import read_locations_yaml

    # Made-up location lists for the test; the second file is not valid YAML.
    (tmp_path / "a.yaml").write_text(
        "cities:\n  # north\n  - name: Arica\n    lat: -18.48\n    lon: -70.31\n\n  - name: '  Santiago '\n    lat: -33.45\n    lon:\n"
    )
    (tmp_path / "b.yaml").write_text("cities: [unclosed\n")
    (tmp_path / "c.yaml").write_text("places:\n  - name: Lima\n")
    rows = read_locations_yaml(spark, str(tmp_path)).orderBy("location_id").collect()
    assert [tuple(r) for r in rows] == [(1, "Arica", -18.48, -70.31), (2, "  Santiago ", -33.45, None)]
    assert read_locations_yaml(spark, str(tmp_path / "absent")).count() == 0


def test_hourly_run_matches_model(spark, tmp_path):
    import numpy as np

    d = "sf0.01"
    weather, pollution = choose(read(d, "weather_responses")), choose(read(d, "pollution_responses"))
    places = {r["location_id"]: r for r in read(d, "locations")}
    run = max(k[1] for k in weather)
    keys = sorted(k for k in set(weather) & set(pollution)
                  if k[1] == run and weather[k][0] is not None and pollution[k][0] is not None and k[0] in places)
    batch_id = run.strftime("%Y%m%dT%H%M%SZ")
    bronze = []
    for seq, key in enumerate(keys, start=1):
        w, p = weather[key][0], pollution[key][0]
        place = places[key[0]]
        stamp = max(w["fetched_at"], p["fetched_at"]).replace(tzinfo=None) - timedelta(hours=3)
        env = {"city_metadata": {"name": place["name"], "lat": place["lat"], "lon": place["lon"]},
               "ingestion_timestamp": stamp.isoformat(),
               "weather_raw_data": json.loads(w["body"]), "pollution_raw_data": json.loads(p["body"])}
        bronze.append((seq, batch_id, json.dumps(env)))
    _, _, kept = M.silver(bronze)
    groups = defaultdict(list)
    for r in kept:
        if r["country"] not in (None, ""):
            groups[r["country"]].append(r)
    measures = ["temperature_c", "pm2_5_level", "pm10_level", "humidity_pct", "co_level", "no2_level", "o3_level"]
    expected = []
    for i, country in enumerate(sorted(groups)):
        means = []
        for m in measures:
            vals = [r[m] for r in groups[country] if r[m] is not None]
            means.append(float(np.rint(sum(vals) / len(vals) * 100) / 100) if vals else None)
        expected.append((i, country, *means))
    got = spark_rows(P.hourly_run(spark, tables_dir(d), out_dir=str(tmp_path)))
    assert_same_rows(got, expected, cents=True)


def test_stale_locations(spark, case):
    d, weather, pollution, locations = case
    runs = sorted({k[1] for k in weather} | {k[1] for k in pollution})
    number = {run: i + 1 for i, run in enumerate(runs)}
    last = {}
    for key in set(weather) & set(pollution):
        if weather[key][0] is not None and pollution[key][0] is not None:
            last[key[0]] = max(last.get(key[0], 0), number[key[1]])
    expected = set()
    for r in locations:
        lid = r["location_id"]
        if lid not in last:
            expected.add((lid, None))
        elif len(runs) - last[lid] >= 3:
            expected.add((lid, len(runs) - last[lid]))
    got = {(r["location_id"], r["runs_since"]) for r in P.stale_locations(spark, tables_dir(d)).collect()}
    assert got == expected
