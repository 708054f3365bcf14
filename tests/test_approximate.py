"""Approximate aggregates against exact answers computed in Python."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from meteolake.plans import history as H
from tests.conftest import tables_dir


def observations(dataset):
    return pq.read_table(f"{tables_dir(dataset)}/observations.parquet").to_pylist()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_distinct_cities_within_error(spark, dataset):
    cities, readings = defaultdict(set), defaultdict(int)
    for r in observations(dataset):
        key = (r["year"], r["month"], r["day"])
        readings[key] += 1
        if r["city"] is not None:
            cities[key].add(r["city"])
    got = {(r["year"], r["month"], r["day"]): r for r in H.approx_distinct_cities_daily(spark, tables_dir(dataset)).collect()}
    assert set(got) == set(readings)
    for key, n in readings.items():
        exact = len(cities[key])
        assert got[key]["readings"] == n
        allowed = 2 if exact < 40 else 0.05 * exact
        assert abs(got[key]["cities"] - exact) <= allowed


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_rank_window(spark, dataset):
    seen, values = set(), defaultdict(list)
    for r in observations(dataset):
        key = (r["batch_id"], r["record_seq"])
        if key in seen:
            continue
        seen.add(key)
        pm, country = r["pm2_5_level"], r["country"]
        if country in (None, "") or pm is None or math.isnan(pm):
            continue
        values[country].append(pm)
    got = {r["country"]: r for r in H.approx_pm25_quantiles(spark, tables_dir(dataset)).collect()}
    assert set(got) == set(values)
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[country]["n"] == n
        for q, col in [(0.5, "p50"), (0.95, "p95")]:
            target = math.ceil(q * n)
            v = got[country][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n
