"""Nearest places against a comparison of all pairs. Places are made up."""

import math
import random

import pytest

from meteolake.operators import nearest as N
from meteolake.plans import ingest
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def km(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1.0, math.sqrt(h))), 3)


@pytest.mark.parametrize("leaf", [1, 4, 64])
def test_equals_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(N, "LEAF", leaf)
    r = random.Random(5)
    anywhere = lambda: (round(math.degrees(math.asin(r.uniform(-1, 1))), 2), round(r.uniform(-180, 180), 2))
    town = lambda: (round(r.uniform(50, 50.02), 4), round(r.uniform(8, 8.02), 4))
    odd = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.99), (0.0, 0.0)]
    places = [("all", p) for p in [anywhere() for _ in range(150)] + [town() for _ in range(100)] + odd + [(50.01, 8.01)] * 40]
    places += [("town", town()) for _ in range(60)] + [("one", (1.0, 1.0))]
    rows = [(g, p) for g in ("all", "town", "one", "none") for p in [anywhere() for _ in range(40)] + [town() for _ in range(10)] + odd]
    given = spark.createDataFrame([(i, g, *p) for i, (g, p) in enumerate(places)], "place_id long, run string, lat double, lon double")
    asked = spark.createDataFrame([(i, g, *p) for i, (g, p) in enumerate(rows)], "row long, run string, lat double, lon double")
    found = {f["row"]: (f["distance_km"], f["place_id"]) for f in N.nearest(asked, given, ["row"], "run").collect()}
    expected = {i: min((km(p, q), j) for j, (h, q) in enumerate(places) if h == g) for i, (g, p) in enumerate(rows) if g != "none"}
    assert found.keys() == expected.keys()
    for i, (distance, place) in expected.items():
        # Sines may differ in the last bit, which can move a rounded distance by a metre.
        assert found[i][0] == pytest.approx(distance, abs=0.00101)
        assert found[i][1] == place or km(rows[i][1], places[found[i][1]][1]) == pytest.approx(distance, abs=0.00101)


@pytest.mark.parametrize("dataset,leaf", [("sf0.01", 2), ("odd", 64), ("sf0.1", 64)])
def test_failed_pollution_matches_sql(spark, duck, monkeypatch, dataset, leaf):
    monkeypatch.setattr(N, "LEAF", leaf)
    got = ingest.fill_failed_pollution(spark, tables_dir(dataset))
    cols, expected = duck(ingest.FILL_FAILED_POLLUTION_SQL, tables_dir(dataset))
    assert got.columns == cols and expected
    assert_same_rows(spark_rows(got), expected)
