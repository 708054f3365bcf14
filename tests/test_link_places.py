"""Linking readings to listed places. The small tables are made up."""

import json
from collections import defaultdict

from pyspark.sql import functions as F

from meteolake.operators.silver import link_places
from meteolake.plans import patterns as P
from meteolake.schemas import BRONZE, LOCATIONS
from tests.conftest import tables_dir


def test_name_and_both_coordinates_decide(spark):
    metadata = [
        {"name": " ÑUÑOA\t", "lat": -33.5, "lon": 1}, {"name": "Ñuñoa", "lat": -33.5, "lon": 2.0}, {"name": "Nunoa", "lat": -33.5, "lon": 1.0},
        {"name": "Lima", "lat": None, "lon": 3.0}, {"name": "Lima", "lat": "-12", "lon": 3.0}, {"lon": 4.0}, {"name": "Lima", "lat": 1.0, "lon": 3.0},
    ]
    # Readings of one batch need different times or names to stay apart.
    raw = [json.dumps({"city_metadata": m, "ingestion_timestamp": f"2026-01-20T12:00:0{i}", "weather_raw_data": {"main": {"temp": 9}}})
           for i, m in enumerate(metadata)]
    bronze = spark.createDataFrame([(i, "20260120T150000Z", "f", None, r) for i, r in enumerate(raw)], BRONZE)
    nan = float("nan")
    listed = [(9, "ñuñoa", -33.5, 1.0), (8, " Ñuñoa", -33.5, 1.0), (7, "LIMA ", None, 3.0), (6, None, nan, 4.0), (5, "Cusco", 1.0, 1.0)]
    found = link_places(bronze, spark.createDataFrame(listed, LOCATIONS))
    assert {r["record_seq"]: (r["matches"], r["location_id"]) for r in found.collect()} == {
        0: (2, 8), 1: (0, None), 2: (0, None), 3: (1, 7), 4: (1, 7), 5: (1, 6), 6: (0, None),
    }


def test_stored_readings_equal_a_lookup(spark):
    tdir = tables_dir("odd")
    ids = defaultdict(list)
    for row in P.tables.read_locations(spark, tdir).collect():
        ids[row["name"] and row["name"].strip().lower(), row["lat"], row["lon"]].append(row["location_id"])
    raw = {r["record_seq"]: r["raw"] for r in P.tables.bronze(spark, tdir).collect()}
    found = P.link_places(spark, tdir).collect()
    assert len(found) == P.silver.bronze_to_silver_rows(P.tables.bronze(spark, tdir)).agg(F.count("*")).first()[0] > 0
    for row in found:
        place = json.loads(raw[row["record_seq"]]).get("city_metadata", {})
        same = ids[row["city"] and row["city"].lower(), place.get("lat"), place.get("lon")]
        assert (row["matches"], row["location_id"]) == (len(same), min(same, default=None))
    assert any(row["matches"] for row in found)
