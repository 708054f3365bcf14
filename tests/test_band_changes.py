"""Changes of the PM2.5 band as readings stream in. The arrivals are made up."""

import json
import random
from datetime import datetime, timedelta

from meteolake.functions.bands import PM25_TOP
from meteolake.operators.silver import bronze_to_silver_rows
from meteolake.schemas import BRONZE
from meteolake.streaming.aggregates import band_changes_by_city

BANDS = ["Buena", "Moderada", "Dañina", PM25_TOP]


def envelope(city, time, level, temp=20.0):
    return json.dumps({
        "city_metadata": {"name": city}, "ingestion_timestamp": time.isoformat(),
        "weather_raw_data": {"name": city, "main": {"temp": temp}, "sys": {"country": "CL"}},
        "pollution_raw_data": {"list": [{"main": {"aqi": 1}, "components": {"pm2_5": level}}]},
    })


def expected(rows):
    """One reading after another, in the order of their own times."""
    found, last = {}, {}
    for r in sorted(rows, key=lambda r: (r["processed_timestamp"], r["batch_id"], r["record_seq"])):
        level = r["pm2_5_level"]
        if r["city"] is None or level is None:
            continue
        band = 0 if level < 12 else 1 if level <= 35 else 2 if level <= 55 else 3
        before = last.get(r["city"], band)
        if band != before:
            found[r["record_seq"]] = (r["batch_id"], r["city"], r["processed_timestamp"], level, BANDS[before], BANDS[band], band > before)
        last[r["city"]] = band
    return found


def test_late_readings_correct_the_changes(spark, tmp_path):
    r, start = random.Random(3), datetime(2026, 1, 20, 12)
    made = []
    for seq in range(120):
        run = start + timedelta(hours=r.choice([0, 5, 11, 12, 30, 80, 81]))
        city, level = r.choice(["Arica", "Lima", "Cusco", None]), r.choice([5, 12, 35, 36, 55, 90, None])
        time = run - timedelta(hours=3, minutes=r.choice([0, 0, 7, 20]))
        made.append((seq, f"{run:%Y%m%dT%H%M%SZ}", "a.json", start, envelope(city, time, level)))
    r.shuffle(made)
    # A late first copy with an impossible temperature takes its reading away.
    made.sort(key=lambda m: m[0] == 0)
    lone = start + timedelta(hours=50)
    batch = f"{lone:%Y%m%dT%H%M%SZ}"
    made.insert(0, (901, batch, "a.json", start, envelope("Lima", lone, 400)))
    made.append((900, batch, "a.json", start, envelope("Lima", lone, 400, temp=99.0)))
    cuts = [0, 45, 90, 100, len(made)]
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(made[low:high], BRONZE).coalesce(1).write.parquet(f"{tmp_path}/landing/{number}")
        found = band_changes_by_city(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out").collect()
        silver = bronze_to_silver_rows(spark.createDataFrame(made[:high], BRONZE)).collect()
        assert {f["record_seq"]: tuple(f)[1:] for f in found} == expected(silver)
        assert len(found) == len({f["record_seq"] for f in found}) > 0
