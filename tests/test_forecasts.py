"""Forecasts a day ahead: what they may rest on, and what they learn. Small histories are made up."""

import math
import random
from datetime import timedelta

from pyspark.sql import functions as F

from meteolake.operators import forecast
from meteolake.plans import forecasts
from tests.conftest import tables_dir

HOURS = "city string, _hour long, pm2_5_level double"


def history(hours, seed=1):
    """Two cities with their own levels and a daily rhythm, and one that starts late."""
    r = random.Random(seed)
    level = lambda base, h: base + 15 * math.sin(h % 24 / 24 * 2 * math.pi) + r.gauss(0, 2)
    rows = [(city, h, level(base, h)) for h in range(hours) for city, base in (("A", 40.0), ("B", 20.0)) if r.random() < 0.8]
    return rows + [("C", h, 30.0) for h in range(hours - 10, hours)]


def predicted(spark, rows):
    past = forecast.with_past(spark.createDataFrame(rows, HOURS)).checkpoint()
    return {(r["city"], r["_hour"]): r["predicted"] for r in forecast.past_forecasts(past).collect()}


def test_later_readings_change_nothing(spark):
    rows = history(400)
    whole = predicted(spark, rows)
    for cut in (70, 215, 311):
        changed = predicted(spark, [(c, h, v if h <= cut else 1000.0 - v) for c, h, v in rows if h <= cut or h % 3] + [("D", cut + 1, 7.0)])
        same = [key for key in changed if key in whole and key[1] <= cut + 24]
        assert any(h > cut for _, h in same)
        for key in same:
            assert changed[key] == whole[key] or math.isclose(changed[key], whole[key], rel_tol=1e-9)
    first = min(h for _, h, _ in rows)
    assert all((value is None) == (h < first + 24) for (_, h), value in whole.items())


def test_levels_and_rhythm_are_learned(spark):
    rows = history(600)
    found = predicted(spark, rows)
    late = [(found[c, h] - v) ** 2 for c, h, v in rows if h > 400 and c != "C"]
    assert math.sqrt(sum(late) / len(late)) < 4  # the noise alone gives 2, each city's mean about 11
    model = forecast.fit(forecast.with_past(spark.createDataFrame(rows, HOURS)))
    coming = {(r["city"], r["_hour"]): r["predicted"] for r in forecast.forecast(model).collect()}
    assert coming.keys() == {(c, h) for c in "ABC" for h in range(600, 624)}
    assert all(abs(coming[c, h] - base - 15 * math.sin(h % 24 / 24 * 2 * math.pi)) < 5 for h in range(600, 624) for c, base in (("A", 40), ("B", 20)))


def test_stored_history(spark, tmp_path):
    result = forecasts.pm25_forecast(spark, tables_dir("odd"), out_dir=str(tmp_path))
    assert result.columns == ["city", "hour", "actual", "baseline", "predicted"]
    assert result.where("predicted IS NULL OR isnan(predicted) OR abs(predicted) = double('inf')").isEmpty()
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors["hours"] > 0 and errors["predicted_error"] <= 1.05 * errors["baseline_error"]
    last = result.agg(F.max("hour")).first()[0]
    stored = spark.read.parquet(f"{tmp_path}/forecast")
    assert stored.agg(F.min("hour"), F.max("hour")).first() == (last + timedelta(hours=1), last + timedelta(hours=24))
    again = forecasts.forecast_from_model(spark, f"{tmp_path}/model", hours=2)
    assert again.count() * 12 == stored.count() and again.exceptAll(stored).isEmpty()


def test_no_readings(spark):
    past = forecast.with_past(spark.createDataFrame([], HOURS))
    assert forecast.past_forecasts(past).isEmpty() and forecast.forecast(forecast.fit(past)).isEmpty()
