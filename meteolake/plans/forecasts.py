"""Forecasting PM2.5, and how good the forecasts are."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import forecast
from meteolake.operators.patterns import hourly_means, wall_hour
from meteolake.sources import tables
from meteolake.sources.lake import kept, work_folder

MODEL_TABLES = ("cities", "clock", "weights")


def pm25_forecast(spark: SparkSession, tables_dir: str, test_days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Forecasts for the last ``test_days`` of the history, each made a day
    ahead, beside what was measured and the city's mean before these days.

    Under ``out_dir`` it writes the fitted ``model``, the ``forecast`` of the
    24 hours after the history, and ``errors``: the root mean square errors of
    the forecasts and of the mean."""
    root = out_dir or work_folder(spark, "forecast")
    hours = hourly_means(tables.observations(spark, tables_dir)).drop("readings")
    past = kept(forecast.with_past(hours), "hours")
    for name, table in forecast.fit(past).items():
        table.write.mode("overwrite").parquet(f"{root}/model/{name}")
    forecast_from_model(spark, f"{root}/model").write.mode("overwrite").parquet(root + "/forecast")

    start = (past.agg(F.max("_hour")).first()[0] or 0) - 24 * test_days
    baseline = past.where(F.col("_hour") <= start).groupBy("city").agg(F.avg("pm2_5_level").alias("baseline"))
    tested = forecast.past_forecasts(past).where(F.col("_hour") > start).join(baseline, "city", "left")
    result = kept(
        tested.select("city", wall_hour(F.col("_hour")).alias("hour"), F.col("pm2_5_level").alias("actual"), "baseline", "predicted"), "tested"
    )
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), 2))).alias(c + "_error")
    both = result.where("baseline IS NOT NULL AND predicted IS NOT NULL")
    both.agg(F.count("*").alias("hours"), error("predicted"), error("baseline")).write.mode("overwrite").parquet(root + "/errors")
    return result


def forecast_from_model(spark: SparkSession, model_dir: str, hours: int = 24) -> DataFrame:
    """Every city's PM2.5 in the ``hours`` after those that a stored model was fitted on."""
    model = {name: spark.read.parquet(f"{model_dir}/{name}") for name in MODEL_TABLES}
    return forecast.forecast(model, hours).select("city", wall_hour(F.col("_hour")).alias("hour"), F.col("predicted").alias("pm2_5_level"))
