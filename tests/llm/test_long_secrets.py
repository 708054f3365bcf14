"""Secrets of any length. The keys are made up for the test."""

from pyspark.sql import functions as F

from meteolake.llm import personal_data


def test_a_long_secret_is_redacted_whole(spark):
    key = "eyJh0bGci9" * 300
    df = spark.createDataFrame([(f"config token={key} end",)] * 5, "text string")
    found = personal_data.find_personal_data(df).select(personal_data.redacted(F.col("text"), F.col("personal_data")))
    assert {r[0] for r in found.collect()} == {"config [SECRET] end"}
