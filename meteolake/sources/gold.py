"""Gold report folders: one partition per report date, header CSV.

A later run on the same day replaces that day's partition and leaves other
report dates untouched. Text is written and read by silver's rules, so empty text
and line breaks survive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, DoubleType, StructField, StructType

from meteolake.schemas import RANKING_COLUMNS, SUMMARY_MEASURES
from meteolake.sources.lake import clear_partition, replace_partitions
from meteolake.sources.silver import CSV_OPTIONS, READ_OPTIONS

RANKING_SCHEMA = StructType(
    [
        StructField(c, StringType() if c in ("city", "country") or c.endswith("_label") else DoubleType(), True)
        for c in RANKING_COLUMNS
    ]
    + [StructField("rank", IntegerType(), True), StructField("report_date", DateType(), True)]
)

SUMMARY_SCHEMA = StructType(
    [StructField("row_index", IntegerType(), True), StructField("country", StringType(), True)]
    + [StructField(m, DoubleType(), True) for m in SUMMARY_MEASURES]
    + [StructField("report_date", DateType(), True)]
)


def write_report(df: DataFrame, root: str, report_date) -> None:
    """Publish ``df`` under ``report_date``, replacing that date's report."""
    dated = df.withColumn("report_date", F.lit(report_date).cast("date"))
    replace_partitions(dated.coalesce(1), root, ["report_date"], fmt="csv", **CSV_OPTIONS)


def write_reports(df: DataFrame, root: str) -> None:
    """Publish rows that carry their own ``report_date``, replacing the
    report of every date present."""
    replace_partitions(df, root, ["report_date"], fmt="csv", **CSV_OPTIONS)


def replace_reports(df: DataFrame, root: str, dates: list[str]) -> None:
    """As :func:`write_reports`, for exactly ``dates``: a date for which
    ``df`` has no rows is left with an empty report."""
    df = df.checkpoint()
    present = {str(r["report_date"]) for r in df.select("report_date").distinct().collect()}
    write_reports(df, root)
    for date in set(dates) - present:
        clear_partition(df.sparkSession, f"{root}/report_date={date}", df.drop("report_date").schema, "csv", **CSV_OPTIONS)


def read_report(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(root)
