"""Declared schemas of every stored table and layer; nothing is inferred."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _schema(
    ("location_id", LongType()),
    ("name", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
)

RESPONSES = _schema(
    ("response_id", LongType()),
    ("location_id", LongType()),
    ("run_ts", TimestampType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

BRONZE = _schema(
    ("record_seq", LongType()),
    ("batch_id", StringType()),
    ("file_name", StringType()),
    ("arrived_at", TimestampType()),
    ("raw", StringType()),
)

LOAD_LOG = _schema(
    ("load_id", LongType()),
    ("batch_id", StringType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("outcome", StringType()),
)

# The fifteen silver columns, in the order the reports and the database use.
SILVER_COLUMNS = [
    "city",
    "country",
    "temperature_c",
    "feels_like_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_ms",
    "weather_desc",
    "aqi",
    "co_level",
    "no2_level",
    "o3_level",
    "pm2_5_level",
    "pm10_level",
    "processed_timestamp",
]

SILVER_TYPES = {
    "city": StringType(),
    "country": StringType(),
    "temperature_c": DoubleType(),
    "feels_like_c": DoubleType(),
    "humidity_pct": DoubleType(),
    "pressure_hpa": DoubleType(),
    "wind_speed_ms": DoubleType(),
    "weather_desc": StringType(),
    "aqi": IntegerType(),
    "co_level": DoubleType(),
    "no2_level": DoubleType(),
    "o3_level": DoubleType(),
    "pm2_5_level": DoubleType(),
    "pm10_level": DoubleType(),
    "processed_timestamp": TimestampNTZType(),
}

SILVER = StructType([StructField(c, SILVER_TYPES[c], True) for c in SILVER_COLUMNS])

# Silver as written by the transform: the fifteen columns, then the row's
# position in its batch, the batch and the local-date partition keys.
SILVER_WITH_KEYS = StructType(
    SILVER.fields
    + [
        StructField("record_seq", LongType(), True),
        StructField("batch_id", StringType(), True),
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("day", IntegerType(), True),
    ]
)

# The stored history of silver rows, keys first.
OBSERVATIONS = StructType(
    [
        StructField("record_seq", LongType(), True),
        StructField("batch_id", StringType(), True),
    ]
    + SILVER.fields
    + [
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("day", IntegerType(), True),
    ]
)

# Measures whose per-country means the summary reports, in report order.
SUMMARY_MEASURES = [
    "temperature_c",
    "pm2_5_level",
    "pm10_level",
    "humidity_pct",
    "co_level",
    "no2_level",
    "o3_level",
]

LOCATION_COUNTRIES = StructType([StructField("location_id", LongType(), True), StructField("country", StringType(), True)])

# Columns of the pollution ranking, in report order.
RANKING_COLUMNS = [
    "city",
    "country",
    "pm2_5_level",
    "pm25_label",
    "co_level",
    "co_label",
    "no2_level",
    "no2_label",
    "o3_level",
    "o3_label",
    "temperature_c",
    "weather_label",
]

__all__ = [
    "LOCATIONS",
    "LOCATION_COUNTRIES",
    "RESPONSES",
    "BRONZE",
    "LOAD_LOG",
    "SILVER_COLUMNS",
    "SILVER_TYPES",
    "SILVER",
    "SILVER_WITH_KEYS",
    "OBSERVATIONS",
    "SUMMARY_MEASURES",
    "RANKING_COLUMNS",
]
