"""Bronze envelopes: parse, classify, flatten and stamp.

An envelope is one JSON object with ``city_metadata`` ({name, lat, lon}),
``ingestion_timestamp`` (local ISO text), ``weather_raw_data`` and
``pollution_raw_data`` (the two endpoint payloads, verbatim).

Nesting rules: an absent key is fine and yields NULL leaves, but a key that
is present (a JSON null counts as present) must have the right shape, or the
whole envelope is rejected while the rest of the batch continues.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.json import accept_repeated_keys, is_object, json_kind, parse_strict, path_present, path_string, path_text
from meteolake.functions.time import LOCAL_ZONE, batch_local_time, parse_local_timestamp

ENV = "_env"
W = "$.weather_raw_data"
P = "$.pollution_raw_data"
P0 = "$.pollution_raw_data.list[0]"

# Flattened weather fields: output column -> JSON path in the envelope.
WEATHER_PATHS = {
    "city": "$.city_metadata.name",
    "country": W + ".sys.country",
    "temperature_c": W + ".main.temp",
    "feels_like_c": W + ".main.feels_like",
    "humidity_pct": W + ".main.humidity",
    "pressure_hpa": W + ".main.pressure",
    "wind_speed_ms": W + ".wind.speed",
    "weather_desc": W + ".weather[0].description",
}

# Flattened pollution fields, read from the first element of the list only.
POLLUTION_PATHS = {
    "aqi": P0 + ".main.aqi",
    "co_level": P0 + ".components.co",
    "no2_level": P0 + ".components.no2",
    "o3_level": P0 + ".components.o3",
    "pm2_5_level": P0 + ".components.pm2_5",
    "pm10_level": P0 + ".components.pm10",
}

# Shape checks in order: (reason, path that must be an object when present,
# path whose presence triggers the check).
_OBJECT_RULES = [
    ("city_metadata_not_object", "$.city_metadata", "$.city_metadata"),
    ("weather_not_object", W, W),
    ("weather_sys_not_object", W + ".sys", W + ".sys"),
    ("weather_main_not_object", W + ".main", W + ".main"),
    ("weather_wind_not_object", W + ".wind", W + ".wind"),
    ("weather_list_unusable", W + ".weather[0]", W + ".weather"),
    ("pollution_not_object", P, P),
    ("pollution_list_unusable", P0, P + ".list"),
    ("pollution_main_not_object", P0 + ".main", P0 + ".main"),
    ("pollution_components_not_object", P0 + ".components", P0 + ".components"),
]


def parse_envelopes(bronze: DataFrame, raw: str = "raw") -> DataFrame:
    """Add the parsed envelope (``_env``, VARIANT or NULL) to bronze rows.

    The variant comes out of a one-element ``explode`` on purpose: filters
    on the shape checks cannot be pushed below a generator, so the optimizer
    never substitutes the parse into each of the two dozen checks that read
    the envelope, and every line is parsed exactly once.
    """
    accept_repeated_keys(bronze.sparkSession)
    return bronze.withColumn(ENV, F.explode(F.array(parse_strict(raw))))


def reject_reason(env=ENV):
    """NULL for a usable envelope, else a short code saying what is wrong."""
    v = F.col(env) if isinstance(env, str) else env
    expr = F.when(v.isNull(), F.lit("invalid_json")).when(~is_object(v), F.lit("not_object"))
    for reason, must_be_object, trigger in _OBJECT_RULES:
        expr = expr.when(path_present(v, trigger) & ~is_object(v, must_be_object), F.lit(reason))
    return expr


def classify(bronze: DataFrame, raw: str = "raw") -> DataFrame:
    """Bronze rows with ``_env``, ``kind``, ``reason`` and ``accepted``."""
    return (
        parse_envelopes(bronze, raw)
        .withColumn("kind", json_kind(ENV))
        .withColumn("reason", reject_reason(ENV))
        .withColumn("accepted", F.col("reason").isNull())
    )


def reject_malformed(bronze: DataFrame) -> DataFrame:
    """One row per bronze row: record_seq, batch_id, accepted, reason."""
    return classify(bronze).select("record_seq", "batch_id", "accepted", "reason")


def quarantine(bronze: DataFrame) -> DataFrame:
    """Rejected bronze rows with their reason, raw text kept for inspection."""
    return classify(bronze).where(~F.col("accepted")).select(
        "record_seq", "batch_id", "reason", "raw"
    )


def flatten_fields(env=ENV) -> dict:
    """Column expressions for every flattened field, as text."""
    v = F.col(env) if isinstance(env, str) else env
    fields = {name: path_text(v, path) for name, path in WEATHER_PATHS.items()}
    fields.update({name: path_text(v, path) for name, path in POLLUTION_PATHS.items()})
    return fields


def ingestion_text(env=ENV):
    """The envelope's ingestion_timestamp when it is a JSON string, else NULL."""
    return path_string(env, "$.ingestion_timestamp")


def flatten_classified(classified: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Flatten classified bronze rows (see :func:`classify`), keeping the
    ``accepted`` flag and ``reason``: record_seq, batch_id, the eight weather
    and six pollution fields as text, ``processed_timestamp`` and
    ``from_fallback``."""
    stamp = parse_local_timestamp(ingestion_text(ENV))
    cols = [F.col("record_seq"), F.col("batch_id"), F.col("accepted"), F.col("reason")]
    if "raw" in classified.columns:
        cols.append(F.when(~F.col("accepted"), F.col("raw")).alias("raw"))
    cols += [expr.alias(name) for name, expr in flatten_fields(ENV).items()]
    cols += [
        F.coalesce(stamp, batch_local_time("batch_id", zone)).alias("processed_timestamp"),
        stamp.isNull().alias("from_fallback"),
    ]
    return classified.select(*cols)


def accepted_flat(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Accepted envelopes, flattened (see :func:`flatten_classified`)."""
    flat = flatten_classified(classify(bronze), zone)
    return flat.where(F.col("accepted")).drop("accepted", "reason", "raw")


def flatten_weather(bronze: DataFrame) -> DataFrame:
    flat = accepted_flat(bronze)
    return flat.select("record_seq", "batch_id", *WEATHER_PATHS.keys())


def flatten_pollution(bronze: DataFrame) -> DataFrame:
    flat = accepted_flat(bronze)
    return flat.select("record_seq", "batch_id", *POLLUTION_PATHS.keys())


def stamp_processed(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return accepted_flat(bronze, zone).select(
        "record_seq", "batch_id", "processed_timestamp", "from_fallback"
    )


def parse_ingestion(bronze: DataFrame) -> DataFrame:
    """Accepted envelopes with their ingestion text, parsed value and flag."""
    parsed = classify(bronze).where(F.col("accepted"))
    text = ingestion_text(ENV)
    return parsed.select(
        "record_seq",
        text.alias("ingestion_text"),
        parse_local_timestamp(text).alias("parsed"),
    ).withColumn("ok", F.col("parsed").isNotNull())


def read_kinds(bronze: DataFrame) -> DataFrame:
    """Kind of JSON value each bronze line holds."""
    return parse_envelopes(bronze).select("record_seq", "batch_id", json_kind(ENV).alias("kind"))
