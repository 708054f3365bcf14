"""Cleaning of flattened readings: type, normalise, deduplicate, validate.

The order matters and is kept: normalise, deduplicate, require temperature,
range check. Deduplication runs before validation, so when the first row of
a key is invalid and a later one valid, both are lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.numeric import finite, parse_decimal, whole_int
from meteolake.functions.text import capitalize, fill_default, strip_text
from meteolake.schemas import SILVER_COLUMNS

MEASURES = [
    "temperature_c",
    "feels_like_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_ms",
    "co_level",
    "no2_level",
    "o3_level",
    "pm2_5_level",
    "pm10_level",
]
DEDUP_KEYS = ("batch_id", "city", "processed_timestamp")
TEMPERATURE_RANGE = (-90.0, 60.0)


def type_and_normalise(flat: DataFrame, default_country: str = "Unknown") -> DataFrame:
    """Typed, normalised readings: every measure a double (NaN-free), aqi an
    int, text stripped; a missing country becomes ``default_country`` before
    stripping (so a blank one stays blank), descriptions in sentence case.

    Written as three stacked projections (stripped text, guarded cast,
    finite check). Each intermediate is referenced twice and is not cheap,
    so the optimizer keeps the projections apart and every regular
    expression runs once per value instead of once per use.
    """
    numeric = [m for m in MEASURES + ["aqi"] if m in flat.columns]
    text = {"_s_" + m: strip_text(m) for m in numeric}
    if "weather_desc" in flat.columns:
        text["_s_weather_desc"] = strip_text("weather_desc")
    staged = flat.withColumns(text)
    staged = staged.withColumns({"_v_" + m: parse_decimal("_s_" + m) for m in numeric})
    typed = {m: finite(F.col("_v_" + m)) for m in numeric if m != "aqi"}
    if "aqi" in numeric:
        typed["aqi"] = whole_int(F.col("_v_aqi"))
    if "city" in flat.columns:
        typed["city"] = strip_text("city")
    if "country" in flat.columns:
        typed["country"] = strip_text(fill_default("country", default_country))
    if "weather_desc" in flat.columns:
        typed["weather_desc"] = capitalize("_s_weather_desc")
    out = staged.withColumns(typed)
    return out.drop(*[c for c in out.columns if c.startswith("_s_") or c.startswith("_v_")])


def dedup_first(df: DataFrame, keys=DEDUP_KEYS, order: str = "record_seq") -> DataFrame:
    """One row per ``keys`` (NULL equal to NULL): the row with the smallest
    ``order`` value, whatever its other values.

    Written as an aggregate of ``min(struct(order, ...))`` so that Spark
    combines rows map-side before the shuffle: a hot key costs one row per
    map task, not one task holding all its rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in [order] + rest]).select(*df.columns)


def drop_missing(df: DataFrame, required=("temperature_c",)) -> DataFrame:
    """Drop rows with NULL in any required column (NaN is already NULL)."""
    return df.na.drop(how="any", subset=list(required))


def filter_range(df: DataFrame, column: str = "temperature_c", lo: float = TEMPERATURE_RANGE[0], hi: float = TEMPERATURE_RANGE[1]) -> DataFrame:
    """Keep ``lo < column < hi``; both ends excluded, NULL dropped."""
    c = F.col(column)
    return df.where((c > F.lit(lo)) & (c < F.lit(hi)))


def clean_observations(flat: DataFrame) -> DataFrame:
    """Flattened text readings to cleaned silver rows (see module docstring)."""
    typed = type_and_normalise(flat)
    deduped = dedup_first(typed)
    return filter_range(drop_missing(deduped))


def silver_columns(df: DataFrame, keys=("record_seq", "batch_id")) -> DataFrame:
    """Project onto ``keys`` followed by the fifteen silver columns."""
    return df.select(*keys, *SILVER_COLUMNS)
