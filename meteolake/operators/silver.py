"""Bronze to silver: the transform step as one plan.

Reject malformed envelopes, flatten, type and normalise, deduplicate within
each batch, drop missing temperatures and out-of-range readings, then add the
local-date partition keys of the batch. The only shuffle is the
deduplication exchange, keyed by (batch_id, city, processed_timestamp).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.json import json_kind
from meteolake.functions.numeric import nan_to_null
from meteolake.functions.text import strip_text
from meteolake.functions.time import LOCAL_ZONE, batch_local_time
from meteolake.operators.envelope import ENV, accepted_flat, classify, flatten_classified, parse_envelopes
from meteolake.operators.quality import clean_observations
from meteolake.schemas import SILVER_COLUMNS


def with_date_keys(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add year, month, day: the local date of each row's batch run."""
    local = batch_local_time("batch_id", zone)
    return df.withColumns(
        {
            "year": F.year(local),
            "month": F.month(local),
            "day": F.dayofmonth(local),
        }
    )


def silver_from_flat(flat: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Silver rows from accepted, flattened envelopes (text fields and
    processed_timestamp), each batch deduplicated on its own."""
    cleaned = clean_observations(flat.drop("from_fallback", "accepted", "reason", "raw"))
    return with_date_keys(cleaned, zone).select(
        *SILVER_COLUMNS, "record_seq", "batch_id", "year", "month", "day"
    )


def bronze_to_silver_rows(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Silver rows for every batch present in ``bronze``, each batch
    deduplicated on its own. Columns: the fifteen silver columns, then
    record_seq, batch_id, year, month, day."""
    return silver_from_flat(accepted_flat(bronze, zone), zone)


def split_bronze(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Every bronze row flattened once: ``accepted`` and ``reason``, the
    text fields and processed_timestamp, and the raw text only for rejected
    rows (for the quarantine). Compact enough to persist, so that silver and
    quarantine are both written from one parse."""
    return flatten_classified(classify(bronze), zone)


def quarantine_from_split(split: DataFrame) -> DataFrame:
    return split.where(~F.col("accepted")).select("record_seq", "batch_id", "reason", "raw")


def _place_key(name, lat, lon) -> list:
    """What tells places apart: the name without case or surrounding space, and both coordinates."""
    return [F.lower(strip_text(name)).alias("_name"), nan_to_null(lat).alias("_lat"), nan_to_null(lon).alias("_lon")]


def link_places(bronze: DataFrame, locations: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Silver readings with the listed place they belong to: how many entries
    of the list have their name and coordinates, and the smallest id of these.

    A missing name or coordinate agrees with a missing one only. The list is
    reduced to one row per name and coordinates before the join, so a place
    listed many times multiplies no reading.
    """
    at = lambda c: F.try_variant_get(ENV, f"$.city_metadata.{c}", "variant")
    number = lambda c: F.when(json_kind(at(c)) == "number", F.try_variant_get(ENV, f"$.city_metadata.{c}", "double"))
    places = parse_envelopes(bronze.select("batch_id", "record_seq", "raw")).select(
        "batch_id", "record_seq", number("lat").alias("lat"), number("lon").alias("lon")
    )
    readings = bronze_to_silver_rows(bronze, zone).select("record_seq", "batch_id", "city", "processed_timestamp")
    readings = readings.join(places, ["batch_id", "record_seq"]).select("*", *_place_key("city", "lat", "lon"))
    listed = locations.select("location_id", *_place_key("name", "lat", "lon")).groupBy("_name", "_lat", "_lon").agg(
        F.count(F.lit(1)).alias("matches"), F.min("location_id").alias("location_id")
    )
    same = [readings[c].eqNullSafe(listed[c]) for c in ("_name", "_lat", "_lon")]
    return readings.join(listed, same, "left").select(
        "record_seq", "batch_id", "city", "processed_timestamp", F.coalesce("matches", F.lit(0)).alias("matches"), "location_id"
    )
