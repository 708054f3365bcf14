"""Helpers over the stored silver history (``observations``).

The history can hold a batch twice when it was loaded twice; such rows are
identical, so a reading is identified by (batch_id, record_seq).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.numeric import nan_to_null
from meteolake.functions.text import null_tokens

READING_KEYS = ["batch_id", "record_seq"]
DATE_KEYS = ["year", "month", "day"]


def distinct_readings(obs: DataFrame, columns=None) -> DataFrame:
    """Each (batch_id, record_seq) once, projected onto ``columns`` first so
    that the deduplicating exchange carries only what the caller needs.

    Rows sharing (batch_id, record_seq) are whole copies of one silver row,
    so a ``distinct`` over the projected columns removes exactly the
    repeats. It plans as a hash aggregate without aggregate buffers
    (partial before the exchange), where ``dropDuplicates`` would need
    sort-based ``first()`` buffers for the text columns.
    """
    wanted = list(dict.fromkeys(READING_KEYS + list(columns if columns is not None else obs.columns)))
    return obs.select(*wanted).distinct()


def known(c: str):
    """The measure with NaN as NULL (NaN is a missing reading)."""
    return nan_to_null(c)


def valid_country(c: str = "country"):
    """A country usable as a group: not NULL and not the empty string."""
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def empty_to_null(df: DataFrame, columns=("city", "country", "weather_desc")) -> DataFrame:
    """Empty text becomes NULL, as a reader of the silver CSV sees it."""
    return df.withColumns({c: null_tokens(c, ("",)) for c in columns if c in df.columns})


def newest_batch(obs: DataFrame):
    """(year, month, day, batch_id) of the largest batch of the newest local
    date, or None for an empty history. One small aggregate over four
    columns; the caller filters on the returned literals, so the scan can
    prune partitions and row groups."""
    row = obs.select(F.max(F.struct(*DATE_KEYS, "batch_id")).alias("m")).first()
    if row is None or row["m"] is None:
        return None
    m = row["m"]
    return (m["year"], m["month"], m["day"], m["batch_id"])


def newest_batches_of_day(obs: DataFrame, n: int = 2):
    """The newest local date and its ``n`` largest batch ids, oldest first."""
    newest = newest_batch(obs)
    if newest is None:
        return None, []
    year, month, day, _ = newest
    ids = (
        obs.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
        .select("batch_id")
        .distinct()
        .orderBy(F.col("batch_id").desc())
        .limit(n)
        .collect()
    )
    return (year, month, day), sorted(r["batch_id"] for r in ids)


def batch_rows(obs: DataFrame, batch_id: str, date=None) -> DataFrame:
    """Rows of one batch; the date literal, when given, prunes partitions."""
    cond = F.col("batch_id") == F.lit(batch_id)
    if date is not None:
        year, month, day = date
        cond = cond & (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
    return obs.where(cond)
