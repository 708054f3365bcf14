"""Batch ids, local wall clock and ISO text.

A batch id is the UTC run time as ``yyyyMMdd'T'HHmmss'Z'``, so ids sort in
time order. Partition keys and report dates use the local wall clock of the
polled region; the zone is a parameter. Every conversion here goes through
``TIMESTAMP_NTZ`` values and explicit zones, so results do not depend on the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions._col import as_col

LOCAL_ZONE = "America/Santiago"
BATCH_ID_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
_BATCH_ID_PATTERN = r"^[0-9]{8}T[0-9]{6}Z$"
# ISO local date-time with an optional 1-6 digit fraction; T or a space.
_LOCAL_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def batch_utc_wall(batch_id) -> Column:
    """Batch id to its UTC wall clock as TIMESTAMP_NTZ (NULL when malformed)."""
    b = as_col(batch_id)
    return F.when(b.rlike(_BATCH_ID_PATTERN), F.to_timestamp_ntz(b, F.lit(BATCH_ID_FORMAT)))


def batch_instant(batch_id) -> Column:
    """Batch id to the run's instant (TIMESTAMP)."""
    b = as_col(batch_id)
    return F.try_to_timestamp(F.when(b.rlike(_BATCH_ID_PATTERN), b), F.lit("yyyyMMdd'T'HHmmssX"))


def batch_id_of_local_time(local, zone: str = LOCAL_ZONE) -> Column:
    """The batch id of a run at a local wall clock (TIMESTAMP_NTZ); of a wall
    clock that occurs twice, the earlier one."""
    return F.date_format(F.convert_timezone(F.lit(zone), F.lit("UTC"), as_col(local)), BATCH_ID_FORMAT)


def batch_local_time(batch_id, zone: str = LOCAL_ZONE) -> Column:
    """Batch id to the local wall clock of the run in ``zone`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), batch_utc_wall(batch_id))


def instant_local_time(ts, zone: str = LOCAL_ZONE) -> Column:
    """An instant (TIMESTAMP) to its wall clock in ``zone`` (TIMESTAMP_NTZ).

    Counts from 1970 in UTC: the session's own wall clock shows some instants
    twice when clocks are set back."""
    seconds = F.unix_micros(as_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def parse_local_timestamp(text) -> Column:
    """ISO local date-time text to TIMESTAMP_NTZ, microseconds kept.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` or a space instead of ``T``, with an
    optional fraction of 1 to 6 digits; anything else, or an impossible date,
    gives NULL. No zone is applied.
    """
    t = as_col(text)
    return F.when(t.rlike(_LOCAL_TS_PATTERN), t.try_cast("timestamp_ntz"))


def iso_text(ts) -> Column:
    """TIMESTAMP_NTZ to ``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` when the
    fraction is not zero (Python's ``isoformat``)."""
    ts = as_col(ts)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(fraction == F.lit("000000"), whole).otherwise(F.concat(whole, F.lit("."), fraction))


def wall_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ wall clock,
    computed from its date and time fields so that no session time zone (and
    no daylight-saving shift) is involved."""
    ts = as_col(ts)
    day_micros = F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
    clock = (F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60)).cast("bigint") * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    return day_micros + clock + seconds
