"""Time expressions that do not depend on the session time zone.

Sale times (``date_vente``, ``created_at``) are local wall-clock times
(TIMESTAMP_NTZ); delivery and load times (``recu_le``, ``horodatage``) are UTC
instants (TIMESTAMP).  Comparisons between the two read the wall-clock time as
UTC and are done on microseconds since the epoch, which keeps them exact
whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def instant_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP (an instant)."""
    return F.unix_micros(col_of(ts))


def day_start_micros(day: str | Column) -> Column:
    """Microseconds since the epoch of midnight UTC at the start of a DATE."""
    return F.unix_date(col_of(day)).cast("long") * F.lit(MICROS_PER_DAY)


def slot_start_micros(ts: str | Column, minutes: int) -> Column:
    """Start of the ``minutes``-long clock slot holding a TIMESTAMP_NTZ read as UTC.

    ``minutes`` divides an hour or is a whole number of hours within a day.
    """
    ts = col_of(ts)
    minute_of_day = F.hour(ts).cast("long") * 60 + F.minute(ts).cast("long")
    slot = F.floor(minute_of_day / F.lit(minutes)) * F.lit(minutes)
    return day_start_micros(F.to_date(ts)) + slot * F.lit(MICROS_PER_MINUTE)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return F.date_from_unix_date(
        F.floor(instant_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def micros_to_wall_clock(micros: Column) -> Column:
    """TIMESTAMP_NTZ whose UTC reading is ``micros`` since the epoch."""
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    rest = micros - days.cast("long") * F.lit(MICROS_PER_DAY)
    base = F.to_timestamp_ntz(F.date_from_unix_date(days).cast("string"))
    return F.timestamp_add("MICROSECOND", rest, base)


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ read as a UTC time."""
    ts = col_of(ts)
    seconds = (F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60)
    fraction = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return day_start_micros(F.to_date(ts)) + seconds * F.lit(1_000_000) + fraction
