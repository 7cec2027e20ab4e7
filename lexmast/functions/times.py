"""UTC dates and time windows, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmast.functions.numbers import floor_div

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def slot_start(timestamp: Column | str, hours: int) -> Column:
    """Return the start of a timestamp's tumbling window. Windows are aligned to midnight UTC."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, hours * MICROS_PER_HOUR))


def plus_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)
