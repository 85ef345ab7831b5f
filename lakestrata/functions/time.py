"""Calendar days in UTC, whatever the session time zone.

Casting between timestamps and dates uses the session time zone; these
helpers go through epoch counts instead, so a job gives the same days on
a session set to any zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(day: str | Column) -> Column:
    """Epoch microseconds of a date's midnight in UTC."""
    c = F.col(day) if isinstance(day, str) else day
    return F.unix_date(c).cast("long") * F.lit(MICROS_PER_DAY)
