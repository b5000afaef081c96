"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def micros_to_ts(micros: Column | str) -> Column:
    """Epoch microseconds to a UTC wall-clock ``timestamp_ntz``.

    Adding to the NTZ epoch keeps the result independent of
    ``spark.sql.session.timeZone``.
    """
    m = F.col(micros) if isinstance(micros, str) else micros
    return F.timestamp_add("MICROSECOND", m, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def day_of_micros(micros: Column | str) -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.to_date(micros_to_ts(micros))


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week containing ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    return F.trunc(d, "week")


def days_between_micros(start: Column, end: Column) -> Column:
    """Fractional days of 86,400 seconds from ``start`` to ``end`` microseconds."""
    return (end - start).cast("double") / F.lit(float(MICROS_PER_DAY))


def days_between_ts(start: Column, end: Column) -> Column:
    """Fractional days of 86,400 seconds between two timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(float(MICROS_PER_DAY))
