"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_micros(ts)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, as a DATE."""
    days = F.floor(utc_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def format_dates(ts: Column) -> dict[str, Column]:
    """Year text, 'MM/dd/yyyy' and 'yyyy-MM-dd HH:mm:ss' of a timestamp in UTC.

    The wall clock is derived from epoch microseconds, so the result is the
    same whatever the session time zone; fractions of a second are truncated.
    """
    micros = utc_micros(ts)
    day = utc_day(ts)
    second_of_day = F.floor(
        (micros - F.floor(micros / F.lit(_MICROS_PER_DAY)) * F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000)
    ).cast("int")
    hh = F.lpad((second_of_day / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((second_of_day % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((second_of_day % 60).cast("string"), 2, "0")
    return {
        "year": F.lpad(F.year(day).cast("string"), 4, "0"),
        "us_date": F.date_format(day, "MM/dd/yyyy"),
        "ts_text": F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss),
    }
