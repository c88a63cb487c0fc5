"""Time expressions: ISO-8601 instants, epoch milliseconds, aligned windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 UTC instant with a trailing Z, with or without a fraction.
ISO_INSTANT_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?Z$"

MICROS_PER_SECOND = 1_000_000


def parse_iso_instant(col: Column) -> Column:
    """Parse ``...T09:02:00.500Z`` to a timestamp kept to the millisecond.

    Anything else -- null, empty text, local formats, impossible dates such as
    month 13, ``NaN`` -- gives null.
    """
    valid = col.rlike(ISO_INSTANT_PATTERN)
    parsed = F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"))
    return F.when(valid, F.date_trunc("millisecond", parsed))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def time_bucket(ts: Column, seconds: int) -> Column:
    """Index of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.floor(micros / F.lit(width)).cast("long")


def add_seconds(ts: Column, seconds: float) -> Column:
    return ts + F.expr(f"INTERVAL {int(seconds * MICROS_PER_SECOND)} MICROSECONDS")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return floor_time(ts, 3600)


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(time_bucket(ts, 86_400).cast("int"))
