"""UTC calendar fields of timestamps that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def truncate(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return truncate(ts, MICROS_PER_HOUR)


def utc_minute(ts: Column) -> Column:
    """The timestamp truncated to its minute."""
    return truncate(ts, MICROS_PER_MINUTE)
