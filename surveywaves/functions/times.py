"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the timestamp's bucket index, counting intervals of `seconds` from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def gap_exceeds(start: Column, end: Column, seconds: int) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > seconds * MICROS_PER_SECOND
