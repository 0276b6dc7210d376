"""Timestamp truncation to UTC hours and dates, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _floor_to_micros(timestamp: Column, unit_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(unit_micros))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_to_micros(timestamp, HOUR_MICROS))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (_floor_to_micros(timestamp, DAY_MICROS) / DAY_MICROS).cast("int")
    )
