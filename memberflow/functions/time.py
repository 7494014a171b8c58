"""Epoch-seconds helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_timestamp(seconds: Column, zone: str = "UTC") -> Column:
    """Wall-clock time in ``zone`` of epoch seconds, as TIMESTAMP_NTZ."""
    utc = F.timestamp_add("SECOND", seconds, _epoch())
    if zone.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def epoch_year(seconds: Column, zone: str = "UTC") -> Column:
    """Calendar year, in ``zone``, of epoch seconds; NULL stays NULL."""
    return F.year(epoch_timestamp(seconds, zone)).cast("int")


def epoch_month_start(seconds: Column, zone: str = "UTC") -> Column:
    """First day of the calendar month, in ``zone``, of epoch seconds."""
    return F.trunc(F.to_date(epoch_timestamp(seconds, zone)), "month")


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp's UTC wall-clock time as TIMESTAMP_NTZ, whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))
