"""Birthday validity rules.

A birthday is valid when day is 1-31, month 1-12 and year above 0, all
non-NULL.  Calendar validity is deliberately not checked, so 31 February
counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_birthday(day: Column, month: Column, year: Column) -> Column:
    return F.coalesce(day.between(1, 31) & month.between(1, 12) & (year > 0), F.lit(False))


def birthday_status(day: Column, month: Column, year: Column) -> Column:
    """null, unset (all three 0), valid or invalid, checked in that order."""
    return (
        F.when(day.isNull() | month.isNull() | year.isNull(), F.lit("null"))
        .when((day == 0) & (month == 0) & (year == 0), F.lit("unset"))
        .when(valid_birthday(day, month, year), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
