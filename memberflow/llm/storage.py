"""Size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Narrow rows that every executor can hold.
BROADCAST_ROWS = 500_000


def broadcast_if_small(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of a few narrow columns for a broadcast join, if it has at most ``rows`` rows.

    A larger one is returned as it is, and Spark shuffles both sides.
    """
    return F.broadcast(stored) if stored.count() <= rows else stored
