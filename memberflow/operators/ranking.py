"""Ordering, top rows and extreme groups of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Measure descending, then key ascending with NULL keys last (a repeatable order)."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last())


def top_n(df: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """The first ``n`` rows in ``sort_by_measure`` order (a distributed top-k)."""
    return sort_by_measure(df, measure, key).limit(n)


def extreme_groups(counts: DataFrame, key: str, measure: str, largest: bool = True) -> DataFrame:
    """Every key whose measure equals the largest (or smallest), ascending.

    The extreme is a scalar subquery over the group counts, so ties are
    all kept and no group count passes through the driver.  An empty input
    gives an empty result.
    """
    return extreme_rows(counts, key, measure, largest).select(key)


def rank_by_value(df: DataFrame, measure: str, partition: list[str] | None = None, name: str = "rank_") -> DataFrame:
    """Add ``rank_ = 1 + rows (in the same partition) with a larger measure``.

    Instead of sorting every row in one window, the rows are first counted
    per distinct measure value (a map-side combined aggregate), ranks are
    computed over those distinct values, and the ranks are joined back.
    The distinct values of a count over N rows number at most about
    sqrt(2N), so the ranked table stays small and the join back is a
    broadcast chosen by adaptive execution from its measured size.
    """
    keys = list(partition or [])
    values = df.where(F.col(measure).isNotNull()).groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        w = Window.partitionBy(*keys).orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    return df.join(ranked, on=[*keys, measure], how="left")


def extreme_rows(counts: DataFrame, key: str, measure: str, largest: bool = True) -> DataFrame:
    """Like ``extreme_groups`` but keeping the measure beside each key."""
    agg = F.max(measure) if largest else F.min(measure)
    extreme = counts.agg(agg).scalar()
    return counts.where(F.col(measure) == extreme).select(key, measure).orderBy(key)
