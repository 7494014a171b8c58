"""Loading the typed master member table and merging increments into it.

The master is a catalog table over a folder.  Every load writes the new
content to a fresh folder and then points the table at it, so a job can
rebuild the master from the master itself, and the previous content stays
readable when a load fails part-way.  Rows that cannot be typed go to a
quarantine table unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from memberflow.operators.conversion import (
    CONVERSION_PROBLEM_SQL,
    INITIAL_LOAD_SQL,
    TYPED_MEMBER_COLUMNS_SQL,
    split_converted,
)
from memberflow.operators.merge import upsert
from memberflow.schema import MEMBER_COLUMNS
from memberflow.sources.catalog import Buckets, buckets_of, write_bucketed_version, write_table_version


@dataclass
class LoadResult:
    table: str
    path: str
    row_count: int
    quarantine_path: str

    def rows(self, spark: SparkSession) -> DataFrame:
        """The master's content as written by this load."""
        return spark.read.parquet(self.path) if self.path else spark.table(self.table)


def initial_load(
    spark: SparkSession,
    seed: DataFrame,
    table: str,
    location: str,
    quarantine_table: str,
    quarantine_location: str,
    fmt: str = "parquet",
    buckets: int | None = None,
) -> LoadResult:
    """Create or replace the typed master from a text snapshot.

    With ``buckets``, the master is stored in that many buckets by member_id
    (as Parquet), and later merges leave its rows where they are.

    Accepted rows identical after conversion are stored once; rows sharing
    a member_id but differing elsewhere are all kept.  Loading the same
    snapshot twice gives the same table.
    """
    good, bad = split_converted(seed.select(*MEMBER_COLUMNS))
    if buckets:
        path = write_bucketed_version(good.distinct(), table, location, Buckets("member_id", buckets))
    else:
        path = write_table_version(good.distinct(), table, location, fmt)
    qpath = write_table_version(bad, quarantine_table, quarantine_location, fmt)
    count = spark.table(table).count()
    return LoadResult(table, path if fmt == "parquet" else "", count, qpath)


def incremental_load(
    spark: SparkSession,
    increment: DataFrame,
    table: str,
    location: str,
    quarantine_table: str,
    quarantine_location: str,
    fmt: str = "parquet",
) -> LoadResult:
    """Merge one increment into the master on member_id and store the result as the master.

    The increment is typed like the snapshot (bad lines to quarantine),
    file columns are dropped, and repeated lines are not collapsed: a key
    with m master rows and i increment rows gives m*i rows.  A bucketed master
    stays bucketed, and only the increment is shuffled.
    """
    good, bad = split_converted(increment.select(*MEMBER_COLUMNS))
    master = spark.table(table)
    merged = upsert(master, good, "member_id")
    if buckets := buckets_of(spark, table):
        path = write_bucketed_version(merged, table, location, buckets, placed=True)
    else:
        path = write_table_version(merged, table, location, fmt)
    qpath = write_table_version(bad, quarantine_table, quarantine_location, fmt)
    count = spark.table(table).count()
    return LoadResult(table, path if fmt == "parquet" else "", count, qpath)


def load_with_counts(
    spark: SparkSession, seed: DataFrame, increment: DataFrame, table: str, root: str
) -> DataFrame:
    """Initial load, then one increment load; the master's row count after each."""
    first = initial_load(spark, seed, table, f"{root}/master", f"{table}_seed_quarantine", f"{root}/seed_quarantine")
    second = incremental_load(
        spark, increment, table, f"{root}/master", f"{table}_increment_quarantine", f"{root}/increment_quarantine"
    )
    return spark.createDataFrame(
        [("initial", first.row_count), ("after_increment", second.row_count)], "stage string, row_count bigint"
    )


# Reference SQL (DuckDB) for the loads over member_seed and member_increments.
_VALUES = [c for c in MEMBER_COLUMNS if c != "member_id"]

INCREMENTAL_LOAD_SQL = f"""
WITH m AS ({INITIAL_LOAD_SQL}),
i AS (SELECT {TYPED_MEMBER_COLUMNS_SQL} FROM member_increments WHERE ({CONVERSION_PROBLEM_SQL}) IS NULL)
SELECT coalesce(i.member_id, m.member_id) AS member_id,
       {", ".join(f"coalesce(i.{c}, m.{c}) AS {c}" for c in _VALUES)}
FROM i FULL OUTER JOIN m ON i.member_id = m.member_id
"""

LOAD_WITH_COUNTS_SQL = f"""
SELECT 'initial' AS stage, (SELECT count(*) FROM ({INITIAL_LOAD_SQL})) AS row_count
UNION ALL
SELECT 'after_increment', (SELECT count(*) FROM ({INCREMENTAL_LOAD_SQL}))
"""
