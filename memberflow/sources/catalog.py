"""Catalog tables whose content is replaced by repointing, never in place.

A table is replaced by writing the new rows to a fresh folder and then
pointing the catalog entry at it.  Readers of the table see either the old
or the new content, a failed write leaves the old folder untouched and
readable, and a job may replace a table that it is reading from.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass(frozen=True)
class Buckets:
    """Rows stored in ``count`` buckets by a hash of ``key``, so that joins and groupings on it don't shuffle them.

    Spark leaves the table in place if it has at least as many buckets as
    ``spark.sql.shuffle.partitions``.
    """

    key: str
    count: int


def _described(spark: SparkSession, table: str) -> dict[str, str]:
    return {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def buckets_of(spark: SparkSession, table: str) -> Buckets | None:
    """How an existing table is bucketed."""
    found = _described(spark, table)
    if "Num Buckets" not in found:
        return None
    return Buckets(found["Bucket Columns"].strip("[]`"), int(found["Num Buckets"]))


def _declared_as(spark: SparkSession, table: str, fmt: str, schema: T.StructType, buckets: Buckets | None) -> bool:
    """Whether an existing table has this format, these columns and these buckets."""
    columns = [(f.name, f.dataType) for f in spark.table(table).schema]
    same = _described(spark, table)["Provider"].lower() == fmt.lower() and columns == [(f.name, f.dataType) for f in schema]
    return same and buckets_of(spark, table) == buckets


def report_database(spark: SparkSession, database: str) -> str:
    """Create the database if there is none; returns the folder in which its tables' files go."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def point_table(
    spark: SparkSession, table: str, location: str, fmt: str, schema: T.StructType, buckets: Buckets | None = None
) -> None:
    """Create ``table`` over ``location``, or repoint it there if it exists.

    An existing table of another format or with other columns or buckets is declared anew;
    its files stay.  A managed one is an error, as dropping it would delete them.
    """
    if spark.catalog.tableExists(table) and not _declared_as(spark, table, fmt, schema, buckets):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} is a managed table with another format or other columns; rename or drop it first")
        spark.sql(f"DROP TABLE {table}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        clustered = f"CLUSTERED BY (`{buckets.key}`) INTO {buckets.count} BUCKETS" if buckets else ""
        spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING {fmt} {clustered} LOCATION '{location}'")


def create_external_table(
    spark: SparkSession, table: str, location: str, fmt: str, schema: T.StructType
) -> None:
    """Declare a typed table at ``location``; fails if the table exists."""
    spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING {fmt} LOCATION '{location}'")


def write_table_version(
    df: DataFrame, table: str, root: str, fmt: str = "parquet", version: str | None = None
) -> str:
    """Write ``df`` to a new folder under ``root`` and point ``table`` at it.

    Returns the folder written.  The previous folder is kept.
    """
    path = f"{root.rstrip('/')}/{version or 'v-' + uuid.uuid4().hex[:12]}"
    df.write.format(fmt).save(path)
    point_table(df.sparkSession, table, path, fmt, df.schema)
    return path


def write_bucketed_version(df: DataFrame, table: str, root: str, buckets: Buckets, placed: bool = False) -> str:
    """As ``write_table_version``, with the rows in buckets.

    ``placed`` says that each task already holds the rows of one bucket, as
    after a join with a table of the same buckets; then nothing is shuffled.
    """
    spark, path = df.sparkSession, f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    rows = df if placed else df.repartition(buckets.count, buckets.key)
    # Spark writes buckets only through a table; dropping this one leaves its files where they are.
    writer = f"{table}_{uuid.uuid4().hex[:12]}"
    rows.write.format("parquet").bucketBy(buckets.count, buckets.key).option("path", path).saveAsTable(writer)
    spark.sql(f"DROP TABLE {writer}")
    point_table(spark, table, path, "parquet", df.schema, buckets)
    return path


def publish_reports(
    reports: dict[str, DataFrame], root: str, fmt: str, database: str | None = None
) -> dict[str, str]:
    """Replace each named report table with its DataFrame, one after another.

    Each table is replaced atomically; the group is not.  Returns the
    folder written for every table.
    """
    written = {}
    for name, df in reports.items():
        table = f"{database}.{name}" if database else name
        written[name] = write_table_version(df, table, f"{root.rstrip('/')}/{name.lower()}", fmt)
    return written
