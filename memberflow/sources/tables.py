"""Reading the input tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def forum_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_members")


def member_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_seed")


def member_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_increments")
