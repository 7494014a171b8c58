"""Folders whose content is replaced whole without deleting anything.

Each write adds a folder for its own rows and then a small record that names it.
Readers take the folder of the newest record, so they see the old or the new
rows, never both, and a write that fails changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RECORDS = "_versions"


def _newest(spark: SparkSession, path: str):
    try:
        records = spark.read.schema("version long, folder string").parquet(f"{path}/{RECORDS}")
    except AnalysisException:
        return None
    return records.orderBy(F.desc("version"), "folder").first()


def write_version(df: DataFrame, path: str, fmt: str) -> str:
    """Replace the rows stored under ``path``; returns the folder written."""
    spark, path = df.sparkSession, path.rstrip("/")
    newest = _newest(spark, path)
    version = newest.version + 1 if newest else 1
    folder = f"version-{version:06d}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).save(f"{path}/{folder}")
    spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1).write.mode("append").parquet(f"{path}/{RECORDS}")
    return f"{path}/{folder}"


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the rows stored under ``path``: the newest version, or ``path`` itself if it has none."""
    newest = _newest(spark, path.rstrip("/"))
    return f"{path.rstrip('/')}/{newest.folder}" if newest else path
