"""Avro files.

The Avro data source ships with Spark but is registered under its class
name only when the spark-avro module is not on the classpath by its short
name; the class name works in both cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberflow.sources.versions import current_folder, write_version

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str) -> str:
    """Store ``df`` as Avro files in the folder ``path``, replacing what ``write_avro`` stored there before.

    Returns the folder inside ``path`` that holds the files, for readers other
    than ``read_avro``.  Earlier files stay until someone removes them.
    """
    return write_version(df, path, AVRO)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """The rows last stored in ``path``, by ``write_avro`` or as plain Avro files."""
    return spark.read.format(AVRO).load(current_folder(spark, path))
