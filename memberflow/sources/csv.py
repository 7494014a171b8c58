"""Headered CSV exports.

Exports may pad header names with blanks (``member_id, name, email``), spread
over many files and nested folders, and order their columns differently from
file to file.  Columns are bound by the trimmed names in each file's own
header, never by position.  Values come back as written, line breaks and quotes
included; empty fields and empty text read as NULL.

A record may span lines, so Spark reads each file in one task: exports should
come as files of some hundred MB, not as a single large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.schema import MEMBER_SCHEMA, cast_by_name, normalize_headers

#: Quotes inside quoted values are doubled; blanks belong to the values.
FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**FORMAT, multiLine=True, recursiveFileLookup=True)


def _by_header(spark: SparkSession, path: str) -> list[str | list[str]]:
    """``path`` itself if all its files have the same header, else the files of each header.

    The first line of every file is found in one pass over the raw lines.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
    )
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    names = F.transform(F.split(F.translate("header", '"\r', ""), ","), lambda name: F.trim(name))
    # A path is given with its special characters encoded, but a plus stands for itself.
    file = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    headers = first.select(names.alias("names"), file.alias("file")).groupBy("names").agg(F.collect_list("file").alias("files"))
    if headers.select("names").limit(2).count() < 2:
        return [path]
    return [row.files for row in headers.orderBy("names").collect()]


def _together(parts: list[DataFrame]) -> DataFrame:
    """Files of different headers as one table; other names than the first part's are an error."""
    whole = normalize_headers(parts[0])
    for part in parts[1:]:
        whole = whole.unionByName(normalize_headers(part))
    return whole


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Every column as a string."""
    return _together([_reader(spark).csv(files) for files in _by_header(spark, path)])


def read_csv_inferred(spark: SparkSession, path: str, text: tuple[str, ...] = ()) -> DataFrame:
    """Types inferred from all values (an extra pass), except those of the ``text`` columns, which stay strings.

    Text that looks like a number would otherwise lose its blanks and leading zeros.
    """
    parts = []
    for files in _by_header(spark, path):
        inferred = _reader(spark).option("inferSchema", True).csv(files).schema
        schema = T.StructType([T.StructField(f.name, T.StringType() if f.name.strip() in text else f.dataType) for f in inferred])
        parts.append(_reader(spark).schema(schema).csv(files))
    return _together(parts)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType = MEMBER_SCHEMA) -> DataFrame:
    """Read as strings, then cast each column by name."""
    return cast_by_name(read_csv_strings(spark, path), schema)


def write_csv(df: DataFrame, path: str, header_padding: str = "", folders_by: str | None = None) -> None:
    """Write headered CSV to a new folder (an existing folder is an error).

    ``header_padding`` is put before every header name after the first, the
    way some exports write ``a, b, c``.  With ``folders_by``, each value of that
    column gets a folder of its own, and the column itself is not written.
    """
    columns = [c for c in df.columns if c != folders_by]
    names = {c: header_padding + c for c in columns[1:]}
    writer = df.withColumnsRenamed(names).write.mode("errorifexists").options(**FORMAT)
    (writer.partitionBy(folders_by) if folders_by else writer).csv(path)
