"""Increment files that repeat an earlier file's content under another name.

A file's content is its set of lines: the line number and the member columns as
stored.  Each line gets a digest, and a file the digests of all its lines,
combined in any order.  Files with equal digests are then compared line by line
with the earliest of them, so a file is only listed if it really is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.operators.increments import increment_dedup
from memberflow.schema import MEMBER_COLUMNS
from memberflow.session import materialize

CONTENT = ["line_no", *MEMBER_COLUMNS]


def _file_digests(lines: DataFrame) -> DataFrame:
    """Per file: its export time, its number of lines, and a 128-bit digest that ignores their order."""
    # NULLs are named, as a hash skips them and would take a value for that of the next column.
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in MEMBER_COLUMNS])
    return lines.groupBy("source_file").agg(
        F.min("exported_at").alias("exported_at"), F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64(missing, *CONTENT)).alias("digest_1"),
        F.bit_xor(F.xxhash64(F.lit("second"), missing, *CONTENT)).alias("digest_2"),
    )


def reexported_files(increments: DataFrame) -> DataFrame:
    """Files whose lines equal those of an earlier file, by export time, then name, with the earliest such file.

    Repeated and re-delivered lines count once, as they first arrived.  Text is
    compared exactly, and NULL differs from empty text.
    """
    lines = increment_dedup(increments).select("source_file", "exported_at", *CONTENT)
    files = materialize(_file_digests(lines), "file-digests")
    content = ["lines", "digest_1", "digest_2"]
    earliest = files.groupBy(*content).agg(F.min(F.struct("exported_at", "source_file")).alias("original"))
    repeated = files.join(earliest, content).where(F.col("source_file") != F.col("original.source_file")).select(
        "source_file", "exported_at", F.col("original.source_file").alias("original_file"),
        F.col("original.exported_at").alias("original_exported_at"), "lines",
    )
    mine = lines.drop("exported_at").join(repeated, "source_file")
    theirs = lines.select(F.col("source_file").alias("original_file"), "line_no", F.struct(*MEMBER_COLUMNS).alias("_original"))
    same = mine.join(theirs, ["original_file", "line_no"]).where(F.struct(*MEMBER_COLUMNS).eqNullSafe(F.col("_original")))
    columns = ["source_file", "exported_at", "original_file", "original_exported_at", "lines"]
    return same.groupBy(*columns).agg(F.count(F.lit(1)).alias("_equal")).where(F.col("_equal") == F.col("lines")).select(*columns)
