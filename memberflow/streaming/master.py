"""A master table that stays current without being rewritten.

The loaded master stays as it is.  Each micro-batch adds its own changes as a
partition of a change table: for every member and column the latest value, with
the export order of the line it came from.  A view merges both when it is read,
so a batch writes in proportion to its own size.

The merge takes the value that comes last in export order.  It gives the same
result whatever the order of the partitions, and also if one counts twice; a
batch that is written again, or changes that are compacted while someone reads,
do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.operators.increments import VALUE_COLUMNS, good_lines, versioned_changes
from memberflow.schema import MEMBER_TYPES
from memberflow.sources.versions import current_folder, write_version
from memberflow.streaming.feed import INCREMENT_SCHEMA
from memberflow.streaming.store import BatchStore

#: The partition that holds compacted changes; batches count from 0.
COMPACTED = -1
#: The columns of the change table: per member, each value with its place in export order, and the last line.
CHANGES = ", ".join(
    ["member_id long"]
    + [f"{c} struct<ts: timestamp, file: string, line: int, v: {MEMBER_TYPES[c].simpleString()}>" for c in VALUE_COLUMNS]
    + ["last_line struct<exported_at: timestamp, source_file: string, line_no: int>"]
)


def _merged_sql(base: str, changes: str) -> str:
    typed = {c: MEMBER_TYPES[c].simpleString() for c in VALUE_COLUMNS}
    latest = ", ".join(f"CAST(max({c}).v AS {kind}) AS {c}" for c, kind in typed.items())
    values = ", ".join(f"coalesce(n.{c}, b.{c}) AS {c}" for c in VALUE_COLUMNS)
    return f"""
WITH net AS (SELECT member_id, {latest} FROM {changes} GROUP BY member_id)
SELECT b.member_id, {values} FROM {base} b LEFT JOIN net n ON b.member_id = n.member_id
UNION ALL
SELECT n.member_id, {", ".join(VALUE_COLUMNS)} FROM net n LEFT ANTI JOIN {base} b ON b.member_id = n.member_id
"""


class MasterMerge:
    """Merges the increment stream into the master table ``base``; the view ``name`` shows the current master.

    ``<name>_changes`` is the change table.  Where the catalog lacks it, as after a
    restart without a shared metastore, it is declared again from the stored batches.
    """

    def __init__(self, root: str, base: str, name: str):
        self.store = BatchStore(root)
        self.base, self.name, self.changes = base, name, f"{name}_changes"
        self.compacted = f"{self.store.root}/compacted"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good, bad = good_lines(batch)
        self.store.write(batch_id, {"changes": versioned_changes(good).drop("lines"), "quarantine": bad})
        self._declare(spark)
        self._add(spark, batch_id, self.store.folders(spark, "changes")[batch_id])

    def _add(self, spark: SparkSession, batch_id: int, folder: str) -> None:
        spark.sql(f"ALTER TABLE {self.changes} ADD IF NOT EXISTS PARTITION (batch={batch_id}) LOCATION '{folder}'")

    def _declare(self, spark: SparkSession) -> None:
        """Create the change table and the view unless the catalog has them."""
        if spark.catalog.tableExists(self.name):
            return
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.changes} ({CHANGES}, batch long) USING parquet PARTITIONED BY (batch) "
            f"LOCATION '{self.store.root}/change_table'"
        )
        for batch_id, folder in self.store.folders(spark, "changes").items():
            self._add(spark, batch_id, folder)
        if (folder := current_folder(spark, self.compacted)) != self.compacted:
            self._add(spark, COMPACTED, folder)
        spark.sql(f"CREATE VIEW {self.name} AS {_merged_sql(self.base, self.changes)}")

    def compact(self, spark: SparkSession) -> None:
        """Join the changes of all batches so far into one partition, one row per member.

        Reading the master takes longer with every batch; run this now and then.
        The stream may go on meanwhile.
        """
        self._declare(spark)
        listed = [int(row.partition.split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {self.changes}").collect()]
        latest = [F.max(c).alias(c) for c in [*VALUE_COLUMNS, "last_line"]]
        changes = spark.table(self.changes).where(F.col("batch").isin(listed)).groupBy("member_id").agg(*latest)
        folder = write_version(changes, self.compacted, "parquet")
        self._add(spark, COMPACTED, folder)
        spark.sql(f"ALTER TABLE {self.changes} PARTITION (batch={COMPACTED}) SET LOCATION '{folder}'")
        for batch_id in set(listed) - {COMPACTED}:
            spark.sql(f"ALTER TABLE {self.changes} DROP IF EXISTS PARTITION (batch={batch_id})")

    def result(self, spark: SparkSession) -> DataFrame:
        """The current master."""
        self._declare(spark)
        return spark.table(self.name)

    def latest_exports(self, spark: SparkSession) -> DataFrame:
        """The export time of the last line applied to each changed member."""
        self._declare(spark)
        return spark.table(self.changes).groupBy("member_id").agg(F.max("last_line.exported_at").alias("last_exported_at"))

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Every line that could not be typed, with its ``problem``."""
        columns = [f"{f.name} {f.dataType.simpleString()}" for f in INCREMENT_SCHEMA]
        return self.store.read(spark, "quarantine", ", ".join([*columns, "problem string"]))
