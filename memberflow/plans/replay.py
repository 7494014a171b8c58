"""Bringing the master up to date from the increment feed, file group by file group.

State lives in one folder next to the master:

* ``applied/`` - one record per applied file with the step that applied
  it and the folders that step wrote; a step counts as done once its
  records exist, so they are written last.  Folders that no record names
  come from a failed step and are never read.
* ``lines/step-*`` and ``quarantine/step-*`` - the typed lines that each
  step applied, from which the history is read, and those it rejected.
* ``net/step-*`` - the merged per-member, per-column latest values
  (see ``memberflow.operators.increments``) after each step.
* ``master/step-*`` - the master after each step; the catalog table is
  pointed at the newest one.
* ``removed/*`` - ids of members removed for good (see
  ``memberflow.plans.corrections``), without other data.

Each step reads the previous step's written state rather than its
lineage, so a lost executor only recomputes the current step.  Because
the per-column values carry their order key, applying files in any order
- a late file exported before files already applied, a resumed run, a
second run - gives the same master as one run in export order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from memberflow.functions.numbers import strict_integer
from memberflow.functions.time import utc_date
from memberflow.operators.increments import (
    VALUE_COLUMNS,
    apply_net_changes,
    good_lines,
    merge_versioned,
    net_values,
    versioned_changes,
)
from memberflow.schema import MEMBER_TYPES
from memberflow.session import shared_root
from memberflow.sources.catalog import point_table
from memberflow.streaming.feed import INCREMENT_SCHEMA

# A step has one record for each file it applied; a rewrite of the history has one without a file.
APPLIED_SCHEMA = (
    "source_file string, exported_at timestamp, step int, lines_path string, quarantine_path string, "
    "net_path string, master_path string, withdrawn array<date>, removed_path string, history_from int"
)


@dataclass(frozen=True)
class Exclusions:
    """What no later step may bring back: lines exported on withdrawn days, and removed members."""

    days: tuple[dt.date, ...] = ()
    removed_path: str | None = None

    def drop_from(self, rows: DataFrame) -> DataFrame:
        """Master rows, typed lines or rejected lines without what is excluded."""
        if self.days and "exported_at" in rows.columns:
            rows = rows.where(~utc_date(F.col("exported_at")).isin(*self.days))
        if self.removed_path:
            removed = rows.sparkSession.read.parquet(self.removed_path).select(F.col("member_id").alias("_removed"))
            rows = rows.join(removed, member_id_of(rows) == F.col("_removed"), "left_anti")
        return rows

    def record(self) -> list[F.Column]:
        days = F.array(*[F.lit(day) for day in self.days]).cast("array<date>")
        return [days.alias("withdrawn"), F.lit(self.removed_path).cast("string").alias("removed_path")]


def member_id_of(rows: DataFrame) -> F.Column:
    """The numeric member_id of typed rows, or of rows stored as text; NULL if the text is no number."""
    if rows.schema["member_id"].dataType.typeName() == "string":
        return strict_integer(F.col("member_id"), MEMBER_TYPES["member_id"])
    return F.col("member_id")


@dataclass
class ReplayState:
    root: str

    @property
    def applied(self) -> str:
        return f"{self.root}/applied"

    def read_applied(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(APPLIED_SCHEMA).parquet(self.applied)
        except AnalysisException:
            return None


def _latest_step(applied: DataFrame | None):
    if applied is None:
        return None
    return applied.orderBy(F.col("step").desc()).drop("source_file", "exported_at").first()


def exclusions(spark: SparkSession, state_root: str) -> Exclusions:
    """What the replay leaves out by now."""
    latest = _latest_step(ReplayState(state_root).read_applied(spark))
    return Exclusions(tuple(latest["withdrawn"] or ()), latest["removed_path"]) if latest else Exclusions()


def replay_increments(
    spark: SparkSession,
    increments: DataFrame,
    base_master: DataFrame,
    state_root: str,
    table: str,
    files_per_step: int | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Apply every not yet applied increment file, in export order, once each.

    About ``files_per_step`` files form one step after which the master is
    replaced (all pending files when None; files with the same export time
    stay together); ``max_steps`` stops early, as a scheduler or a failure
    would.  Returns the master after the last applied step.
    ``applied_lines`` and ``quarantined_lines`` read what the steps applied
    and rejected.  Withdrawn days and removed members stay out.
    """
    state = ReplayState(state_root)
    applied = state.read_applied(spark)
    latest = _latest_step(applied)
    files = increments.groupBy("source_file").agg(F.min("exported_at").alias("exported_at"))
    pending = files if applied is None else files.join(applied.select("source_file"), "source_file", "left_anti")
    order = Window.orderBy("exported_at", "source_file")
    numbered = pending.withColumn("_pos", F.row_number().over(order) - 1)
    per = files_per_step or (1 << 62)
    numbered = numbered.withColumn("_group", F.floor(F.col("_pos") / F.lit(per)).cast("long")).drop("_pos")
    # Files exported at the same time always share a step.
    numbered = numbered.withColumn("_group", F.min("_group").over(Window.partitionBy("exported_at")))
    shared_root(spark)
    numbered = numbered.checkpoint(eager=True)
    groups = numbered.agg(F.max("_group")).first()[0]
    n_groups = 0 if groups is None else groups + 1
    if max_steps is not None:
        n_groups = min(n_groups, max_steps)

    step = 0 if latest is None else latest["step"] + 1
    net_path = None if latest is None else latest["net_path"]
    master_path = None if latest is None else latest["master_path"]
    history_from = 0 if latest is None else latest["history_from"] or 0
    excluded = exclusions(spark, state_root)
    base_master = excluded.drop_from(base_master)
    if master_path is not None:
        point_table(spark, table, master_path, "parquet", spark.read.parquet(master_path).schema)

    for g in range(n_groups):
        group_files = numbered.where(F.col("_group") == g).select("source_file", "exported_at")
        lines = increments.join(group_files.select("source_file"), "source_file", "left_semi")
        good, bad = good_lines(lines)
        tag = f"step-{step:06d}-{uuid.uuid4().hex[:8]}"
        new_lines, new_bad = f"{state_root}/lines/{tag}", f"{state_root}/quarantine/{tag}"
        excluded.drop_from(good).write.parquet(new_lines)
        excluded.drop_from(bad).write.parquet(new_bad)
        changes = versioned_changes(spark.read.parquet(new_lines))
        if net_path is not None:
            changes = merge_versioned(spark.read.parquet(net_path), changes)
        new_net = f"{state_root}/net/{tag}"
        changes.write.parquet(new_net)
        master = apply_net_changes(base_master, net_values(spark.read.parquet(new_net)))
        new_master = f"{state_root}/master/{tag}"
        master.write.parquet(new_master)
        group_files.select(
            "source_file", "exported_at", F.lit(step).alias("step"),
            F.lit(new_lines).alias("lines_path"), F.lit(new_bad).alias("quarantine_path"),
            F.lit(new_net).alias("net_path"), F.lit(new_master).alias("master_path"),
            *excluded.record(), F.lit(history_from).alias("history_from"),
        ).write.mode("append").parquet(state.applied)
        point_table(spark, table, new_master, "parquet", spark.read.parquet(new_master).schema)
        net_path, master_path, step = new_net, new_master, step + 1

    if master_path is None:
        return base_master
    return spark.read.parquet(master_path)


def rewrite_history(
    spark: SparkSession, base_master: DataFrame, state_root: str, table: str, excluded: Exclusions
) -> DataFrame:
    """Replace all that the replay has stored by what ``excluded`` leaves of it, and return the new master.

    This is one more step: it counts once its record exists, and nothing reads
    the folders of earlier steps after that.
    """
    latest = _latest_step(ReplayState(state_root).read_applied(spark))
    step = latest["step"] + 1 if latest else 0
    good, bad = applied_lines(spark, state_root), quarantined_lines(spark, state_root)
    if good is None:
        good, bad = good_lines(spark.createDataFrame([], INCREMENT_SCHEMA))
    tag = f"step-{step:06d}-{uuid.uuid4().hex[:8]}"
    paths = {kind: f"{state_root}/{kind}/{tag}" for kind in ("lines", "quarantine", "net", "master")}
    excluded.drop_from(good).write.parquet(paths["lines"])
    excluded.drop_from(bad).write.parquet(paths["quarantine"])
    versioned_changes(spark.read.parquet(paths["lines"])).write.parquet(paths["net"])
    net = net_values(spark.read.parquet(paths["net"]))
    apply_net_changes(excluded.drop_from(base_master), net).write.parquet(paths["master"])
    spark.range(1).select(
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp").alias("exported_at"),
        F.lit(step).alias("step"), *[F.lit(path).alias(f"{kind}_path") for kind, path in paths.items()],
        *excluded.record(), F.lit(step).alias("history_from"),
    ).write.mode("append").parquet(f"{state_root}/applied")
    master = spark.read.parquet(paths["master"])
    point_table(spark, table, paths["master"], "parquet", master.schema)
    return master


def _written_by_steps(spark: SparkSession, state_root: str, column: str) -> DataFrame | None:
    """The rows in the folders that the applied steps name in ``column``; None before the first step."""
    applied = ReplayState(state_root).read_applied(spark)
    if applied is None:
        return None
    current = applied.where(F.col("step") >= (_latest_step(applied)["history_from"] or 0))
    return spark.read.parquet(*[row[0] for row in current.select(column).distinct().collect()])


def applied_lines(spark: SparkSession, state_root: str) -> DataFrame | None:
    """Every typed line that the replay has applied, each once."""
    return _written_by_steps(spark, state_root, "lines_path")


def quarantined_lines(spark: SparkSession, state_root: str) -> DataFrame | None:
    """Every line that the replay could not type, each once, with its ``problem``."""
    return _written_by_steps(spark, state_root, "quarantine_path")


def master_as_of(base_master: DataFrame, increments: DataFrame, as_of) -> DataFrame:
    """The master as it stood after applying every file exported at or before ``as_of``."""
    lines = increments.where(F.col("exported_at") <= F.lit(as_of).cast("timestamp"))
    good, _ = good_lines(lines)
    return apply_net_changes(base_master, net_values(versioned_changes(good)))


def master_change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """Column-level differences between two masters keyed on member_id.

    One row per changed column of a member (``update``) and one ``*`` row
    per member only in ``after`` (``insert``).  Values are shown as text.
    """
    b = before.select(F.col("member_id").alias("_bid"), *[F.col(c).alias(f"_b_{c}") for c in VALUE_COLUMNS])
    j = after.join(b, F.col("member_id") == F.col("_bid"), "left")
    diffs = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_b_{c}")), F.struct(
            F.lit(c).alias("column"), F.lit("update").alias("change"),
            F.col(f"_b_{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value"),
        ))
        for c in VALUE_COLUMNS
    ])
    insert = F.array(F.struct(
        F.lit("*").alias("column"), F.lit("insert").alias("change"),
        F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"),
    ))
    changes = F.when(F.col("_bid").isNull(), insert).otherwise(F.filter(diffs, lambda x: x.isNotNull()))
    return j.select("member_id", F.explode(changes).alias("c")).select(
        "member_id", "c.column", "c.change", "c.old_value", "c.new_value"
    )


def member_history(
    base_master: DataFrame, lines: DataFrame | None, at: str = "exported_at", columns: list[str] = VALUE_COLUMNS
) -> DataFrame:
    """Every version of each member with its validity: the loaded row, then one per export time that changed it.

    ``lines`` are typed lines in any order, so a file that arrives late takes
    its place by export time.  Each row of ``base_master`` starts a chain of
    versions of its own, also where rows share a member_id; a member that is
    not there has one chain, started by its first line.  Lines are first
    reduced to one row per (member, export time), so a hot member is bounded
    by the number of export times.

    ``at`` names a coarser column of the lines, such as their day, to get one
    version per day at most; ``columns`` are the columns to follow.
    """
    copies = Window.partitionBy("member_id").orderBy(*VALUE_COLUMNS)
    moment = "timestamp" if lines is None else lines.schema[at].dataType
    loaded = base_master.select(
        "member_id", *columns, F.lit(None).cast(moment).alias("valid_from"), F.row_number().over(copies).alias("chain")
    )
    events = loaded
    if lines is not None:
        order = ["exported_at", "source_file", "line_no"]
        last = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v"))))["v"]
        steps = lines.groupBy("member_id", F.col(at).alias("valid_from")).agg(*[last(c).alias(c) for c in columns])
        steps = steps.join(loaded.select("member_id", "chain"), "member_id", "left")
        events = loaded.unionByName(steps.withColumn("chain", F.coalesce("chain", F.lit(0))))
    in_order = Window.partitionBy("member_id", "chain").orderBy(F.col("valid_from").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = events.select(
        "member_id", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns], "valid_from", "chain"
    )
    values = F.struct(*columns)
    versions = states.withColumn("same", values.eqNullSafe(F.lag(values).over(in_order))).where(~F.col("same"))
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(in_order))
    return versions.select("member_id", *columns, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
