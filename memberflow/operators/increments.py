"""The increment feed: deduplication, net changes per member, file summaries.

Increment lines carry the eleven member columns as text plus
``source_file``, ``line_no``, ``exported_at`` and ``arrived_at``.  A line
is identified by ``(source_file, line_no)``; copies of a line (repeated
lines, re-delivered files) carry the same content.  Lines apply in the
order ``exported_at, source_file, line_no``; for every member each column
takes its value from the last line where that column is non-NULL.

That "last non-NULL by order" rule is an aggregate: ``max`` over
``struct(order key, value)`` of the non-NULL values.  It is associative
and commutative, so Spark combines it on the map side (a hot member is
reduced to one row per task before the shuffle), partial results from
different file groups merge exactly, and the order in which files arrive
does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.operators.conversion import (
    CONVERSION_PROBLEM_SQL,
    INITIAL_LOAD_SQL,
    TYPED_MEMBER_COLUMNS_SQL,
    TYPED_MEMBER_ID_SQL,
    conversion_problem,
    split_converted,
)
from memberflow.schema import MEMBER_COLUMNS, MEMBER_TYPES
from memberflow.functions.numbers import strict_integer
from memberflow.functions.time import utc_date

FILE_COLUMNS = ["source_file", "line_no", "exported_at"]
VALUE_COLUMNS = [c for c in MEMBER_COLUMNS if c != "member_id"]


def increment_dedup(increments: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): the first-arriving copy, its arrival and the copy count.

    Copies of a line normally carry the same content; when they do not,
    the content of the earliest arrival wins, so the result never depends
    on which task saw which copy first.
    """
    content = [c for c in MEMBER_COLUMNS] + ["exported_at", "arrived_at"]
    return increments.groupBy("source_file", "line_no").agg(
        F.min_by(F.struct(*content), "arrived_at").alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        *[F.col("_first").getField(c).alias(c) for c in MEMBER_COLUMNS],
        "source_file", "line_no",
        F.col("_first").getField("exported_at").alias("exported_at"),
        F.col("_first").getField("arrived_at").alias("arrived_at"),
        "copies",
    )


def good_lines(increments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct typed good lines with their file columns, bad distinct lines as delivered)."""
    distinct = increment_dedup(increments).drop("copies")
    return split_converted(distinct, keep=FILE_COLUMNS)


def _order_key() -> F.Column:
    return F.struct("exported_at", "source_file", "line_no")


def versioned_changes(lines: DataFrame) -> DataFrame:
    """Per member: every column as ``struct(ts, file, line, v)`` of its last non-NULL value.

    Input: distinct typed good lines.  The result merges exactly with
    another ``versioned_changes`` result through ``merge_versioned``.
    """
    aggs = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(
            F.col("exported_at").alias("ts"), F.col("source_file").alias("file"),
            F.col("line_no").alias("line"), F.col(c).alias("v")))).alias(c)
        for c in VALUE_COLUMNS
    ]
    return lines.groupBy("member_id").agg(
        *aggs,
        F.count(F.lit(1)).alias("lines"),
        F.max(_order_key()).alias("last_line"),
    )


def merge_versioned(*parts: DataFrame) -> DataFrame:
    """Merge ``versioned_changes`` results of disjoint line sets into one."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("member_id").agg(
        *[F.max(c).alias(c) for c in VALUE_COLUMNS],
        F.sum("lines").cast("long").alias("lines"),
        F.max("last_line").alias("last_line"),
    )


def net_values(versioned: DataFrame) -> DataFrame:
    """The plain net change per member: typed columns, line count, last export time."""
    return versioned.select(
        "member_id",
        *[F.col(c).getField("v").alias(c) for c in VALUE_COLUMNS],
        F.col("lines").cast("long").alias("lines"),
        F.col("last_line").getField("exported_at").alias("last_exported_at"),
    )


def increment_net_changes(increments: DataFrame) -> DataFrame:
    """One net change per member: the latest non-NULL value of every column."""
    good, _ = good_lines(increments)
    return net_values(versioned_changes(good))


def apply_net_changes(master: DataFrame, net: DataFrame) -> DataFrame:
    """Master rows updated column-wise from the net changes; new members appended.

    ``net`` has one row per member_id (from ``net_values``).  Every master
    row of a member is updated alike; a member absent from the master is
    added with NULL where no line gave a value.
    """
    n = net.select(F.col("member_id").alias("_nid"), *[F.col(c).alias(f"_n_{c}") for c in VALUE_COLUMNS])
    updated = master.join(n, F.col("member_id") == F.col("_nid"), "left").select(
        "member_id", *[F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c) for c in VALUE_COLUMNS]
    )
    keys = master.select(F.col("member_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    added = net.join(keys, F.col("member_id") == F.col("_k"), "left_anti").select(
        "member_id", *VALUE_COLUMNS
    )
    return updated.unionByName(added).select(
        *[F.col(c).cast(MEMBER_TYPES[c]).alias(c) for c in MEMBER_COLUMNS]
    )


def increment_file_summary(increments: DataFrame, master: DataFrame) -> DataFrame:
    """Per file: lines, rejects, updates of known members, inserts, deliveries and lag.

    Lines are first counted per (file, member), which bounds a hot member
    by the number of files before the lookup against the master's keys.
    """
    files = increments.groupBy("source_file").agg(
        F.min("exported_at").alias("exported_at"),
        F.min("arrived_at").alias("first_arrival"),
        F.count_distinct("arrived_at").alias("deliveries"),
    )
    distinct = increment_dedup(increments).select(
        "source_file",
        strict_integer(F.col("member_id"), MEMBER_TYPES["member_id"]).alias("mid"),
        conversion_problem().alias("problem"),
    )
    per_member = distinct.groupBy("source_file", "mid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("problem").isNotNull(), True)).alias("rejected"),
    )
    keys = master.select(F.col("member_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    known = per_member.join(keys, F.col("mid") == F.col("_k"), "left").withColumn(
        "good", F.col("lines") - F.col("rejected")
    )
    counts = known.groupBy("source_file").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum(F.when(F.col("_k").isNotNull(), F.col("good")).otherwise(0)).cast("long").alias("updates"),
        F.sum(F.when(F.col("_k").isNull(), F.col("good")).otherwise(0)).cast("long").alias("inserts"),
        F.sum("rejected").cast("long").alias("rejected"),
    )
    lag = F.floor(
        (F.unix_micros(F.col("first_arrival")) - F.unix_micros(F.col("exported_at"))) / F.lit(60_000_000)
    ).cast("long")
    return files.join(counts, "source_file").select(
        "source_file", "exported_at", "first_arrival", lag.alias("lag_minutes"),
        "deliveries", "lines", "updates", "inserts", "rejected",
    )


def hot_member_updates(increments: DataFrame, min_lines: int = 5) -> DataFrame:
    """Members with at least ``min_lines`` distinct lines on one UTC export day."""
    lines = increment_dedup(increments).select(
        strict_integer(F.col("member_id"), MEMBER_TYPES["member_id"]).alias("member_id"),
        utc_date(F.col("exported_at")).alias("export_day"),
        "source_file",
    ).where(F.col("member_id").isNotNull())
    return (
        lines.groupBy("member_id", "export_day")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files"))
        .where(F.col("lines") >= min_lines)
    )


# Reference SQL (DuckDB) over member_increments (and member_seed).

GOOD_LINES_SQL = f"""
good_lines AS (
  SELECT {TYPED_MEMBER_COLUMNS_SQL}, source_file, line_no, exported_at
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM member_increments ORDER BY source_file, line_no, arrived_at)
  WHERE ({CONVERSION_PROBLEM_SQL}) IS NULL)
"""

_LAST = "last_value({c} IGNORE NULLS) OVER (PARTITION BY member_id ORDER BY exported_at, source_file, line_no " \
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {c}"

NET_CHANGES_SQL = f"""
net AS (
  SELECT DISTINCT member_id, {", ".join(_LAST.format(c=c) for c in VALUE_COLUMNS)},
    count(*) OVER (PARTITION BY member_id) AS lines,
    max(exported_at) OVER (PARTITION BY member_id) AS last_exported_at
  FROM good_lines)
"""

INCREMENT_DEDUP_SQL = f"""
SELECT {", ".join(f"f.{c} AS {c}" for c in MEMBER_COLUMNS)}, source_file, line_no,
       f.exported_at AS exported_at, f.arrived_at AS arrived_at, copies
FROM (SELECT source_file, line_no, arg_min(m, arrived_at) AS f, count(*) AS copies
      FROM (SELECT *, struct_pack({", ".join(MEMBER_COLUMNS)}, exported_at, arrived_at) AS m FROM member_increments)
      GROUP BY source_file, line_no)
"""

INCREMENT_NET_CHANGES_SQL = f"WITH {GOOD_LINES_SQL}, {NET_CHANGES_SQL} SELECT * FROM net"

HOT_MEMBER_UPDATES_SQL = f"""
WITH d AS ({INCREMENT_DEDUP_SQL}),
t AS (SELECT {TYPED_MEMBER_ID_SQL} AS member_id, CAST(timezone('UTC', exported_at) AS DATE) AS export_day,
             source_file FROM d)
SELECT member_id, export_day, count(*) AS lines, count(DISTINCT source_file) AS files
FROM t WHERE member_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5
"""

INCREMENT_FILE_SUMMARY_SQL = f"""
WITH master AS ({INITIAL_LOAD_SQL}),
keys AS (SELECT DISTINCT member_id FROM master),
d AS (SELECT DISTINCT ON (source_file, line_no) *, {CONVERSION_PROBLEM_SQL} AS problem,
        {TYPED_MEMBER_ID_SQL} AS mid
      FROM member_increments ORDER BY source_file, line_no, arrived_at),
f AS (SELECT source_file, min(exported_at) AS exported_at, min(arrived_at) AS first_arrival,
             count(DISTINCT arrived_at) AS deliveries FROM member_increments GROUP BY 1),
c AS (SELECT source_file, count(*) AS lines,
             count(*) FILTER (WHERE problem IS NULL AND k.member_id IS NOT NULL) AS updates,
             count(*) FILTER (WHERE problem IS NULL AND k.member_id IS NULL) AS inserts,
             count(*) FILTER (WHERE problem IS NOT NULL) AS rejected
      FROM d LEFT JOIN keys k ON d.mid = k.member_id GROUP BY 1)
SELECT f.source_file, exported_at, first_arrival,
       CAST(floor((epoch_us(first_arrival) - epoch_us(exported_at)) / 60000000.0) AS BIGINT) AS lag_minutes,
       deliveries, lines, updates, inserts, rejected
FROM f JOIN c USING (source_file)
"""

REPLAYED_MASTER_SQL = f"""
master AS ({INITIAL_LOAD_SQL}), {GOOD_LINES_SQL}, {NET_CHANGES_SQL},
replayed AS (
  SELECT m.member_id, {", ".join(f"coalesce(n.{c}, m.{c}) AS {c}" for c in VALUE_COLUMNS)}
  FROM master m LEFT JOIN net n ON m.member_id = n.member_id
  UNION ALL
  SELECT member_id, {", ".join(VALUE_COLUMNS)} FROM net n
  WHERE NOT EXISTS (SELECT 1 FROM master m WHERE m.member_id = n.member_id))
"""

INCREMENT_REPLAY_SQL = f"WITH {REPLAYED_MASTER_SQL} SELECT * FROM replayed"

MASTER_AS_OF_SQL = INCREMENT_REPLAY_SQL.replace(
    "FROM member_increments ORDER BY", "FROM member_increments WHERE exported_at <= TIMESTAMPTZ '2017-02-15 00:00:00+00' ORDER BY"
)

_CHANGED = " UNION ALL ".join(
    f"SELECT b.member_id, '{c}' AS \"column\", 'update' AS change, CAST(a.{c} AS VARCHAR) AS old_value, "
    f"CAST(b.{c} AS VARCHAR) AS new_value FROM replayed b JOIN master a ON a.member_id = b.member_id "
    f"WHERE a.{c} IS DISTINCT FROM b.{c}"
    for c in VALUE_COLUMNS
)

MASTER_CHANGE_LOG_SQL = f"""
WITH {REPLAYED_MASTER_SQL}
{_CHANGED}
UNION ALL
SELECT member_id, '*', 'insert', NULL, NULL FROM replayed b
WHERE NOT EXISTS (SELECT 1 FROM master a WHERE a.member_id = b.member_id)
"""

_STEP_VALUE = "arg_max({c}, (source_file, line_no)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
_RUNNING = ("last_value({c} IGNORE NULLS) OVER (PARTITION BY member_id ORDER BY exported_at "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}")
_CHAIN_WINDOW = "OVER (PARTITION BY member_id, chain ORDER BY exported_at)"

MASTER_HISTORY_SQL = f"""
WITH master AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY {", ".join(VALUE_COLUMNS)}) AS chain
  FROM ({INITIAL_LOAD_SQL})),
{GOOD_LINES_SQL},
steps AS (SELECT member_id, exported_at, {", ".join(_STEP_VALUE.format(c=c) for c in VALUE_COLUMNS)}
          FROM good_lines GROUP BY member_id, exported_at),
run AS (SELECT member_id, exported_at, {", ".join(_RUNNING.format(c=c) for c in VALUE_COLUMNS)} FROM steps),
state AS (
  SELECT r.member_id, b.chain, r.exported_at, b.member_id IS NOT NULL AS in_base,
         {", ".join(f"coalesce(r.{c}, b.{c}) AS {c}, b.{c} AS b_{c}" for c in VALUE_COLUMNS)}
  FROM run r LEFT JOIN master b ON r.member_id = b.member_id),
marked AS (
  SELECT *, row_number() {_CHAIN_WINDOW} = 1 AS is_first,
         {", ".join(f"CASE WHEN row_number() {_CHAIN_WINDOW} = 1 THEN b_{c} ELSE lag({c}) {_CHAIN_WINDOW} END AS p_{c}"
                    for c in VALUE_COLUMNS)}
  FROM state),
versions AS (
  SELECT member_id, {", ".join(VALUE_COLUMNS)}, exported_at AS valid_from, chain FROM marked
  WHERE (is_first AND NOT in_base) OR {" OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in VALUE_COLUMNS)}
  UNION ALL
  SELECT {", ".join(MEMBER_COLUMNS)}, CAST(NULL AS TIMESTAMPTZ), chain FROM master)
SELECT * EXCLUDE (chain), lead(valid_from) OVER (PARTITION BY member_id, chain ORDER BY valid_from NULLS FIRST) AS valid_to,
       lead(valid_from) OVER (PARTITION BY member_id, chain ORDER BY valid_from NULLS FIRST) IS NULL AS is_current
FROM versions
"""
