"""How the six tabular reports move from day to day while increments are applied.

No report is computed anew for a day.  A member's version counts in the
reports from the day it appears until the day another one replaces it, so each
day's changed members give signed differences, and a report's value on a day is
the sum of the differences so far.  Differences are summed per day before they
are put in order: a report line has at most one row a day, however many members
stand behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow.functions.time import utc_date
from memberflow.operators.cleaning import with_corrected_email
from memberflow.operators.increments import GOOD_LINES_SQL, good_lines
from memberflow.operators.conversion import INITIAL_LOAD_SQL
from memberflow.operators.reports import LARGE_DOMAIN_THRESHOLD
from memberflow.plans.member_report import TABULAR_REPORTS, tabular_keys
from memberflow.plans.replay import member_history
from memberflow.session import materialize

#: The columns that the tabular reports read.
REPORT_COLUMNS = ["name", "email", "ip_address", "posts", "referred_by"]
#: Days before the first and after the last export.
START, END = "0001-01-01", "9999-12-31"


def _day(text: str) -> F.Column:
    return F.lit(text).cast("date")


def daily_versions(base_master: DataFrame, increments: DataFrame) -> DataFrame:
    """The state of every member over time: one row for each span of days, from ``since`` to before ``until``."""
    lines, _ = good_lines(increments)
    lines = lines.withColumn("export_day", utc_date(F.col("exported_at")))
    return member_history(base_master, lines, "export_day", REPORT_COLUMNS).select(
        "member_id", *REPORT_COLUMNS,
        F.coalesce("valid_from", _day(START)).alias("since"), F.coalesce("valid_to", _day(END)).alias("until"),
    )


def _differences(spans: DataFrame, *keys: str) -> DataFrame:
    """Spans with an ``amount`` as one row per keys and day: what the day adds to the amount, and to the rows that have one."""
    ends = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    signed = spans.select(*keys, "amount", F.inline(ends)).where(F.col("day") < _day(END))
    return signed.groupBy(*keys, "day").agg(
        F.sum(F.col("sign") * F.col("amount")).cast("long").alias("amount"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).cast("long").alias("rows"),
    )


def _totals(differences: DataFrame, *keys: str) -> DataFrame:
    """The running ``amount`` of each key after each of its days, NULL while no row has one, and the day of the next."""
    in_order = Window.partitionBy(*keys).orderBy("day")
    total = lambda c: F.sum(c).over(in_order)
    amount = F.when(total("rows") > 0, F.coalesce(total("amount"), F.lit(0))).cast("long")
    return differences.select(*keys, "day", amount.alias("amount"), F.coalesce(F.lead("day").over(in_order), _day(END)).alias("until"))


def _single_table_spans(versions: DataFrame) -> DataFrame:
    """What each version gives to the five reports that need no other member."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("report"), key.alias("item"), (F.col("posts") if name == "posts_by_provider" else F.lit(1)).cast("long").alias("amount"))
        for name, key in tabular_keys().items()
    ])
    return with_corrected_email(versions).select("since", "until", F.inline(entries)).where(F.col("item").isNotNull())


def _referral_spans(versions: DataFrame) -> DataFrame:
    """How many members each referrer row has referred, for every span of days in which that and its name stay the same.

    Referred members are counted per referrer and day before they meet the
    referrer's rows, so one who referred a tenth of all members has no more rows than days.
    """
    referred = versions.where(F.col("referred_by").isNotNull() & (F.col("referred_by") != 0))
    counts = _totals(_differences(referred.withColumn("amount", F.lit(1)), "referred_by"), "referred_by").where("amount > 0")
    counts = counts.select("referred_by", "amount", F.col("day").alias("from"), F.col("until").alias("to"))
    referrers = versions.select("member_id", F.col("name").alias("item"), "since", "until")
    same_time = (F.col("from") < F.col("until")) & (F.col("since") < F.col("to"))
    return counts.join(referrers, (F.col("referred_by") == F.col("member_id")) & same_time).select(
        F.lit("referral_counts").alias("report"), "item", "amount",
        F.greatest("from", "since").alias("since"), F.least("to", "until").alias("until"),
    )


def report_changes_by_day(base_master: DataFrame, increments: DataFrame, threshold: int = LARGE_DOMAIN_THRESHOLD) -> DataFrame:
    """Every line of the tabular reports whose value changed on a day, with the value before and after.

    A day counts all files exported up to its end in UTC, whenever they
    arrived.  A value is NULL while the report lacks the line.
    """
    versions = materialize(daily_versions(base_master, increments), "daily-versions")
    keys = "report", "item"
    spans = _single_table_spans(versions).unionByName(_referral_spans(versions))
    totals = _totals(_differences(spans, *keys), *keys)
    listed = (F.col("report") != "large_email_domains") | (F.col("amount") > threshold)
    values = totals.select(*keys, "day", F.when(listed, F.col("amount")).alias("value"))
    before = F.lag("value").over(Window.partitionBy(*keys).orderBy("day"))
    changed = values.withColumn("value_before", before).where((F.col("day") > _day(START)) & ~F.col("value").eqNullSafe(F.col("value_before")))
    return changed.select("day", *keys, "value_before", "value")


# Reference SQL (DuckDB) over member_seed and member_increments: every report computed anew for every day.
_COLS = ", ".join(REPORT_COLUMNS)
_STATE = ", ".join(
    f"arg_max({c}, (exported_at, source_file, line_no)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in REPORT_COLUMNS
)


def _changes_sql() -> str:
    from memberflow.plans.member_report import _tabular_sql

    reports = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, CAST({TABULAR_REPORTS[name][1]} AS VARCHAR) AS item, "
        f"CAST({TABULAR_REPORTS[name][2]} AS BIGINT) AS value FROM ({sql.strip()})"
        for name, sql in _tabular_sql().items()
    )
    return f"""
WITH master AS ({INITIAL_LOAD_SQL}), {GOOD_LINES_SQL},
net AS (SELECT member_id, {_STATE} FROM good_lines WHERE exported_at < TIMESTAMPTZ '{{end}} 00:00:00+00' GROUP BY member_id),
forum_members AS (
  SELECT m.member_id, {", ".join(f"coalesce(n.{c}, m.{c}) AS {c}" for c in REPORT_COLUMNS)}
  FROM master m LEFT JOIN net n ON m.member_id = n.member_id
  UNION ALL
  SELECT member_id, {_COLS} FROM net n WHERE NOT EXISTS (SELECT 1 FROM master m WHERE m.member_id = n.member_id))
{reports}
"""


#: The tabular reports as they stood when the day ``{end}`` began.
REPORTS_AT_SQL = _changes_sql()
