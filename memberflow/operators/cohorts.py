"""How long members stay active: sign-up months against the months in which the change feed reports them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.time import epoch_month_start, utc_date
from memberflow.operators.increments import REPLAYED_MASTER_SQL


def signup_cohort_activity(master: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per sign-up month and month of the feed that isn't before it; months are in UTC.

    ``lines`` are typed lines of the feed.  A member counts as active in a month
    if one of its lines was exported in it, and belongs to the month of its
    earliest ``joined``; those without any (NULL or 0) are left out.
    """
    joined = F.min(F.when(F.col("joined") != 0, F.col("joined")))
    cohorts = master.groupBy("member_id").agg(joined.alias("joined")).where(F.col("joined").isNotNull()).select(
        "member_id", epoch_month_start(F.col("joined")).alias("signup_month")
    )
    seen = lines.select("member_id", F.trunc(utc_date(F.col("exported_at")), "month").alias("month")).distinct()
    active = seen.join(cohorts, "member_id").groupBy("signup_month", "month").agg(F.count(F.lit(1)).alias("active"))
    # The feed's months are few, so they fit into one array.
    months = seen.agg(F.collect_set("month")).scalar()
    sizes = cohorts.groupBy("signup_month").agg(F.count(F.lit(1)).alias("members"))
    grid = sizes.select("signup_month", F.explode(months).alias("month"), "members").where(
        F.col("month") >= F.col("signup_month")
    )
    return grid.join(active, ["signup_month", "month"], "left").select(
        "signup_month", "month", "members", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("members")).alias("share"),
    )


# Reference SQL (DuckDB) over member_seed and member_increments.
SIGNUP_COHORT_ACTIVITY_SQL = f"""
WITH {REPLAYED_MASTER_SQL},
cohorts AS (
  SELECT member_id, CAST(date_trunc('month', TIMESTAMP '1970-01-01' + to_seconds(min(joined))) AS DATE) AS signup_month
  FROM replayed WHERE joined <> 0 GROUP BY 1),
seen AS (SELECT DISTINCT member_id, CAST(date_trunc('month', timezone('UTC', exported_at)) AS DATE) AS month FROM good_lines),
months AS (SELECT DISTINCT month FROM seen)
SELECT signup_month, month, count(*) AS members, count(s.member_id) AS active, count(s.member_id) / count(*) AS share
FROM cohorts c JOIN months ON months.month >= signup_month
LEFT JOIN seen s USING (member_id, month) GROUP BY ALL
"""
