"""What a table's columns hold: missing values, distinct values, range and the most frequent value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.functions.time import epoch_timestamp

SECOND = 1_000_000


def _kind(field: T.StructField) -> str:
    if isinstance(field.dataType, T.StringType):
        return "text"
    if isinstance(field.dataType, T.TimestampType):
        return "time"
    if isinstance(field.dataType, T.IntegralType):
        return "number"
    raise ValueError(f"cannot profile column {field.name} of type {field.dataType.simpleString()}")


def _as_text(kind: str, value: Column) -> Column:
    """Text as it is, integers in plain decimal, times in UTC with six decimals."""
    if kind != "time":
        return value.cast("string")
    fraction = F.pmod(value, F.lit(SECOND))
    second = epoch_timestamp(((value - fraction) / SECOND).cast("long")).cast("string")
    return F.concat(second, F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))


def _column_profile(table: DataFrame, name: str, field: T.StructField) -> DataFrame:
    kind, value = _kind(field), F.col(f"`{field.name}`")
    value = {"text": value, "time": F.unix_micros(value) if kind == "time" else None, "number": value.cast("long")}[kind]
    counted = table.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    value, rows = F.col("value"), F.col("rows")
    found = counted.agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(value.isNull(), rows)).alias("nulls"),
        F.sum(F.when(F.trim("value") == "", rows)).alias("blanks") if kind == "text" else F.lit(None).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.min(F.when(value.isNotNull(), F.struct((-rows).alias("order"), "value"))).alias("top"),
    )
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return found.select(
        F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), count(F.col("row_count")).alias("row_count"),
        count(F.col("nulls")).alias("nulls"), (count(F.col("blanks")) if kind == "text" else F.col("blanks").cast("long")).alias("blanks"),
        "distinct_values", _as_text(kind, F.col("min")).alias("min_value"), _as_text(kind, F.col("max")).alias("max_value"),
        _as_text(kind, F.col("top.value")).alias("top_value"), count(-F.col("top.order")).alias("top_count"),
    )


def table_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``, which may hold text, integers and timestamps.

    Text compares by code point, numbers and times by size; of equally frequent
    values the smallest is on top.  An empty table has rows with counts of 0.

    Each column is read and counted by itself, so a task holds the different
    values of one column in its part of the table, not those of all columns.
    """
    return reduce(DataFrame.unionByName, [_column_profile(table, name, field) for field in table.schema])


def profile_sql(table: str, columns: dict[str, str]) -> str:
    """Reference SQL (DuckDB) for a table's columns, given the kind of each: text, number or time."""
    shown = {
        "text": "{v}", "number": "CAST({v} AS VARCHAR)",
        "time": "strftime(timezone('UTC', {v}), '%Y-%m-%d %H:%M:%S.%f')",
    }
    return " UNION ALL ".join(
        f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS nulls,
  {f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if kind == "text" else "CAST(NULL AS BIGINT)"} AS blanks,
  count(DISTINCT {c}) AS distinct_values, {shown[kind].format(v=f"min({c})")} AS min_value,
  {shown[kind].format(v=f"max({c})")} AS max_value,
  (SELECT {shown[kind].format(v=c)} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top_value,
  coalesce((SELECT count(*) FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY 1 DESC LIMIT 1), 0) AS top_count
FROM {table}"""
        for c, kind in columns.items()
    )


_TYPED = {c: "text" if c in ("name", "email", "ip_address") else "number" for c in (
    "member_id", "name", "email", "joined", "ip_address", "posts", "bday_day", "bday_month", "bday_year",
    "members_profile_views", "referred_by")}
_TEXT = dict.fromkeys(_TYPED, "text")
_FILE = {"source_file": "text", "line_no": "number", "exported_at": "time", "arrived_at": "time"}

TABLE_PROFILE_SQL = " UNION ALL ".join([
    profile_sql("forum_members", _TYPED), profile_sql("member_seed", _TEXT), profile_sql("member_increments", _TEXT | _FILE),
])
