"""Typing text member rows, with a reason for every row that cannot be typed.

Text snapshots and increment files carry every member column as a string.
Numbers are trimmed of surrounding blanks and must then be an optional
minus sign and ASCII digits within the column's type.  A row is bad when
its ``member_id`` is NULL or any non-NULL number fails to convert; the
first failing column, in ``NUMERIC_COLUMNS`` order, is its problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.numbers import strict_integer
from memberflow.schema import MEMBER_COLUMNS, MEMBER_TYPES, NUMERIC_COLUMNS


def _typed(c: str):
    if c in NUMERIC_COLUMNS:
        return strict_integer(F.col(c), MEMBER_TYPES[c])
    return F.col(c)


def conversion_problem():
    """First failing numeric column of a text row, or NULL when it converts."""
    expr = F.when(F.col("member_id").isNull(), F.lit("member_id"))
    for c in NUMERIC_COLUMNS:
        expr = expr.when(F.col(c).isNotNull() & _typed(c).isNull(), F.lit(c))
    return expr


def split_converted(text_rows: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(good typed rows without ``problem``, bad rows as stored with their ``problem``)."""
    extra = list(keep or [])
    marked = text_rows.withColumn("problem", conversion_problem())
    good = marked.where(F.col("problem").isNull()).select(
        *[_typed(c).alias(c) for c in MEMBER_COLUMNS], *extra
    )
    bad = marked.where(F.col("problem").isNotNull())
    return good, bad


def seed_validation(seed: DataFrame) -> DataFrame:
    """Snapshot rows that cannot be typed: stored id, first failing column and its text."""
    failing = F.col("problem")
    marked = seed.withColumn("problem", conversion_problem())
    value = F.when(failing == "member_id", F.col("member_id"))
    for c in NUMERIC_COLUMNS[1:]:
        value = value.when(failing == c, F.col(c))
    return marked.where(failing.isNotNull()).select(
        F.col("member_id").alias("raw_member_id"), failing.alias("column"), value.alias("raw_value")
    )


def increment_validation(increments: DataFrame) -> DataFrame:
    """Every increment line, typed when good; bad lines get NULL member columns and a problem."""
    problem = conversion_problem()
    marked = increments.withColumn("problem", problem)
    good = F.col("problem").isNull()
    return marked.select(
        *[F.when(good, _typed(c)).alias(c) for c in MEMBER_COLUMNS],
        "source_file",
        "line_no",
        "exported_at",
        "problem",
    )


# Reference SQL (DuckDB).  STRICT_NUMBER_SQL types one text column;
# CONVERSION_PROBLEM_SQL names the first column that fails.
STRICT_NUMBER_SQL = (
    "CASE WHEN regexp_matches(trim({c}, ' \t'), '^-?[0-9]+\\z') THEN TRY_CAST(trim({c}, ' \t') AS {t}) END"
)
_SQL_TYPES = {c: MEMBER_TYPES[c].simpleString().upper() for c in MEMBER_COLUMNS}


def _typed_sql(c: str) -> str:
    if c in NUMERIC_COLUMNS:
        return STRICT_NUMBER_SQL.format(c=c, t=_SQL_TYPES[c])
    return c


CONVERSION_PROBLEM_SQL = "CASE WHEN member_id IS NULL THEN 'member_id' " + " ".join(
    f"WHEN {c} IS NOT NULL AND ({_typed_sql(c)}) IS NULL THEN '{c}'" for c in NUMERIC_COLUMNS
) + " END"

TYPED_MEMBER_ID_SQL = _typed_sql("member_id")

TYPED_MEMBER_COLUMNS_SQL = ", ".join(f"{_typed_sql(c)} AS {c}" for c in MEMBER_COLUMNS)

SEED_VALIDATION_SQL = f"""
SELECT member_id AS raw_member_id, problem AS "column",
  CASE problem {" ".join(f"WHEN '{c}' THEN {c}" for c in NUMERIC_COLUMNS)} END AS raw_value
FROM (SELECT *, {CONVERSION_PROBLEM_SQL} AS problem FROM member_seed) WHERE problem IS NOT NULL
"""

INCREMENT_VALIDATION_SQL = f"""
SELECT {", ".join(f"CASE WHEN problem IS NULL THEN {_typed_sql(c)} END AS {c}" for c in MEMBER_COLUMNS)},
       source_file, line_no, exported_at, problem
FROM (SELECT *, {CONVERSION_PROBLEM_SQL} AS problem FROM member_increments)
"""

INITIAL_LOAD_SQL = f"""
SELECT DISTINCT {TYPED_MEMBER_COLUMNS_SQL} FROM member_seed WHERE ({CONVERSION_PROBLEM_SQL}) IS NULL
"""
