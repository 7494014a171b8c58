"""The smallest increment that brings the master up to date with a full export: the inverse of the merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.operators.conversion import INITIAL_LOAD_SQL
from memberflow.schema import MEMBER_COLUMNS, MEMBER_TYPES

VALUES = [c for c in MEMBER_COLUMNS if c != "member_id"]


def increment_from_export(export: DataFrame, master: DataFrame) -> DataFrame:
    """One row per exported member that is new or changed; unchanged columns are NULL, which a merge leaves alone.

    A column is changed if the export has a value that some master row of the
    member lacks.  Text compares exactly.  A value emptied in the export is no
    change, as an increment can't clear one; members that only the master has,
    and exported rows without a ``member_id``, give no row.

    The master is first reduced to one row per member that holds the values on
    which all the member's rows agree, so a member with very many rows meets
    the export as one.
    """
    agreed = [
        F.when((F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1))), F.min(c)).alias(f"_{c}") for c in VALUES
    ]
    known = master.groupBy(F.col("member_id").alias("_known")).agg(*agreed)
    typed = export.select([F.col(c).cast(MEMBER_TYPES[c]).alias(c) for c in MEMBER_COLUMNS]).where(F.col("member_id").isNotNull())
    both = typed.join(known, F.col("member_id") == F.col("_known"), "left")
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.col(c)).alias(c) for c in VALUES]
    found = both.select("member_id", *changed, F.col("_known").isNull().alias("_new"))
    return found.where(F.col("_new") | F.coalesce(*[F.col(c).cast("string") for c in VALUES]).isNotNull()).drop("_new")


# Reference SQL (DuckDB) over forum_members and member_seed.
_DIFFERS = "EXISTS (SELECT 1 FROM master m WHERE m.member_id = e.member_id AND m.{c} IS DISTINCT FROM e.{c})"
_NEW = "NOT EXISTS (SELECT 1 FROM master m WHERE m.member_id = e.member_id)"
INCREMENT_FROM_EXPORT_SQL = f"""
WITH master AS ({INITIAL_LOAD_SQL}),
e AS (SELECT {", ".join(MEMBER_COLUMNS)} FROM forum_members),
d AS (SELECT member_id, {_NEW} AS new, {", ".join(f"CASE WHEN ({_NEW}) OR {_DIFFERS.format(c=c)} THEN {c} END AS {c}" for c in VALUES)} FROM e)
SELECT * EXCLUDE (new) FROM d WHERE new OR {" OR ".join(f"{c} IS NOT NULL" for c in VALUES)}
"""
