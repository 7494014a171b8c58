"""Update-else-insert of one table into another on one key column.

Every pair of a master row and an increment row with equal, non-NULL keys
yields one output row whose columns take the increment's value unless it
is NULL, in which case the master's value is kept; NULL can therefore
never clear a stored value.  Rows without a partner, and rows with a NULL
key, pass through unchanged.  Output columns follow the master's order
and types.

The full outer join is written as three joins that Spark can split when
one key is hot: the matched pairs (an inner join with the increment as the
streamed side, which adaptive execution can split into several tasks),
master rows whose key the increment lacks, and increment rows whose key
the master lacks.  The two anti joins read only the distinct keys of the
other side, which a map-side combine shrinks before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """The increment's columns are not the master's columns."""


def upsert(master: DataFrame, increment: DataFrame, key: str) -> DataFrame:
    """Merge ``increment`` into ``master`` on ``key`` (any schema, any column types)."""
    m_cols, i_cols = master.columns, increment.columns
    if sorted(m_cols) != sorted(i_cols):
        missing = sorted(set(m_cols) - set(i_cols))
        extra = sorted(set(i_cols) - set(m_cols))
        raise SchemaMismatch(f"increment columns differ from master: missing {missing}, extra {extra}")
    if key not in m_cols:
        raise SchemaMismatch(f"key column {key!r} is not a column")
    types = {f.name: f.dataType for f in master.schema.fields}
    inc = increment.select([F.col(c).cast(types[c]).alias(c) for c in m_cols])

    m = master.select([F.col(c).alias(f"m_{i}") for i, c in enumerate(m_cols)])
    n = inc.select([F.col(c).alias(f"i_{i}") for i, c in enumerate(m_cols)])
    k = m_cols.index(key)

    matched = n.join(m, F.col(f"i_{k}") == F.col(f"m_{k}"), "inner").select(
        [F.coalesce(F.col(f"i_{i}"), F.col(f"m_{i}")).alias(c) for i, c in enumerate(m_cols)]
    )
    inc_keys = inc.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    master_keys = master.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    master_only = master.join(inc_keys, F.col(key) == F.col("_k"), "left_anti").select(m_cols)
    inc_only = inc.join(master_keys, F.col(key) == F.col("_k"), "left_anti").select(m_cols)
    return matched.unionByName(master_only).unionByName(inc_only)


# Reference SQL (DuckDB): the text snapshot merged with the text increment lines.
_COLS = [
    "member_id", "name", "email", "joined", "ip_address", "posts", "bday_day", "bday_month",
    "bday_year", "members_profile_views", "referred_by",
]
UPSERT_BY_KEY_SQL = f"""
SELECT {", ".join(f"CASE WHEN m._m IS NOT NULL AND i._i IS NOT NULL THEN coalesce(i.{c}, m.{c}) "
                  f"WHEN i._i IS NULL THEN m.{c} ELSE i.{c} END AS {c}" for c in _COLS)}
FROM (SELECT {", ".join(_COLS)}, 1 AS _m FROM member_seed) m
FULL OUTER JOIN (SELECT {", ".join(_COLS)}, 1 AS _i FROM member_increments) i ON m.member_id = i.member_id
"""
