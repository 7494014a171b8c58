"""Comparing Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["forum_members", "member_seed", "member_increments"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck_rows, label=""):
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} DuckDB rows"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"{label}: width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), f"{label}: {x} vs {y}"
            else:
                assert u == v, f"{label}: {x} vs {y}"
