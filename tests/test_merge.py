"""Update-else-insert on one key, for any schema."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from memberflow.operators.merge import SchemaMismatch, upsert

SCHEMA = "id int, a string, b int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


def test_cases_of_the_merge(spark):
    master = spark.createDataFrame(
        [(1, "x", 10), (2, "x", 20), (3, "x", 30), (5, "x", 50), (None, "x", 60)], SCHEMA)
    inc = spark.createDataFrame(
        [(1, "y", 11), (2, None, 21), (4, "y", None), (5, "y", 51), (5, "z", 52), (None, "y", 61)], SCHEMA)
    got = rows(upsert(master, inc, "id"))
    assert got == rows(spark.createDataFrame([
        (1, "y", 11), (2, "x", 21), (3, "x", 30), (4, "y", None), (5, "y", 51), (5, "z", 52),
        (None, "x", 60), (None, "y", 61)], SCHEMA))


def test_reordered_all_string_increment_is_cast_to_master_types(spark):
    master = spark.createDataFrame([(1, "x", 10)], SCHEMA)
    inc = spark.createDataFrame([("12", "1", "y")], "b string, id string, a string")
    out = upsert(master, inc, "id")
    assert out.columns == ["id", "a", "b"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "string", "int"]
    assert rows(out) == [(1, "y", 12)]


def test_missing_or_extra_columns_fail(spark):
    master = spark.createDataFrame([(1, "x", 10)], SCHEMA)
    with pytest.raises(SchemaMismatch):
        upsert(master, spark.createDataFrame([(1, "y")], "id int, a string"), "id")
    with pytest.raises(SchemaMismatch):
        upsert(master, spark.createDataFrame([(1, "y", 1, 2)], "id int, a string, b int, c int"), "id")


keyed = st.dictionaries(st.integers(0, 30), st.tuples(st.one_of(st.none(), st.sampled_from("pqr")),
                                                     st.one_of(st.none(), st.integers(0, 9))), max_size=12)


@settings(max_examples=15, deadline=None)
@given(m=keyed, i=keyed)
def test_unique_key_properties(spark, m, i):
    master = spark.createDataFrame([(k, a, b) for k, (a, b) in m.items()], SCHEMA)
    inc = spark.createDataFrame([(k, a, b) for k, (a, b) in i.items()], SCHEMA)
    once = upsert(master, inc, "id")
    assert {r.id for r in once.collect()} == set(m) | set(i)
    assert rows(upsert(once, inc, "id")) == rows(once)
    assert rows(upsert(master, inc.limit(0), "id")) == rows(master)
    expected = []
    for k in set(m) | set(i):
        if k in m and k in i:
            expected.append((k, i[k][0] if i[k][0] is not None else m[k][0], i[k][1] if i[k][1] is not None else m[k][1]))
        else:
            expected.append((k, *(i.get(k) or m.get(k))))
    assert rows(once) == sorted(expected, key=lambda r: tuple((v is None, v) for v in r))
