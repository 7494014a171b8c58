"""CSV and Avro round trips, catalog repointing and the typed loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.operators.conversion import seed_validation
from memberflow.plans import loads
from memberflow.schema import MEMBER_COLUMNS, MEMBER_SCHEMA
from memberflow.sources.avro import read_avro, write_avro
from memberflow.sources.catalog import write_table_version
from memberflow.sources.csv import read_csv_typed, write_csv
from memberflow.sources.tables import forum_members

TEXT = ", ".join(f"{c} string" for c in MEMBER_COLUMNS)


def test_csv_with_padded_headers_reads_back_typed(spark, small_dir, scratch_dir):
    members = forum_members(spark, small_dir)
    write_csv(members, f"{scratch_dir}/csv", header_padding=" ")
    header = spark.read.text(f"{scratch_dir}/csv").first()[0]
    assert header.startswith("member_id, name, email")
    back = read_csv_typed(spark, f"{scratch_dir}/csv", members.schema)
    assert back.schema == members.schema
    blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in members.dtypes]
    assert sorted(back.collect()) == sorted(members.select(blank_to_null).collect())


def test_csv_columns_bind_by_name(spark, scratch_dir):
    df = spark.createDataFrame([("7", "a@x.org", "n")], "member_id string, email string, name string")
    write_csv(df, f"{scratch_dir}/csv", header_padding="  ")
    wanted = T.StructType([MEMBER_SCHEMA["name"], MEMBER_SCHEMA["member_id"]])
    back = read_csv_typed(spark, f"{scratch_dir}/csv", wanted)
    assert back.collect()[0].asDict() == {"name": "n", "member_id": 7}


def test_avro_round_trip_keeps_rows_and_types(spark, small_dir, scratch_dir):
    df = forum_members(spark, small_dir)
    write_avro(df, f"{scratch_dir}/avro")
    back = read_avro(spark, f"{scratch_dir}/avro")
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_failed_replacement_leaves_table_readable(spark, scratch_dir):
    good = spark.createDataFrame([(1, "a")], "id int, v string")
    write_table_version(good, "repoint_t", f"{scratch_dir}/t")
    broken = spark.createDataFrame([("x", "b")], "id string, v string").select(
        F.col("id").cast("int").alias("id"), "v")
    with pytest.raises(Exception):
        write_table_version(broken, "repoint_t", f"{scratch_dir}/t")
    assert [tuple(r) for r in spark.table("repoint_t").collect()] == [(1, "a")]
    write_table_version(spark.table("repoint_t").withColumn("v", F.lit("c")), "repoint_t", f"{scratch_dir}/t")
    assert [tuple(r) for r in spark.table("repoint_t").collect()] == [(1, "c")]


def seed_rows(spark):
    # Made-up snapshot rows with padded and malformed numbers.
    rows = [
        (" 12 ", "a", "a@x.org", "100", "1.1.1.1", "0 ", "1", "2", "1990", "3", "0"),
        ("12", "a", "a@x.org", "100", "1.1.1.1", "0", "1", "2", "1990", "3", "0"),
        ("13", "b", None, "1e3", None, None, None, None, None, None, None),
        ("14", "c", None, None, None, "7 7", None, None, None, None, None),
        ("15", "d", None, None, None, None, None, None, None, None, "99999999999999999999"),
        (None, "e", None, None, None, None, None, None, None, None, None),
        ("16", "f", None, None, None, "-3", None, None, None, "١", None),
        ("17", "g", None, None, None, "+3", None, None, None, None, None),
        ("12", "a2", "a@x.org", "100", "1.1.1.1", "0", "1", "2", "1990", "3", "0"),
    ]
    return spark.createDataFrame(rows, TEXT)


def test_seed_validation_names_first_failing_column(spark):
    got = sorted((r.raw_member_id or "", r.column, r.raw_value or "") for r in seed_validation(seed_rows(spark)).collect())
    assert got == sorted([
        ("13", "joined", "1e3"), ("14", "posts", "7 7"), ("15", "referred_by", "99999999999999999999"),
        ("", "member_id", ""), ("16", "members_profile_views", "١"), ("17", "posts", "+3"),
    ])


def test_initial_load_is_typed_deduplicated_and_repeatable(spark, scratch_dir):
    for _ in range(2):
        result = loads.initial_load(spark, seed_rows(spark), "master_t", f"{scratch_dir}/m", "quarantine_t", f"{scratch_dir}/q")
    table = spark.table("master_t")
    assert table.schema == MEMBER_SCHEMA
    assert result.row_count == 2
    assert sorted((r.member_id, r.name) for r in table.collect()) == [(12, "a"), (12, "a2")]
    assert spark.table("quarantine_t").count() == 6


def test_incremental_load_merges_and_keeps_old_master(spark, scratch_dir):
    loads.initial_load(spark, seed_rows(spark), "master_u", f"{scratch_dir}/m", "q_u", f"{scratch_dir}/q")
    before = spark.table("master_u").inputFiles()
    inc = spark.createDataFrame([("12", None, "new@x.org", None, None, "5", None, None, None, None, None),
                                 ("20", "z", None, None, None, None, None, None, None, None, None),
                                 ("bad", "z", None, None, None, None, None, None, None, None, None)], TEXT)
    result = loads.incremental_load(spark, inc, "master_u", f"{scratch_dir}/m", "qi_u", f"{scratch_dir}/qi")
    got = sorted((r.member_id, r.name, r.email, r.posts) for r in spark.table("master_u").collect())
    assert got == [(12, "a", "new@x.org", 5), (12, "a2", "new@x.org", 5), (20, "z", None, None)]
    assert result.row_count == 3
    assert spark.read.parquet(*before).count() == 2


def test_external_table_declared_with_types_at_location(spark, scratch_dir):
    from memberflow.sources.catalog import create_external_table

    loc = f"{scratch_dir}/ext"
    spark.createDataFrame([], MEMBER_SCHEMA).write.parquet(loc)
    create_external_table(spark, "declared_members", loc, "parquet", MEMBER_SCHEMA)
    assert spark.table("declared_members").schema == MEMBER_SCHEMA
    with pytest.raises(Exception):
        create_external_table(spark, "declared_members", loc, "parquet", MEMBER_SCHEMA)


def test_publishing_replaces_report_tables_whole(spark, scratch_dir):
    from memberflow.sources.avro import AVRO
    from memberflow.sources.catalog import publish_reports

    first = spark.createDataFrame([("a", 1), ("b", 2)], "provider string, n bigint")
    second = spark.createDataFrame([("c", 3)], "provider string, n bigint")
    publish_reports({"Report_T": first}, f"{scratch_dir}/reports", AVRO)
    publish_reports({"Report_T": second}, f"{scratch_dir}/reports", AVRO)
    assert [tuple(r) for r in spark.table("report_t").collect()] == [("c", 3)]
