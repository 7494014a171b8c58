"""CSV folders as input: values as written, columns by header, and replaced tables."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from memberflow import jobs
from memberflow.plans import loads
from memberflow.plans.from_csv import TEXT_COLUMNS, master_load_from_csv, member_report_from_csv
from memberflow.plans.member_report import TABULAR_REPORTS, member_report
from memberflow.schema import MEMBER_COLUMNS, MEMBER_SCHEMA
from memberflow.sources.avro import read_avro, write_avro
from memberflow.sources.csv import read_csv_inferred, read_csv_strings, write_csv
from memberflow.sources.tables import forum_members, member_increments, member_seed


def test_values_come_back_as_written(spark, scratch_dir):
    # Made-up values that are hard to write as CSV.
    values = [None, " a ", "a\nb", "a\r\nb", "a\rb", 'a"b', '"', "\\", 'a\\"b,c', "#x", "a,b", "\t", "\n", "007", "NULL", "é, 😀"]
    rows = [(n, a, b) for n, (a, b) in enumerate(itertools.product(values, values))]
    df = spark.createDataFrame(rows, "id long, name string, v string")
    write_csv(df, f"{scratch_dir}/csv", header_padding=" ")
    back = read_csv_inferred(spark, f"{scratch_dir}/csv", text=("name", "v"))
    assert back.dtypes == [("id", "int"), ("name", "string"), ("v", "string")]
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_each_file_binds_columns_by_its_own_header(spark, scratch_dir):
    df = spark.createDataFrame([(n, f"name {n}", f"x{n}\ny") for n in range(9)], "id long, name string, v string")
    kind = F.concat(F.lit("a/b +%é="), F.col("id") % 2)
    write_csv(df.where("id < 3"), f"{scratch_dir}/csv/first", header_padding=" ")
    write_csv(df.where("id >= 3").select("v", "id", "name", kind.alias("kind")), f"{scratch_dir}/csv/second", folders_by="kind")
    back = read_csv_strings(spark, f"{scratch_dir}/csv")
    assert sorted((int(r.id), r.name, r.v) for r in back.collect()) == sorted(map(tuple, df.collect()))
    write_csv(df.select("id", "name", F.lit("x").alias("other")), f"{scratch_dir}/csv/third")
    with pytest.raises(Exception, match="v|other"):
        read_csv_strings(spark, f"{scratch_dir}/csv").count()


def test_second_report_run_leaves_only_its_own_results(spark, small_dir, scratch_dir):
    members = forum_members(spark, small_dir)
    blank_to_null = {c: F.when(F.col(c) != "", F.col(c)) for c in TEXT_COLUMNS}
    database = "reports_from_csv"
    for name, rows in (("all", members), ("some", members.where("posts > 5"))):
        write_csv(rows.repartition(3), f"{scratch_dir}/{name}", header_padding=" ")
        found = member_report_from_csv(spark, f"{scratch_dir}/{name}", database)
        assert sorted(map(str, found.collect())) == sorted(map(str, member_report(rows.withColumns(blank_to_null)).collect()))
    tables = {t.name for t in spark.catalog.listTables(database)}
    assert tables == {table.lower() for table, _, _ in TABULAR_REPORTS.values()}
    # A single report goes into the same database.
    one = jobs.posts_by_provider(spark, small_dir, database)
    assert sorted(spark.table(f"{database}.providerGrp_df").collect()) == sorted(one.collect())


def test_tables_of_another_kind_are_declared_anew(spark, small_dir):
    database = "reports_of_two_kinds"
    spark.sql(f"CREATE DATABASE {database}")
    folder = spark.catalog.getDatabase(database).locationUri
    spark.range(3).write.parquet(f"{folder}/old")
    spark.sql(f"CREATE TABLE {database}.providerGrp_df (id long) USING parquet LOCATION '{folder}/old'")
    assert jobs.posts_by_provider(spark, small_dir, database).columns == ["provider", "posts_count"]
    assert spark.read.parquet(f"{folder}/old").count() == 3
    spark.range(3).write.saveAsTable(f"{database}.classCip_df")
    with pytest.raises(ValueError, match="managed"):
        jobs.class_c_by_first_octet(spark, small_dir, database)


def test_master_from_csv_is_the_master_of_the_tables(spark, small_dir, scratch_dir, caplog):
    caplog.set_level("INFO", logger="memberflow")
    blank_to_null = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in MEMBER_COLUMNS]
    seed = member_seed(spark, small_dir).select(blank_to_null)
    write_csv(seed, f"{scratch_dir}/seed", header_padding=" ")
    lines = member_increments(spark, small_dir).select(blank_to_null[::-1])
    write_csv(lines.repartition(4), f"{scratch_dir}/increments", header_padding=" ")
    loads.initial_load(spark, seed, "plain_master", f"{scratch_dir}/plain", "plain_bad", f"{scratch_dir}/bad")
    loads.incremental_load(spark, lines, "plain_master", f"{scratch_dir}/plain", "plain_bad", f"{scratch_dir}/bad")
    expected = sorted(map(str, spark.table("plain_master").collect()))
    for _ in range(2):
        first, second = master_load_from_csv(spark, f"{scratch_dir}/seed", f"{scratch_dir}/increments", "csv_master", f"{scratch_dir}/master")
        master = spark.table("csv_master")
        assert master.schema == MEMBER_SCHEMA and sorted(map(str, master.collect())) == expected
        assert second.row_count == len(expected) and f"{second.row_count} rows after the increment load" in caplog.text
        assert all(file.startswith(f"file://{scratch_dir}/master") for file in master.inputFiles())
    assert spark.table("csv_master_seed_quarantine").count() == jobs.seed_validation(spark, small_dir).count()
    assert spark.table("csv_master_increment_quarantine").count() > 0


def test_avro_folder_is_replaced_whole(spark, scratch_dir):
    for rows in (5, 3, 0):
        write_avro(spark.range(rows), f"{scratch_dir}/avro")
        assert read_avro(spark, f"{scratch_dir}/avro").count() == rows
    inner = write_avro(read_avro(spark, f"{scratch_dir}/avro").union(spark.range(2)), f"{scratch_dir}/avro")
    assert read_avro(spark, inner).count() == read_avro(spark, f"{scratch_dir}/avro").count() == 2
