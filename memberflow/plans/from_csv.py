"""Reports and master loads straight from folders of CSV exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from memberflow.plans.loads import LoadResult, incremental_load, initial_load
from memberflow.plans.member_report import publish_member_reports
from memberflow.schema import MEMBER_COLUMNS, NUMERIC_COLUMNS
from memberflow.session import materialize
from memberflow.sources.catalog import report_database
from memberflow.sources.csv import read_csv_inferred, read_csv_strings

log = logging.getLogger(__name__)

TEXT_COLUMNS = tuple(c for c in MEMBER_COLUMNS if c not in NUMERIC_COLUMNS)


def member_report_from_csv(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """The nine member reports over a folder of CSV exports, as ``report, item, value`` rows.

    The types of the number columns are inferred from the files.  The six tabular
    reports are saved in ``database``, which is created if it is missing; a later
    run replaces them whole.  The members are stored once as Parquet, so the
    reports don't parse the text again.
    """
    members = materialize(read_csv_inferred(spark, folder, TEXT_COLUMNS).select(*MEMBER_COLUMNS), "csv-members")
    return publish_member_reports(spark, members, f"{report_database(spark, database)}/reports", database=database)


def master_load_from_csv(
    spark: SparkSession, seed_folder: str, increment_folder: str, table: str, location: str
) -> tuple[LoadResult, LoadResult]:
    """Build the typed master from a folder of CSV snapshots, then merge a folder of CSV increments into it.

    ``table`` keeps its files under ``location``.  Lines that cannot be typed go
    to ``<table>_seed_quarantine`` and ``<table>_increment_quarantine``.  The
    master's row count after each load is logged and returned.  Running the job
    again builds the same master again.
    """
    loads = []
    for load, name, folder in ((initial_load, "seed", seed_folder), (incremental_load, "increment", increment_folder)):
        rows = read_csv_strings(spark, folder)
        result = load(spark, rows, table, f"{location}/master", f"{table}_{name}_quarantine", f"{location}/{name}_quarantine")
        log.info("%s has %d rows after the %s load", table, result.row_count, name)
        loads.append(result)
    return loads[0], loads[1]
