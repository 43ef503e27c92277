"""Jobs that ingest the HR export and directory dumps and quarantine invalid records."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import directory, directory_reports, hr_checks
from rostersync.operators.changes import MEMBER
from rostersync.session import run_concurrently
from rostersync.settings import EXAMPLE, SyncSettings
from rostersync.sources import json_lines, ldif
from rostersync.sources.files import write_table
from rostersync.sources.schemas import HR_TABLES
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize, resolve_output_folder

_log = logging.getLogger(__name__)


def hr_import(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four HR tables unchanged, copy invalid rows to ``faulty_rows`` and count check failures.

    Fails before writing anything if a column is missing or has the wrong type.
    Returns one row per table and check, such as ``no_name``, ``unknown_post`` or ``leave_before_hire``,
    including checks with no failures.
    """
    tables = Tables.at(spark, input_dir, verify=HR_TABLES)
    folder = resolve_output_folder(spark, output_dir)
    invalid_rows, *_ = run_concurrently(
        spark,
        lambda: write_table(
            hr_checks.find_invalid_rows(tables), f"{folder}/faulty_rows"
        ),
        *(
            partial(write_table, tables[name], f"{folder}/{name}.parquet")
            for name in HR_TABLES
        ),
    )
    return hr_checks.summarize_checks(Tables.at(spark, folder), invalid_rows)


def import_json_lines(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a folder of JSON Lines files into ``dir_entries`` and return a summary of each stored entry.

    Malformed lines and rows without a DN are written to ``quarantine``.
    """
    records = materialize(json_lines.read_entries(spark, input_dir))
    folder = resolve_output_folder(spark, output_dir)
    stored_entries, _ = run_concurrently(
        spark,
        lambda: _write_entries(records.where(F.isnull("problem")), settings, folder),
        lambda: _write_quarantine(
            records.where(F.isnotnull("problem")).select("problem", "raw"), folder
        ),
    )
    return directory_reports.entry_summaries(stored_entries)


def import_ldif(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load LDIF dumps into ``dir_entries`` and ``group_members`` and return one row per attribute value.

    Members, including those in ranged attributes, are stored separately so that no job has to read a whole
    group as one row. Malformed records are listed in ``quarantine``, with their text in ``quarantined_lines``.
    """
    dump = ldif.read_dump(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    stored_entries, stored_members, *_ = run_concurrently(
        spark,
        lambda: _write_entries(dump.entries, settings, folder),
        lambda: write_table(dump.members.distinct(), f"{folder}/group_members.parquet"),
        lambda: _write_quarantine(dump.faulty, folder),
        lambda: write_table(dump.faulty_lines, f"{folder}/quarantined_lines"),
    )
    member_values = stored_members.dropna().select(
        "group_dn", F.lit(MEMBER), "pos", "member_dn"
    )
    return directory.explode_attributes(stored_entries).union(member_values)


def _write_entries(
    entries: DataFrame, settings: SyncSettings, folder: str
) -> DataFrame:
    deduplicated = directory.deduplicate_entries(entries, settings)
    return write_table(
        deduplicated, f"{folder}/dir_entries.parquet", partition_by=["top_dn"]
    )


def _write_quarantine(invalid_records: DataFrame, folder: str) -> None:
    if count := write_table(invalid_records, f"{folder}/quarantine").count():
        _log.warning(
            "%s/quarantine holds %d record(s), which a sync will not see", folder, count
        )
