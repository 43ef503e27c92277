"""Tests for stored tables, the audit log and intermediate tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rostersync.sources import audit, schemas, workspace
from rostersync.sources.stored import BatchedTable, StreamTable
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_df,
    get_physical_plan,
)

AUDIT_SCHEMA = schemas.columns(" ".join(audit.FIELDS))


def test_batch_append_is_idempotent_and_stream_table_returns_latest_row_per_key(
    spark, output_dir
):
    table = BatchedTable(spark, output_dir, schemas.columns("key val"))
    assert table.read().isEmpty()
    for batch_id, rows in [
        ("01", [("a", "old"), (None, "x")]),
        ("02", [("a", "new")]),
        ("02", [("a", "replayed")]),
    ]:
        table.append(batch_id, create_df(spark, rows, table.schema))
    assert_same_rows(table.read(), [("a", "old"), (None, "x"), ("a", "new")])
    assert_same_rows(
        StreamTable(spark, output_dir, table.schema, ["key"]).read(),
        [(None, "x"), ("a", "new")],
    )


def test_compaction_limits_number_of_files_read(spark, output_dir):
    table = StreamTable(
        spark, output_dir, schemas.columns("key val"), ["key"], fan_in=3
    )
    for batch_id in [*range(28), 27]:
        table.append(
            f"{batch_id:02d}",
            create_df(
                spark, [(f"{batch_id}", "own"), (None, f"{batch_id}")], table.schema
            ).coalesce(1),
        )
        assert len(table.read().inputFiles()) <= 6
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(
        table.read(),
        [(None, "27"), *((f"{batch_id}", "own") for batch_id in range(28))],
    )


def test_audit_lines_match_expected_format(spark, output_dir):
    row = ("cn=a\\,b", ' Ё "q" ', "x;y", "", "5", "6", "top,user", "8", "514")
    audit.AuditLog(spark, output_dir).append(
        "2020_06", "run", create_df(spark, [row], AUDIT_SCHEMA)
    )
    content = b"".join(
        part.read_bytes()
        for part in Path(output_dir).glob("log_month=2020_06/*/part-*")
    )
    assert (
        content
        == '"cn=a\\,b";" Ё ""q"" ";"x;y";"";"5";"6";"top,user";"8";"514"\r\n'.encode()
    )


def test_audit_log_round_trips_values_without_modifying_existing_files(
    spark, output_dir
):
    audit_log = audit.AuditLog(spark, output_dir)
    values = [
        "\\",
        '"',
        '""',
        '";"',
        " a ",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "𠀋",
        "null",
        "\t",
    ]
    rows = [(value,) * len(audit.FIELDS) for value in values]
    audit_log.append("2020_05", "first", create_df(spark, rows[:3], AUDIT_SCHEMA))
    mtimes_before = get_file_mtimes(output_dir)
    audit_log.append("2020_06", "second", create_df(spark, rows, AUDIT_SCHEMA))

    assert_same_rows(
        audit_log.read(),
        [("2020_05", *row) for row in rows[:3]] + [("2020_06", *row) for row in rows],
    )
    assert mtimes_before.items() <= get_file_mtimes(output_dir).items()


def test_cleanup_deletes_only_intermediates_created_inside_context(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    existing_dir = get_table_dir(workspace.materialize(spark.range(1)))
    with workspace.discarding_intermediates(spark):
        scoped_dirs = [
            get_table_dir(df)
            for df in workspace.materialize_all(spark.range(2), spark.range(3))
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert not any(path.exists() for path in scoped_dirs)
    assert existing_dir.exists() and existing_dir.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_large_low_cardinality_intermediate_is_not_broadcast(spark):
    low_cardinality_df = workspace.materialize(
        spark.range(500_000).select(F.sha2(F.bin(F.col("id") % 1000), 512).alias("dn"))
    )
    assert "Broadcast" not in get_physical_plan(
        low_cardinality_df.join(low_cardinality_df, "dn")
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_working_folder(cluster_spark, "output")
