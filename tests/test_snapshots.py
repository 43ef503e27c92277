"""Tests for snapshot refresh, upsert and history tracking."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rostersync.operators import directory, history
from rostersync.plans import snapshots
from rostersync.settings import EXAMPLE
from rostersync.sources import schemas
from rostersync.sources.store import SyncStore
from tests.clinic import CLINIC_SITE, group, group_dn, make_user_entry
from tests.support import assert_same_rows, create_df, write_inputs


def test_failed_refresh_preserves_both_previous_snapshots(spark, tmp_path, output_dir):
    input_dir = write_inputs(
        tmp_path,
        CLINIC_SITE
        | {"dir_entries": [*CLINIC_SITE["dir_entries"], make_user_entry("New", "new")]},
    )
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("string").alias("gname")
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException, match="made-up"
    ):
        patch.setattr(directory, "group_snapshot", lambda *_: (failing_df, failing_df))
        snapshots.snapshot_refresh(spark, input_dir, EXAMPLE, output_dir)

    snapshot_store = SyncStore(spark, output_dir).snapshots
    assert_same_rows(snapshot_store.read("ad_users"), CLINIC_SITE["ad_users"])
    assert_same_rows(snapshot_store.read("ad_groups"), CLINIC_SITE["ad_groups"])
    snapshots.snapshot_refresh(spark, input_dir, EXAMPLE, output_dir)
    assert snapshot_store.read("ad_users").count() == len(CLINIC_SITE["ad_users"]) + 1


def test_group_snapshot_rejects_missing_name_but_accepts_empty_name(
    spark, tmp_path, output_dir
):
    dn, attrs = group("nameless", "")
    input_dir = write_inputs(
        tmp_path,
        {"dir_entries": [group("blank", ""), (dn, attrs | {"displayName": []})]},
    )
    valid_df = snapshots.group_snapshot(spark, input_dir, EXAMPLE, output_dir)
    assert_same_rows(valid_df, [("", "blank", group_dn("blank"), "blank")])
    rejects_df = spark.read.parquet(f"{output_dir}/rejects")
    assert_same_rows(rejects_df, [("group", None, "nameless", dn, "missing_attribute")])


def test_upsert_stores_new_snapshot_and_is_idempotent(spark, awkward_dir, output_dir):
    snapshots.user_snapshot_upsert(spark, awkward_dir, EXAMPLE, output_dir)
    expected_df = history.deduplicate_by_login(
        snapshots.user_snapshot(spark, awkward_dir)
    ).drop("login")
    assert_same_rows(
        SyncStore(spark, output_dir).user_table.read("ad_users"), expected_df
    )
    assert snapshots.user_snapshot_upsert(
        spark, awkward_dir, replace(EXAMPLE, run_number=2), output_dir
    ).isEmpty()


def test_history_rejects_export_older_than_latest_load(spark, clinic_dir, output_dir):
    history_df = snapshots.user_snapshot_history(spark, clinic_dir, EXAMPLE, output_dir)
    with pytest.raises(ValueError, match="already reaches 2020-06-15"):
        snapshots.user_snapshot_history(
            spark, clinic_dir, replace(EXAMPLE, run_date=date(2020, 5, 1)), output_dir
        )
    assert_same_rows(
        snapshots.user_snapshot_history(spark, clinic_dir, EXAMPLE, output_dir),
        history_df,
    )


def test_history_tracks_updated_deleted_and_restored_accounts(spark):
    march, april, may = (date(2020, month, 1) for month in (3, 4, 5))
    loads = [
        (march, {"same": "s", "edited": "old", "back": "b"}),
        (april, {"SAME": "s", "edited": "new"}),
        (may, {"same": "s", "edited": "new", "back": "b"}),
        (may, {"same": "s", "edited": "new", "back": "b"}),
    ]
    versions = []
    for load_date, mail_by_login in loads:
        users_df = create_df(
            spark,
            [("", login, mail, *[""] * 6) for login, mail in mail_by_login.items()],
            schemas.AD_USERS,
        )
        versions = history.load_snapshot(
            create_df(spark, versions, schemas.USER_HISTORY), users_df, load_date
        ).collect()
    expected = [
        ("same", march, None, "s"),
        ("edited", march, april, "old"),
        ("edited", april, None, "new"),
        ("back", march, april, "b"),
        ("back", may, None, "b"),
    ]
    assert_same_rows(
        [(row.login, row.valid_from, row.valid_to, row.mail) for row in versions],
        expected,
    )
