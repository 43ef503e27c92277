"""Tests for the user snapshot built at the start of every full run."""

from __future__ import annotations

from rostersync.operators.directory_state import DirectoryState
from rostersync.plans import sql
from rostersync.sources.tables import Tables
from tests.clinic import CLINIC_SITE, SETTINGS, make_user_entry
from tests.support import assert_same_rows, run_sql, write_inputs
from tests.volume.shuffles import measure_shuffles


def test_unique_accounts_are_not_shuffled(spark, tmp_path):
    users = [
        make_user_entry(f"User {n}", f"user{n}", mail=["x" * 1000]) for n in range(1000)
    ]
    input_dir = write_inputs(
        tmp_path, {"dir_entries": CLINIC_SITE["dir_entries"] + users + users[:3]}
    )
    export_df = Tables.at(spark, input_dir).dir_entries
    snapshot, _, shuffled_bytes = measure_shuffles(
        spark,
        lambda: DirectoryState.from_export(export_df, SETTINGS).snapshots["ad_users"],
    )
    assert len(snapshot) > len(users)
    assert_same_rows(
        snapshot, run_sql(input_dir, sql.load_statement("user_snapshot")).fetchall()
    )
    assert shuffled_bytes < 200 * len(users)
