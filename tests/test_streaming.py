"""Streaming jobs must match their batch counterparts regardless of micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from rostersync.plans import sql
from rostersync.settings import PERSON
from rostersync.sources import files
from rostersync.sources.store import SyncStore
from rostersync.sources.stored import BatchedTable, StreamTable
from rostersync.sources.tables import Tables
from rostersync.streaming import job, monitoring, provisioning, snapshot, statements
from rostersync.streaming.job import arrivals
from tests.awkward import generate_edge_case_site
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    run_sql,
    write_rows,
)

SITE = generate_edge_case_site(seed=1)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, output_dir):
    """Feed randomly ordered rows to a job in two batches and return its result after each.

    The job is rebuilt for every start. It fails once, after writing the second batch but
    before Spark commits it to the checkpoint, so that batch is replayed.
    """
    original_publish = files.publish

    def publish_and_fail(*args):
        original_publish(*args)
        raise OSError("made-up failure")

    def run_with_replay(job_factory, *streamed_tables):
        def write_batch(batch_index):
            for name in streamed_tables:
                rows = random.Random(7).sample(SITE[name], len(SITE[name]))
                write_rows(
                    tmp_path / name / f"{batch_index}.parquet",
                    name,
                    rows[batch_index::2],
                )

        def build_job():
            streams = (
                arrivals(spark, str(tmp_path / name), name) for name in streamed_tables
            )
            return job_factory(*streams, Tables.at(spark, awkward_dir), output_dir)

        write_batch(0)
        first_batch_rows = build_job().catch_up().collect()
        write_batch(1)
        failing_job = build_job()
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="made-up"
        ):
            patch.setattr(files, "publish", publish_and_fail)
            failing_job.catch_up()
        return first_batch_rows, build_job().catch_up()

    return run_with_replay


def test_each_account_is_proposed_once(replay, awkward_dir):
    _, proposals_df = replay(provisioning.new_accounts, "employees")
    assert_matches_sql(proposals_df, awkward_dir, sql.load_statement("new_accounts"))


def test_each_missing_member_is_added_once(replay, awkward_dir):
    _, additions_df = replay(provisioning.member_additions, "employees")
    assert_matches_sql(additions_df, awkward_dir, statements.MEMBER_ADDITIONS)


def test_incoming_users_are_upserted_into_initial_snapshot(replay, awkward_dir):
    _, users_df = replay(snapshot.user_snapshot, "dir_entries")
    assert_matches_sql(users_df, awkward_dir, statements.UPSERTED_SNAPSHOT)


def test_monthly_hires_handles_late_and_duplicate_records(
    spark, replay, awkward_dir, output_dir
):
    _, counts_df = replay(monitoring.monthly_hires, "employees")
    assert_matches_sql(counts_df, awkward_dir, statements.MONTHLY_HIRES)
    missing_date_df = Tables.at(spark, awkward_dir).employees.where(
        "recept_date IS NULL"
    )
    assert_same_rows(spark.read.parquet(f"{output_dir}/quarantine"), missing_date_df)


def test_pending_accounts_handles_login_and_employment_in_either_order(
    replay, awkward_dir
):
    _, status_df = replay(monitoring.pending_accounts, "employees", "person_san")
    assert_matches_sql(status_df, awkward_dir, statements.PENDING_ACCOUNTS_SQL)


def test_login_suffixes_are_consecutive_and_stable_across_batches(
    spark, replay, awkward_dir, output_dir
):
    first_batch_rows, final_df = replay(provisioning.unique_logins, "employees")
    logins = final_df.collect()
    assert first_batch_rows and to_multiset(first_batch_rows) < to_multiset(logins)

    expected = run_sql(awkward_dir, sql.load_statement("unique_names")).fetchall()
    assert sorted(row.id for row in logins) == sorted(
        person for person, _, _ in expected
    )
    assert sorted(row.san.lower() for row in logins) == sorted(
        login.lower() for _, _, login in expected
    )
    offsets_by_stem = defaultdict(list)
    for row in sorted(logins, key=lambda row: (row not in first_batch_rows, row.id)):
        offsets_by_stem[row.stem].append(row.login_number - row.highest_existing)
    assert all(
        offsets == list(range(1, len(offsets) + 1))
        for offsets in offsets_by_stem.values()
    )

    mapping_df = SyncStore(spark, output_dir).mapping(PERSON).read()
    assert_same_rows(
        mapping_df, SITE["person_san"] + [(row.san, row.id) for row in logins]
    )


def test_batches_do_not_read_previous_output_and_files_are_compacted(
    spark, awkward_dir, tmp_path, output_dir
):
    for batch_index in range(9):
        write_rows(
            tmp_path / "landing" / f"{batch_index}.parquet",
            "employees",
            SITE["employees"][batch_index::9],
        )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "BROADCAST_ROWS", 0)
        stream_df = arrivals(
            spark, str(tmp_path / "landing"), "employees", files_per_batch=1
        )
        accounts_job = provisioning.new_accounts(
            stream_df, Tables.at(spark, awkward_dir), output_dir
        )
        patch.delattr(StreamTable, "read_with_batch")
        patch.delattr(BatchedTable, "read_with_batch")
        (query,) = accounts_job.start(availableNow=True)
        query.awaitTermination()
    assert (
        query.lastProgress.batchId == 8
        and "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    )
    assert len(accounts_job.read().inputFiles()) <= 2
    assert_matches_sql(
        accounts_job.read(), awkward_dir, sql.load_statement("new_accounts")
    )
