"""End-to-end tests for the full sync: planned changes, stored state, failure recovery and convergence."""

from __future__ import annotations

from dataclasses import replace

import pytest

from rostersync.operators import hr, merge
from rostersync.plans import recording, settling, sql, sync
from rostersync.plans.sync import FullSync
from rostersync.settings import EXAMPLE
from rostersync.sources.store import Run, SyncStore, UnfinishedRunError
from rostersync.sources.tables import Tables
from tests.awkward import generate_edge_case_site
from tests.clinic import CLINIC_SITE, SETTINGS, group, group_dn, user_dn
from tests.delivery import run_sync_once
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    get_file_mtimes,
    create_input_tables,
    write_inputs,
)

IVAN = "Ivanov Ivan Petrovich"
IGOR = "Ivanov Igor Pavlovich"
ANNA = "Orlova Anna Olegovna"


def build_membership_pairs(**members):
    return [
        (group_dn(login).lower(), cn and user_dn(cn).lower())
        for login, cns in members.items()
        for cn in cns
    ]


def read_stored_state(store):
    return {
        "mappings": to_multiset(
            hr.mappings(store.with_mappings(create_input_tables(store.spark)))
        ),
        "audit_log": to_multiset(store.audit_log.read()),
        "ad_users": to_multiset(store.snapshots.read("ad_users")),
        "ad_groups": to_multiset(store.snapshots.read("ad_groups")),
    }


def assert_snapshots_match_inputs(store, input_dir):
    assert_matches_sql(
        store.snapshots.read("ad_users"), input_dir, sql.load_statement("user_snapshot")
    )
    assert_matches_sql(
        store.snapshots.read("ad_groups"),
        input_dir,
        sql.load_statement("group_snapshot"),
    )


@pytest.fixture(scope="module")
def first_run(spark, clinic_dir):
    store = SyncStore(spark)
    sync.full_sync(spark, clinic_dir, SETTINGS, store.folder)
    return Run(store, "full_sync", SETTINGS)


def test_name_collisions_are_rejected_with_reason(first_run):
    rejects = first_run.read("rejects").select("source_id", "san", "reason")
    assert_same_rows(
        rejects,
        [("3", "IvanovIP2", "duplicate_in_batch"), ("8", "OrlovaAO2", "dn_exists")],
    )


def test_only_created_entries_are_mapped_and_logged(first_run):
    users = [
        ("person", "2", "IvanovIP2"),
        ("person", "4", "SmithJn"),
        ("person", "6", "Plato2"),
    ]
    initial_mappings = hr.mappings(
        create_input_tables(first_run.spark, **CLINIC_SITE)
    ).collect()
    expected = [
        *initial_mappings,
        *users,
        ("department", "C", "deptC"),
        ("post", "Y", "postY"),
    ]
    assert read_stored_state(first_run.store)["mappings"] == to_multiset(expected)
    audit_log = first_run.store.audit_log.read().select("log_month", "san")
    assert_same_rows(audit_log, [("2020_06", login) for _, _, login in users])


def test_group_names_are_synced_from_hr(first_run):
    names = {
        row.san: row.gname
        for row in first_run.store.snapshots.read("ad_groups").collect()
    }
    assert names == {
        "deptA": "generalsurgery",
        "deptB": "Finance",
        "deptC": " Library ",
        "manual": "manual",
        "postX": "Professor",
        "postY": "Porter",
    }


def test_first_run_defers_memberships_of_new_entries_and_empties_unmapped_groups(
    first_run,
):
    def get_member_changes(op):
        return first_run.read("changes").where(f"op = '{op}'").select("dn", "val")

    assert_same_rows(
        get_member_changes("add_value"), build_membership_pairs(deptA=[IVAN])
    )
    assert_same_rows(
        get_member_changes("delete_value"),
        build_membership_pairs(deptB=[ANNA], manual=["Plato"], postX=[ANNA]),
    )


def test_rerunning_finished_run_writes_nothing(spark, clinic_dir, first_run):
    mtimes_before = get_file_mtimes(first_run.store.folder)
    assert_same_rows(
        sync.full_sync(spark, clinic_dir, SETTINGS, first_run.store.folder),
        first_run.read("changes"),
    )
    assert get_file_mtimes(first_run.store.folder) == mtimes_before


def test_run_resumed_after_repeated_failures_matches_uninterrupted_run(
    spark, clinic_dir, first_run, output_dir
):
    def fail(*_, **__):
        raise OSError("made-up failure")

    for target, step in [(Run, "keep_all"), (recording, "record_groups")]:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="made-up"
        ):
            patch.setattr(target, step, fail)
            patch.setattr(FullSync, "close", fail)
            sync.full_sync(spark, clinic_dir, SETTINGS, output_dir)
        with pytest.raises(UnfinishedRunError):
            sync.full_sync(
                spark, clinic_dir, replace(SETTINGS, run_number=2), output_dir
            )

    mtimes_before = get_file_mtimes(output_dir)
    assert_same_rows(
        sync.full_sync(spark, clinic_dir, SETTINGS, output_dir),
        first_run.read("changes"),
    )
    assert read_stored_state(SyncStore(spark, output_dir)) == read_stored_state(
        first_run.store
    )
    assert mtimes_before.items() <= get_file_mtimes(output_dir).items()


def test_merge_is_idempotent(spark, clinic_dir, first_run):
    tables = Tables.at(spark, clinic_dir)
    changes = first_run.read("changes")
    entries = merge.merge_entries(tables.dir_entries, changes)
    members = merge.merge_pairs(tables.group_members, changes)
    merged_twice = merge.explode_directory(
        merge.merge_entries(entries, changes), merge.merge_pairs(members, changes)
    )
    assert_same_rows(merged_twice, merge.explode_directory(entries, members))


def test_final_snapshots_match_delivered_directory(
    spark, awkward_dir, tmp_path, output_dir
):
    sync.full_sync(spark, awkward_dir, EXAMPLE, output_dir)
    delivered, _ = run_sync_once(generate_edge_case_site(seed=1), tmp_path / "before")
    assert_snapshots_match_inputs(
        SyncStore(spark, output_dir), write_inputs(tmp_path / "after", delivered)
    )


def test_directory_converges_in_second_run(spark, clinic_dir, output_dir):
    runs = settling.sync_until_stable(spark, clinic_dir, SETTINGS, output_dir)
    assert_same_rows(
        runs, [(1, 3, 2, 4, 1, 3, 2), (2, 0, 0, 0, 7, 0, 2), (3, 0, 0, 0, 0, 0, 2)]
    )
    expected_members = build_membership_pairs(
        deptA=[IVAN, IGOR, "Plato2"],
        deptB=[None],
        deptC=["Smith John"],
        manual=[None],
        postX=[IVAN, IGOR, "Smith John", "Plato2"],
        postY=[IVAN],
    )
    last_run = Run(
        SyncStore(spark, output_dir), "full_sync", replace(SETTINGS, run_number=3)
    )
    assert_same_rows(last_run.read("group_members"), expected_members)


def build_site_with_cascading_rename():
    """Build a site where a rename triggers membership changes without creating any entries.

    Renaming deptB also names an unnamed group whose DN differs only in case, so that group's staff are then added.
    """
    _, duplicate_attrs = group("deptB", "")
    duplicate_attrs |= {"sAMAccountName": ["deptA"], "displayName": []}
    return CLINIC_SITE | {
        "eligible_posts": [],
        "departments": CLINIC_SITE["departments"][:2],
        "posts": CLINIC_SITE["posts"][:1],
        "dir_entries": [
            *CLINIC_SITE["dir_entries"],
            (group_dn("deptB").upper(), duplicate_attrs),
        ],
    }


@pytest.mark.parametrize(
    "site",
    [generate_edge_case_site(seed=1), build_site_with_cascading_rename()],
    ids=["awkward", "twin"],
)
def test_sync_until_stable_matches_sequential_reference_runs(
    spark, tmp_path, output_dir, site
):
    max_runs, expected = 6, []
    actual = settling.sync_until_stable(
        spark, write_inputs(tmp_path / "given", site), EXAMPLE, output_dir, max_runs
    )
    for run_no in range(1, max_runs + 1):
        site, (*change_counts, reject_count) = run_sync_once(
            site, tmp_path / f"run{run_no}"
        )
        expected.append((run_no, *change_counts, reject_count))
        if not any(change_counts):
            break
    assert_same_rows(actual, expected)

    store = SyncStore(spark, output_dir)
    final_dir = write_inputs(tmp_path / "final", site)
    assert_snapshots_match_inputs(store, final_dir)
    last_run = Run(store, "full_sync", replace(EXAMPLE, run_number=len(expected)))
    final_tables = Tables.at(spark, final_dir)
    assert_same_rows(
        merge.explode_directory(
            last_run.read("dir_entries"), last_run.read("group_members")
        ).distinct(),
        merge.explode_directory(
            final_tables.dir_entries, final_tables.group_members
        ).distinct(),
    )


def test_empty_input_produces_no_changes(spark, tmp_path):
    assert sync.full_sync_one_pass(spark, write_inputs(tmp_path, {})).isEmpty()
