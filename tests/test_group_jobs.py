"""Tests for the files and state that account, group and mapping jobs write in addition to the rows they return."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq

from rostersync.operators import merge
from rostersync.plans import account_reports, accounts, groups, mappings, sql, sync
from rostersync.settings import DEPARTMENT, EXAMPLE, PERSON
from rostersync.sources.store import Run, SyncStore
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize_all
from tests.clinic import CLINIC_SITE, SETTINGS, group_dn, user_dn
from tests.support import assert_same_rows, override_spark_conf, run_sql, write_inputs

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_column_in_file_order(table_dir, column_name):
    part_files = sorted(Path(table_dir).glob("part-*"))
    assert len(part_files) > 1
    return [
        value
        for part_file in part_files
        for value in pq.read_table(part_file)[column_name].to_pylist()
    ]


def test_second_run_retries_only_rejected_users_and_rejects_them_again(
    spark, clinic_dir, output_dir
):
    accounts.provision_users(spark, clinic_dir, SETTINGS, output_dir)
    outcomes = accounts.provision_users(
        spark, clinic_dir, replace(SETTINGS, run_number=2), output_dir
    )
    assert_same_rows(
        outcomes.select("id", "outcome"), [("3", "login_exists"), ("8", "dn_exists")]
    )
    new_mappings = [("IvanovIP2", "2"), ("SmithJn", "4"), ("Plato2", "6")]
    assert_same_rows(
        SyncStore(spark, output_dir).mapping(PERSON).read(),
        CLINIC_SITE["person_san"] + new_mappings,
    )


def test_creation_order_and_member_lists_are_written_in_order(
    spark, awkward_dir, output_dir
):
    with override_spark_conf(spark, NO_COALESCE_CONF):
        candidate_count = accounts.creation_order(
            spark, awkward_dir, EXAMPLE, output_dir
        ).count()
        groups.member_lists(spark, awkward_dir, EXAMPLE, output_dir)
    assert read_column_in_file_order(f"{output_dir}/creation_order", "seq") == list(
        range(1, candidate_count + 1)
    )
    group_dns = read_column_in_file_order(f"{output_dir}/member_lists", "group_dn")
    assert group_dns == sorted(group_dns)


def test_member_list_chunks_are_bounded_and_concatenate_to_full_list(
    spark, awkward_dir
):
    chunks = sorted(
        groups.member_list_pieces(spark, awkward_dir, piece_size=3).collect()
    )
    members_by_group = {}
    for row in chunks:
        assert len(row.members) <= 3 and len(
            members_by_group.setdefault(row.group_dn, [])
        ) == 3 * (row.piece - 1)
        members_by_group[row.group_dn] += row.members
    assert len(chunks) > len(members_by_group)
    assert members_by_group == {
        dn: members
        for _, dn, _, members in run_sql(
            awkward_dir, sql.load_statement("member_lists")
        ).fetchall()
    }


def test_rejected_or_missing_group_does_not_block_other_groups(
    spark, tmp_path, output_dir
):
    site = CLINIC_SITE | {
        "departments": [*CLINIC_SITE["departments"], ("0", " ")],
        "dir_entries": [
            entry
            for entry in CLINIC_SITE["dir_entries"]
            if entry[0] != group_dn("deptB")
        ],
    }
    changes = groups.sync_groups(
        spark, write_inputs(tmp_path, site), SETTINGS, output_dir
    )

    run = Run(SyncStore(spark, output_dir), "sync_groups", SETTINGS)
    rejects = run.read("rejects").select("dn", "reason")
    assert_same_rows(
        rejects,
        [
            (group_dn("dept0"), "missing_attribute"),
            (group_dn("deptB"), "entry_missing"),
        ],
    )
    assert_same_rows(
        run.store.mapping(DEPARTMENT).read(),
        [*CLINIC_SITE["department_san"], ("deptC", "C")],
    )
    changed_dns = {row.dn.lower() for row in changes.collect()}
    assert changed_dns == {
        group_dn(login).lower()
        for login in ("deptA", "deptC", "manual", "postX", "postY")
    }


def test_undo_restores_original_values_and_members(spark, clinic_dir, output_dir):
    tables = Tables.at(spark, clinic_dir)
    undo_changes = groups.undo_group_changes(spark, clinic_dir, SETTINGS, output_dir)
    entries = tables.dir_entries
    members = tables.group_members
    for changes in (groups.sync_groups(spark, clinic_dir, SETTINGS), undo_changes):
        entries, members = materialize_all(
            merge.merge_entries(entries, changes), merge.merge_members(members, changes)
        )

    original_df = merge.explode_directory(tables.dir_entries, tables.group_members)
    assert_same_rows(merge.explode_directory(entries, members), original_df)
    withdrawn = spark.read.parquet(f"{output_dir}/withdrawn_mappings")
    assert_same_rows(withdrawn, [("department", "C", "deptC"), ("post", "Y", "postY")])


def test_mass_removal_guard_splits_changes_into_held_and_cleared(
    spark, awkward_dir, output_dir
):
    preview = groups.mass_removal_guard(spark, awkward_dir, EXAMPLE, output_dir)
    held_df, cleared_df = (
        spark.read.parquet(f"{output_dir}/{name}_changes")
        for name in ("held", "cleared")
    )
    all_changes = run_sql(awkward_dir, sql.load_statement("member_value_changes"))
    assert_same_rows(
        held_df.union(cleared_df).select(*all_changes.columns), all_changes.fetchall()
    )
    assert_same_rows(
        held_df.select("dn").distinct(), preview.where("held").select("group_dn")
    )


def test_ldif_records_are_not_split_across_files(spark, awkward_dir, output_dir):
    with override_spark_conf(spark, NO_COALESCE_CONF):
        lines = groups.ldif_export(spark, awkward_dir, EXAMPLE, output_dir)
    records = {}
    for phase, dn, _, line in sorted(lines.collect()):
        records.setdefault((phase, dn), []).append(line)

    written_records = []
    for part_file in sorted(Path(output_dir).glob("ldif/phase=*/part-*")):
        *complete_records, remainder = part_file.read_text().split("\n\n")
        assert remainder == ""
        written_records += [
            (part_file.parent.name, record) for record in complete_records
        ]
    assert written_records == [
        (f"phase={phase}", "\n".join(record)) for (phase, _), record in records.items()
    ]


def test_large_change_is_split_into_independently_parseable_ldif_files(
    spark, tmp_path, output_dir
):
    extra_members = [(group_dn("deptA"), f"cn=guest{n}") for n in range(2000)]
    input_dir = write_inputs(
        tmp_path,
        CLINIC_SITE | {"group_members": CLINIC_SITE["group_members"] + extra_members},
    )
    with override_spark_conf(spark, NO_COALESCE_CONF):
        sync.full_sync_ldif(spark, input_dir, SETTINGS, output_dir, max_members=100)

    file_contents = [
        part_file.read_text()
        for part_file in Path(output_dir).glob("runs/*/ldif/phase=4/part-*")
    ]
    record_pattern = r"dn: .+\nchangetype: modify\n((add|delete): member\n(member: .+\n){1,100}-\n){1,2}\n"
    assert sum("cn=guest" in text for text in file_contents) > 1 and all(
        re.fullmatch(f"({record_pattern})+", text) for text in file_contents
    )
    assert sorted(re.findall("cn=guest.*", "".join(file_contents))) == sorted(
        member for _, member in extra_members
    )


def test_leavers_are_only_proposed_for_disabling(spark, clinic_dir, output_dir):
    account_reports.leaver_accounts(spark, clinic_dir, SETTINGS, output_dir)
    expected = [
        (
            1,
            "replace_attr",
            user_dn("Orlova Anna Olegovna"),
            "useraccountcontrol",
            "514",
        )
    ]
    assert_same_rows(spark.read.parquet(f"{output_dir}/proposed_changes"), expected)


def test_mapping_repair_skips_ambiguous_matches_and_is_idempotent(
    spark, tmp_path, output_dir
):
    input_dir = write_inputs(
        tmp_path, CLINIC_SITE | {"person_san": [("IvanovIP", "1")], "post_san": []}
    )
    repaired = mappings.mapping_repair(spark, input_dir, SETTINGS, output_dir)
    assert_same_rows(
        repaired.drop("dn"), [("person", "6", "Plato"), ("post", "X", "postX")]
    )

    run = Run(SyncStore(spark, output_dir), "mapping_repair", SETTINGS)
    assert_same_rows(
        run.store.mapping(PERSON).read(), [("IvanovIP", "1"), ("Plato", "6")]
    )
    ambiguous = spark.read.parquet(f"{run.folder}/ambiguous").select("id", "san")
    assert_same_rows(ambiguous, [("5", None), ("8", None), (None, "OrlovaAO")])
    assert mappings.mapping_repair(
        spark, input_dir, replace(SETTINGS, run_number=2), output_dir
    ).isEmpty()
