"""Jobs that create, rename and populate department and post groups from the stored snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import (
    change_records,
    changes,
    conflicts,
    directory,
    groups,
    membership,
    removals,
)
from rostersync.operators.changes import GroupDecisions
from rostersync.plans import recording
from rostersync.session import run_concurrently
from rostersync.settings import DEPARTMENT, EXAMPLE, POST, UNIT_KINDS, SyncSettings
from rostersync.sources import ldif
from rostersync.sources.files import write_table
from rostersync.sources.store import Run, SyncStore
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize, resolve_output_folder

_CREATION_INPUTS = ("departments", "posts", "department_san", "post_san", "dir_entries")
_RENAME_INPUTS = (*_CREATION_INPUTS, "ad_groups")
_MEMBER_INPUTS = (
    *_RENAME_INPUTS,
    "employees",
    "person_san",
    "ad_users",
    "group_members",
)
_ENTRY_COLUMNS = (
    "dn",
    "dn_key",
    "login_key",
    "is_group",
    "display_name",
    "description",
)


def _compute_decisions(
    tables: Tables, settings: SyncSettings, run: Run | None = None
) -> GroupDecisions:
    """Compute group creations, renames and member changes concurrently, and store them with ``run`` if given."""

    def persist_result(name: str, df: DataFrame) -> DataFrame:
        return run.keep(name, df) if run else materialize(df)

    entries = materialize(
        directory.flatten_entries(tables.dir_entries).select(*_ENTRY_COLUMNS)
    )
    entries_with_reservations = run.store.with_holds(entries) if run else entries
    results = run_concurrently(
        entries.sparkSession,
        lambda: persist_result(
            "groups",
            groups.compute_group_outcomes(tables, entries_with_reservations, settings),
        ),
        lambda: persist_result("renames", groups.plan_renames(tables, entries)),
        lambda: persist_result(
            "members", membership.compute_member_changes(tables, entries, settings)
        ),
    )
    return GroupDecisions(*results)


def _preview_decisions(
    spark: SparkSession, input_dir: str, settings: SyncSettings
) -> GroupDecisions:
    """Compute the group decisions for these inputs as a dry run, without recording them."""
    return _compute_decisions(
        Tables.at(spark, input_dir, verify=_MEMBER_INPUTS), settings
    )


def provision_groups(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Create a group for each unit without one and return every candidate's outcome.

    Accepted groups are written to the change set and the mappings; the rest to ``rejects``.
    """
    store = SyncStore(spark, output_dir)
    with Run(store, "provision_groups", settings) as run:
        tables = store.with_mappings(
            Tables.at(spark, input_dir, verify=_CREATION_INPUTS), UNIT_KINDS
        )
        entries_with_reservations = store.with_holds(
            directory.flatten_entries(tables.dir_entries)
        )
        outcomes = run.keep(
            "groups",
            groups.compute_group_outcomes(tables, entries_with_reservations, settings),
        )
        run_concurrently(
            spark,
            lambda: run.keep("changes", changes.group_creations(outcomes)),
            lambda: run.keep("rejects", conflicts.get_rejects(outcomes)),
            lambda: recording.record_groups(run),
            lambda: recording.reserve_names(run),
        )
    return outcomes


def group_renames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return groups whose display name differs from HR, ignoring case and spaces, along with the HR name.

    There is one row per mapping row, so a group mapped twice appears twice. ``rename_groups`` resolves
    these duplicates.
    """
    return groups.find_outdated_names(Tables.at(spark, input_dir))


def rename_groups(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rename outdated groups to match HR, updating only the attributes that differ.

    Replacements are written to the change set, and groups missing from the directory to ``rejects``.
    """
    with Run(SyncStore(spark, output_dir), "rename_groups", settings) as run:
        tables = Tables.at(spark, input_dir, verify=_RENAME_INPUTS)
        renames = run.keep(
            "renames",
            groups.plan_renames(tables, directory.flatten_entries(tables.dir_entries)),
        )
        replacements = groups.get_attribute_replacements(renames)
        run.keep_all(
            changes=changes.name_updates(replacements),
            rejects=groups.get_rename_rejects(renames),
        )
    return replacements


def department_membership(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the desired members of each department group. A group without staff has one row with a null member.

    Members are the accounts of active staff in the departments mapped to the group's login,
    regardless of post. DNs keep their spelling from the stored snapshots.
    """
    return membership.get_desired_membership(
        Tables.at(spark, input_dir), settings, [DEPARTMENT]
    ).drop("kind")


def post_membership(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the desired members of each post group. A group without staff has one row with a null member.

    Members are the accounts of active staff in the posts mapped to the group's login,
    regardless of eligibility. DNs keep their spelling from the stored snapshots.
    """
    return membership.get_desired_membership(
        Tables.at(spark, input_dir), settings, [POST]
    ).drop("kind")


def member_lists(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one complete, sorted member list per department and post group, ordered by DN.

    Intended for tools that overwrite the entire ``member`` attribute. Each list is one row, so the largest
    group must fit in a single task's memory; ``member_list_pieces`` has no such limit.
    """
    # Materialize first: orderBy samples its input and would otherwise compute every list twice.
    lists = materialize(membership.member_lists(Tables.at(spark, input_dir), settings))
    return write_table(
        lists.orderBy("group_dn"),
        f"{resolve_output_folder(spark, output_dir)}/member_lists",
    )


def member_list_pieces(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
    piece_size: int = 1500,
) -> DataFrame:
    """Write the sorted member list of each department and post group in numbered chunks.

    Consumers replace ``member`` with chunk 1 and append the rest. No row or task holds an entire large group.
    """
    chunks = membership.collect_member_list_chunks(
        Tables.at(spark, input_dir), settings, piece_size
    )
    return write_table(
        chunks, f"{resolve_output_folder(spark, output_dir)}/member_list_pieces"
    )


def sync_memberships(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the additions and removals needed to sync each group's members with its active staff.

    Returns one row per lowercase group and member with its ``op``. Groups present in the stored snapshot
    but missing from the export are skipped.
    """
    with Run(SyncStore(spark, output_dir), "sync_memberships", settings) as run:
        tables = Tables.at(spark, input_dir, verify=_MEMBER_INPUTS)
        entries = directory.flatten_entries(tables.dir_entries)
        member_changes = run.keep(
            "members", membership.compute_member_changes(tables, entries, settings)
        )
        run.keep("changes", changes.member_updates(member_changes))
    return member_changes


def sync_groups(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rename, create and populate all groups, record the new ones and return the change set."""
    store = SyncStore(spark, output_dir)
    with Run(store, "sync_groups", settings) as run:
        tables = store.with_mappings(
            Tables.at(spark, input_dir, verify=_MEMBER_INPUTS), UNIT_KINDS
        )
        decisions = _compute_decisions(tables, settings, run)
        run_concurrently(
            spark,
            lambda: run.keep("changes", decisions.change_set()),
            lambda: run.keep("rejects", decisions.rejects()),
            lambda: recording.record_groups(run),
            lambda: recording.reserve_names(run),
        )
    return run.read("changes")


def ldif_export(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the group change set as LDIF change records, one folder per phase, and return their lines.

    Each group's changes form one record, written by a single task. ``full_sync_ldif`` splits long records.
    """
    lines = change_records.change_lines(
        _preview_decisions(spark, input_dir, settings).change_set()
    )
    ldif.write_records(lines, f"{resolve_output_folder(spark, output_dir)}/ldif")
    return lines.where(F.col("line") != "").drop("piece")


def undo_group_changes(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the change set that rolls back a group run on these inputs, and the mappings to withdraw.

    Use the same inputs as the run being rolled back. Applied in ``undo_phase`` order, the changes restore
    members and names and delete the groups that the run created. Then run ``withdraw_mappings`` on
    this job's output, so that those groups can be recreated.
    """
    decisions = _preview_decisions(spark, input_dir, settings)
    withdrawn_mappings = conflicts.filter_created(decisions.outcomes).select(
        "kind", "id", "san"
    )
    folder = resolve_output_folder(spark, output_dir)
    undo_changes, _ = run_concurrently(
        spark,
        lambda: write_table(
            decisions.reversal(), f"{folder}/undo_changes", partition_by=["undo_phase"]
        ),
        lambda: write_table(withdrawn_mappings, f"{folder}/withdrawn_mappings"),
    )
    return undo_changes


def mass_removal_guard(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Preview a membership run per group and hold changes for groups that would lose most of their members.

    Writes ``cleared_changes`` for delivery and ``held_changes`` for manual review.
    """
    tables = Tables.at(spark, input_dir, verify=_MEMBER_INPUTS)
    targets = materialize(
        membership.get_existing_targets(
            tables, directory.flatten_entries(tables.dir_entries), settings
        )
    )
    member_diff = materialize(membership.compare_members(tables, targets, settings))
    folder = resolve_output_folder(spark, output_dir)
    preview = write_table(
        removals.preview_removals(member_diff, targets), f"{folder}/preview"
    )
    cleared_changes, held_changes = (
        changes.member_updates(
            removals.filter_changes_by_hold(member_diff, preview, is_held)
        )
        for is_held in (False, True)
    )
    run_concurrently(
        spark,
        lambda: write_table(
            cleared_changes, f"{folder}/cleared_changes", partition_by=["phase"]
        ),
        lambda: write_table(
            held_changes, f"{folder}/held_changes", partition_by=["phase"]
        ),
    )
    return preview


def removal_reasons(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Report the reason for each pending member removal from a department or post group."""
    tables = Tables.at(spark, input_dir)
    member_changes = membership.compute_member_changes(
        tables, directory.flatten_entries(tables.dir_entries), settings
    )
    return removals.explain_removals(member_changes, tables, settings)
