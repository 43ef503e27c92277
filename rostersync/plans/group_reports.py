"""Reports on groups and the access they grant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersync.operators import (
    directory,
    group_reports,
    membership,
    nesting,
    overlap,
    peers,
)
from rostersync.settings import EXAMPLE, SyncSettings
from rostersync.sources.files import write_table
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize, resolve_output_folder


def stale_groups(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Find department and post groups that have lost their unit or staff; the sync never deletes groups.

    ``reason`` is ``unmapped``, ``unit_gone`` (none of the group's units exist in HR) or ``unstaffed``.
    ``last_leave_date`` is the most recent leave date across the group's units.
    """
    return group_reports.find_stale_groups(Tables.at(spark, input_dir), settings)


def unknown_members(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Find group members that have no entry in the export.

    Returns one row per lowercase ``member_dn``, with its group count and first group. Members flagged
    ``in_domain`` indicate an incomplete export; the rest belong to another domain.
    """
    tables = Tables.at(spark, input_dir)
    return group_reports.find_unknown_members(
        tables.group_members, tables.dir_entries, settings
    )


def identical_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups with identical member sets, as candidates for merging.

    Returns one row per matching group with two or more direct members. Identical groups share the same
    ``first_group``.
    """
    return overlap.find_identical_groups(Tables.at(spark, input_dir).group_members)


def similar_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of groups with nearly identical members, such as copied lists that have diverged.

    A pair is reported if both groups have at least five direct members and their Jaccard ``similarity``
    (intersection over union) is at least 0.8. All matching pairs are returned.
    """
    return overlap.similar_groups(Tables.at(spark, input_dir).group_members)


def peer_outliers(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Find manually granted memberships that are rare among the member's department or post peers.

    These grants should be reviewed first. ``best_share`` is the highest share of peers with the same
    membership across the member's unit groups. A grant is reported if that share is below 5% and the
    member has at least five peers in one unit.
    """
    return peers.peer_outliers(Tables.at(spark, input_dir).group_members, settings)


def access_review_sample(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    size: int = 10,
) -> DataFrame:
    """Sample each group's members for a manual access review, deterministically within the run's month.

    Returns up to ``size`` rows per group, numbered by ``pick``. Each row represents ``weight`` members.
    """
    return group_reports.sample_members(
        Tables.at(spark, input_dir).group_members, settings.month, size
    )


def approx_group_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a mergeable sketch per group, and estimate distinct members per group, per OU and overall.

    ``grain`` is ``group``, ``ou`` or ``all``. Rollups use only the stored ``member_sketches``, which can
    also be merged for any other set of groups. Expect a relative error of about 1%.
    """
    sketches = group_reports.build_member_sketches(
        Tables.at(spark, input_dir).group_members
    )
    return group_reports.estimate_distinct_members(
        write_table(
            sketches, f"{resolve_output_folder(spark, output_dir)}/member_sketches"
        )
    )


def effective_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the direct and transitive members of each group.

    Returns one row per lowercase group and non-group member. ``depth`` is the shortest path length,
    which is 1 for a direct member. Supports cycles and arbitrary nesting depth.
    """
    return nesting.effective_members(Tables.at(spark, input_dir).group_members)


def redundant_memberships(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Find manual memberships already inherited through nesting; removing them all leaves access unchanged.

    Returns one row per lowercase group and member, with a nested group that also lists the member.
    """
    return nesting.find_redundant_members(
        Tables.at(spark, input_dir).group_members, settings
    )


def nesting_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups that contain themselves through nesting, and the cycles they form.

    All groups in a cycle grant the same access, which is rarely intended. Returns one row per group,
    with its cycle's minimum DN and size.
    """
    return nesting.find_cycles(Tables.at(spark, input_dir).group_members)


def effective_access_changes(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Compute the memberships gained or lost through nesting when a membership run is applied.

    Changes to a department group propagate to the access groups that contain it. Returns one row per
    ``gained`` or ``lost`` group-member pair. Memberships retained through another path are excluded.
    """
    tables = Tables.at(spark, input_dir)
    member_changes = membership.compute_member_changes(
        tables, directory.flatten_entries(tables.dir_entries), settings
    )
    return nesting.compute_access_changes(
        tables.group_members, materialize(member_changes)
    )
