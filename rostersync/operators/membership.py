"""Compute the desired membership of department and post groups and diff it against the directory.

Memberships are compared as pairs, never as lists, so a group of any size is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions.employment import is_active
from rostersync.functions.units import kind_of_group
from rostersync.operators import conflicts, hr
from rostersync.operators.changes import ADD_VALUE, DELETE_VALUE
from rostersync.operators.joins import anti_join, skew_join, union_all
from rostersync.operators.numbering import add_row_number_by_key
from rostersync.settings import UNIT_KINDS, SyncSettings, UnitKind
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize


def member_pairs(group_members: DataFrame) -> DataFrame:
    """Lowercase ``group_dn`` and ``member_dn`` and drop the rows of empty groups; duplicates are kept."""
    non_null_members = group_members.where(F.col("member_dn").isNotNull())
    return non_null_members.select(
        F.lower("group_dn").alias("group_dn"), F.lower("member_dn").alias("member_dn")
    )


def get_target_groups(
    ad_groups: DataFrame, settings: SyncSettings, kinds: Sequence[UnitKind] = UNIT_KINDS
) -> DataFrame:
    """Return the groups whose membership the sync manages: ``kind``, ``group_dn``, ``san`` and ``gname``."""
    return (
        ad_groups.withColumn("kind", kind_of_group("dn", settings))
        .where(F.col("kind").isin([kind.name for kind in kinds]))
        .select("kind", F.col("dn").alias("group_dn"), "san", "gname")
    )


def get_group_units(
    tables: Tables, settings: SyncSettings, kinds: Sequence[UnitKind] = UNIT_KINDS
) -> DataFrame:
    """Return the existing HR units mapped to each target group: ``kind``, ``id`` and ``group_dn``."""
    mapped_units = skew_join(
        hr.mappings(tables, kinds).distinct(),
        hr.union_records(tables, kinds),
        ["kind", "id"],
    )
    group_units = skew_join(
        mapped_units,
        get_target_groups(tables.ad_groups, settings, kinds),
        ["kind", "san"],
    )
    return group_units.select("kind", "id", "group_dn")


def get_member_accounts(tables: Tables) -> DataFrame:
    """Return ``person_id`` and the ``member_dn`` of each of the person's accounts."""
    return hr.get_person_accounts(tables).select(
        "person_id", F.col("distinguished_name").alias("member_dn")
    )


def get_active_staff(
    employees: DataFrame, settings: SyncSettings, kinds: Sequence[UnitKind] = UNIT_KINDS
) -> DataFrame:
    """Return the distinct ``kind``, ``id`` and ``person_id`` of the employments active on the run date."""
    active = employees.where(
        is_active(settings.run_date) & F.col("person_id").isNotNull()
    )
    return (
        hr.unpivot_employments(active, kinds)
        .select("kind", "id", "person_id")
        .distinct()
    )


def staff_accounts(tables: Tables, settings: SyncSettings, kind: UnitKind) -> DataFrame:
    """Return the accounts of each existing HR unit's active staff: distinct ``id``, ``san`` and ``member_dn``.

    ``san`` is the login of the unit's group, or null if it has none.
    """
    units = skew_join(
        hr.union_records(tables, [kind]),
        hr.mappings(tables, [kind]).distinct(),
        ["kind", "id"],
        "left",
    )
    staff = get_active_staff(tables.employees, settings, [kind])
    accounts = skew_join(staff, get_member_accounts(tables), "person_id")
    return (
        skew_join(accounts, units, ["kind", "id"])
        .select("id", "san", "member_dn")
        .distinct()
    )


def map_staff_to_members(
    staff: DataFrame, accounts: DataFrame, units: DataFrame
) -> DataFrame:
    """Map ``person_id`` to ``member_dn`` and ``id`` to ``group_dn``; the result may contain duplicate pairs.

    ``accounts`` comes from ``get_member_accounts`` and ``units`` from ``get_group_units``.
    """
    return skew_join(
        skew_join(staff, accounts, "person_id"), units, ["kind", "id"]
    ).drop("id", "person_id")


def _get_desired_pairs(
    tables: Tables, settings: SyncSettings, kinds: Sequence[UnitKind] = UNIT_KINDS
) -> DataFrame:
    staff = get_active_staff(tables.employees, settings, kinds)
    return map_staff_to_members(
        staff, get_member_accounts(tables), get_group_units(tables, settings, kinds)
    )


def get_desired_members(
    tables: Tables, settings: SyncSettings, kinds: Sequence[UnitKind] = UNIT_KINDS
) -> DataFrame:
    """Return the accounts of each target group's active staff: distinct ``kind``, ``group_dn``, ``member_dn``."""
    return (
        _get_desired_pairs(tables, settings, kinds)
        .select("kind", "group_dn", "member_dn")
        .distinct()
    )


def with_empty_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Append a null-member row to ``pairs`` for each of the distinct ``groups`` that has no members."""
    return union_all(
        pairs, groups.join(pairs.select("group_dn").distinct(), "group_dn", "left_anti")
    )


def get_desired_membership(
    tables: Tables, settings: SyncSettings, kinds: Sequence[UnitKind] = UNIT_KINDS
) -> DataFrame:
    """Return ``get_desired_members`` plus a null-member row for each target group that should be empty."""
    targets = get_target_groups(tables.ad_groups, settings, kinds).select(
        "kind", "group_dn"
    )
    return with_empty_groups(
        materialize(get_desired_members(tables, settings, kinds)), targets
    )


def member_lists(tables: Tables, settings: SyncSettings) -> DataFrame:
    """Return one row per target group with its sorted ``members`` and ``member_count``.

    This is the only operator that collects a whole group into one row, because the output format
    requires it. Duplicates are dropped before the shuffle. The sync itself never builds these lists.
    """
    targets = get_target_groups(tables.ad_groups, settings).select("kind", "group_dn")
    return (
        union_all(_get_desired_pairs(tables, settings), targets)
        .groupBy("kind", "group_dn")
        .agg(F.sort_array(F.collect_set("member_dn")).alias("members"))
        .select(
            "kind",
            "group_dn",
            F.array_size("members").cast("bigint").alias("member_count"),
            "members",
        )
    )


def collect_member_list_chunks(
    tables: Tables, settings: SyncSettings, chunk_size: int
) -> DataFrame:
    """Return member lists in chunks of at most ``chunk_size``, numbered from 1. An empty group has one empty chunk."""
    numbered = add_row_number_by_key(
        get_desired_membership(tables, settings), ["group_dn"], ["member_dn"], "place"
    )
    chunks = numbered.groupBy(
        "kind", "group_dn", F.ceil(F.col("place") / chunk_size).alias("piece")
    )
    return chunks.agg(F.sort_array(F.collect_list("member_dn")).alias("members"))


def get_existing_targets(
    tables: Tables, entries: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return the target groups that still have a group entry: distinct ``kind`` and lowercase ``group_dn``."""
    targets = get_target_groups(tables.ad_groups, settings).select(
        F.lower("group_dn").alias("group_dn")
    )
    group_entries = entries.where("is_group").select(F.col("dn_key").alias("group_dn"))
    combined = union_all(
        targets.withColumn("is_target", F.lit(True)),
        group_entries.withColumn("exists", F.lit(True)),
    )
    existing_targets = (
        combined.groupBy("group_dn")
        .agg((F.max("is_target") & F.max("exists")).alias("live"))
        .where("live")
    )
    return existing_targets.select(
        kind_of_group("group_dn", settings).alias("kind"), "group_dn"
    )


def get_current_members(group_members: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return the normalized member pairs of the groups under the department and post OUs."""
    return member_pairs(
        group_members.where(kind_of_group("group_dn", settings).isNotNull())
    )


def compare_members(
    tables: Tables, targets: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return every desired or current pair of the ``get_existing_targets`` groups, lowercased and deduplicated.

    Columns: ``kind``, ``group_dn``, ``member_dn``, and ``op``, which is ``add_value``,
    ``delete_value``, or null for an unchanged membership.
    """
    desired = member_pairs(_get_desired_pairs(tables, settings)).withColumn(
        "wanted", F.lit(True)
    )
    current = get_current_members(tables.group_members, settings).withColumn(
        "wanted", F.lit(False)
    )
    op = F.when(F.bool_and("wanted"), ADD_VALUE).when(
        ~F.bool_or("wanted"), DELETE_VALUE
    )
    compared = (
        union_all(desired, current).groupBy("group_dn", "member_dn").agg(op.alias("op"))
    )
    return skew_join(compared, targets, "group_dn").select(
        "kind", "group_dn", "member_dn", "op"
    )


def compute_member_changes(
    tables: Tables, entries: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Compute the additions and removals that reconcile each existing target group with its active staff.

    Manually added members are removed, and an unstaffed or unmapped target is emptied. An empty
    ``employees`` table therefore empties every target; ``removals.preview_removals`` exists to catch that.
    """
    return compare_members(
        tables, get_existing_targets(tables, entries, settings), settings
    ).where(F.col("op").isNotNull())


def include_created_entries(
    tables: Tables,
    entries: DataFrame,
    account_outcomes: DataFrame,
    group_outcomes: DataFrame,
) -> tuple[Tables, DataFrame]:
    """Extend the tables and entries so ``compute_member_changes`` covers accounts and groups created in this run.

    A new group has no members, even if the export lists some under its DN.
    """
    users = conflicts.filter_created(account_outcomes)
    groups = conflicts.filter_created(group_outcomes)
    new_mappings = hr.split_mappings(union_all(users, groups))
    new_entries = groups.select(
        F.lower("dn").alias("dn_key"), F.lit(True).alias("is_group")
    )
    keyed_members = tables.group_members.withColumn("dn_key", F.lower("group_dn"))
    extended_tables = tables.replacing(
        ad_users=union_all(
            tables.ad_users,
            users.select("san", F.col("dn").alias("distinguished_name")),
        ),
        ad_groups=union_all(tables.ad_groups, groups.select("san", "dn")),
        group_members=anti_join(keyed_members, new_entries, "dn_key").drop("dn_key"),
        **{name: union_all(tables[name], rows) for name, rows in new_mappings.items()},
    )
    return extended_tables, union_all(entries, new_entries)
