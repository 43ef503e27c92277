"""Jobs that expose the intermediate results of a run for debugging.

They are read-only and use the stored snapshots and mappings as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.functions.employment import is_active
from rostersync.operators import (
    accounts,
    changes,
    conflicts,
    directory,
    groups,
    hr,
    membership,
    naming,
)
from rostersync.operators.joins import anti_join, skew_join, union_all
from rostersync.session import run_concurrently
from rostersync.settings import DEPARTMENT, EXAMPLE, POST, SyncSettings
from rostersync.sources.tables import Tables


def top_level_ous(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the OUs directly under the root. The sync ignores users outside them."""
    return directory.get_top_level_ous(
        directory.flatten_entries(Tables.at(spark, input_dir).dir_entries), settings
    )


def active_employments(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the employments considered active on the run date."""
    return Tables.at(spark, input_dir).employees.where(is_active(settings.run_date))


def eligible_employments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the employments, active or not, whose post is eligible for an account."""
    tables = Tables.at(spark, input_dir)
    return hr.filter_eligible(tables.employees, tables.eligible_posts)


def unmapped_employments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the employments of persons with no login mapping."""
    tables = Tables.at(spark, input_dir)
    return anti_join(
        tables.employees.where(F.isnotnull("person_id")), tables.person_san, "person_id"
    )


def candidate_ids(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the distinct person ids that need an account, including any missing from ``persons``."""
    return accounts.candidate_ids(Tables.at(spark, input_dir), settings)


def persons_to_provision(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the persons with at least one employment that is active, eligible and unmapped."""
    return accounts.persons_to_provision(Tables.at(spark, input_dir), settings)


def common_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the common name that count-based naming would currently assign to each person."""
    tables = Tables.at(spark, input_dir)
    return naming.with_counted_cn(
        naming.name_parts(tables.persons), tables.ad_users
    ).select("id", "cn")


def logins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the login that count-based naming would currently assign to each person."""
    tables = Tables.at(spark, input_dir)
    return naming.with_counted_login(
        naming.name_parts(tables.persons), tables.ad_users
    ).select("id", "san")


def entitled_departments(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the departments eligible for a group: all except the archive department."""
    return groups.get_eligible_units(
        Tables.at(spark, input_dir), settings, [DEPARTMENT]
    ).drop("kind")


def new_departments(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the departments without a group, and the proposed group for each."""
    return groups.propose_groups(
        Tables.at(spark, input_dir), settings, [DEPARTMENT]
    ).drop("kind")


def new_posts(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the posts without a group, and the proposed group for each."""
    return groups.propose_groups(Tables.at(spark, input_dir), settings, [POST]).drop(
        "kind"
    )


def department_renames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the department groups with an outdated name."""
    return groups.find_outdated_names(Tables.at(spark, input_dir), [DEPARTMENT])


def post_renames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the post groups with an outdated name."""
    return groups.find_outdated_names(Tables.at(spark, input_dir), [POST])


def target_groups(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the groups whose membership the sync manages: those under the department and post OUs."""
    return membership.get_target_groups(Tables.at(spark, input_dir).ad_groups, settings)


def present_members(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the current members of each target group in the directory, with lowercased DNs."""
    tables = Tables.at(spark, input_dir)
    targets = membership.get_existing_targets(
        tables, directory.flatten_entries(tables.dir_entries), settings
    )
    current_members = skew_join(
        membership.get_current_members(tables.group_members, settings),
        targets,
        "group_dn",
    )
    return current_members.select("kind", "group_dn", "member_dn").distinct()


def department_staff(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the accounts of each known department's active staff, with its group's login, if any."""
    return membership.staff_accounts(Tables.at(spark, input_dir), settings, DEPARTMENT)


def post_staff(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the accounts of each known post's active staff, with its group's login, if any."""
    return membership.staff_accounts(Tables.at(spark, input_dir), settings, POST)


def memberships_in_order(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the distinct desired memberships of all target groups, sorted by group and then by member."""
    desired_members = membership.get_desired_membership(
        Tables.at(spark, input_dir), settings
    )
    return desired_members.orderBy("group_dn", F.asc_nulls_last("member_dn"))


def _compute_outcomes(tables: Tables, settings: SyncSettings) -> list[DataFrame]:
    """Compute the provisioning outcomes for new accounts and new groups."""
    entries = directory.flatten_entries(tables.dir_entries)
    return run_concurrently(
        entries.sparkSession,
        lambda: accounts.account_outcomes(tables, entries, settings),
        lambda: groups.compute_group_outcomes(tables, entries, settings),
    )


def refused_entries(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the new accounts and groups that the directory would reject, with the reason for each."""
    return conflicts.get_rejects(
        union_all(*_compute_outcomes(Tables.at(spark, input_dir), settings))
    )


def group_entries(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the group entries that the directory would accept, one row per attribute value."""
    tables = Tables.at(spark, input_dir)
    outcomes = groups.compute_group_outcomes(
        tables, directory.flatten_entries(tables.dir_entries), settings
    )
    return changes.explode_entry_values(
        outcomes, groups.build_group_attributes()
    ).select("kind", "id", "dn", "attr", "val")


def planned_creations(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the changes that would create accounts and groups."""
    new_users, new_groups = _compute_outcomes(Tables.at(spark, input_dir), settings)
    return union_all(
        changes.user_creations(new_users, settings), changes.group_creations(new_groups)
    )


def planned_mappings(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the rows that would be appended to the three mapping tables."""
    return conflicts.filter_created(
        union_all(*_compute_outcomes(Tables.at(spark, input_dir), settings))
    ).select("kind", "id", "san")


def planned_modifications(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the changes that would modify existing entries: group renames and membership updates."""
    tables = Tables.at(spark, input_dir)
    entries = directory.flatten_entries(tables.dir_entries)
    return union_all(
        changes.name_updates(
            groups.get_attribute_replacements(groups.plan_renames(tables, entries))
        ),
        changes.member_updates(
            membership.compute_member_changes(tables, entries, settings)
        ),
    )
