"""Preview member removals before delivery, with counts and reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions.employment import is_active
from rostersync.operators import membership
from rostersync.operators.changes import ADD_VALUE, DELETE_VALUE
from rostersync.operators.joins import flag_matching, skew_join, union_all
from rostersync.settings import SyncSettings
from rostersync.sources.tables import Tables


def preview_removals(
    member_diff: DataFrame,
    targets: DataFrame,
    min_removed: int = 3,
    max_share: float = 0.5,
) -> DataFrame:
    """Compute before and after member counts for each target group from the output of ``compare_members``.

    A group is flagged as ``held`` if it loses at least ``min_removed`` members and more than
    ``max_share`` of its membership, which may indicate a truncated HR export.
    """
    added = F.count_if(F.col("op") == ADD_VALUE)
    removed = F.count_if(F.col("op") == DELETE_VALUE)
    pair_count = F.count("member_dn")
    return (
        union_all(member_diff, targets)
        .groupBy("kind", "group_dn")
        .agg(
            (pair_count - added).alias("members_before"),
            added.alias("added"),
            removed.alias("removed"),
            (pair_count - removed).alias("members_after"),
            (
                (removed >= min_removed) & (removed > max_share * (pair_count - added))
            ).alias("held"),
        )
    )


def filter_changes_by_hold(
    member_diff: DataFrame, preview: DataFrame, held: bool
) -> DataFrame:
    """Return the additions and removals for groups whose hold status matches ``held``."""
    groups = preview.where(F.col("held") == held).select("group_dn")
    return skew_join(member_diff.where(F.col("op").isNotNull()), groups, "group_dn")


def explain_removals(
    member_changes: DataFrame, tables: Tables, settings: SyncSettings
) -> DataFrame:
    """Label each removal with a ``reason``: the first failed lookup from the group to the member's employment."""
    active_employees = tables.employees.where(is_active(settings.run_date))
    login_status = (
        flag_matching(tables.person_san, active_employees, "person_id", "employed")
        .groupBy("san")
        .agg(F.bool_or("employed").alias("employed"))
    )
    # ``employed`` stays null for accounts with no person mapping.
    member_status = (
        skew_join(tables.ad_users, login_status, "san", "left")
        .groupBy(F.lower("distinguished_name").alias("member_dn"))
        .agg(F.lit(True).alias("in_snapshot"), F.bool_or("employed").alias("employed"))
    )
    mapped_groups = membership.get_group_units(tables, settings).select(
        F.lower("group_dn").alias("group_dn")
    )

    removals = flag_matching(
        member_changes.where(F.col("op") == DELETE_VALUE),
        mapped_groups,
        "group_dn",
        "mapped",
    )
    reason = (
        F.when(~F.col("mapped"), "group_unmapped")
        .when(F.col("in_snapshot").isNull(), "not_in_snapshot")
        .when(F.col("employed").isNull(), "account_unmapped")
        .when(~F.col("employed"), "left")
        .otherwise("works_elsewhere")
    )
    enriched = skew_join(removals, member_status, "member_dn", "left")
    return enriched.select("kind", "group_dn", "member_dn", reason.alias("reason"))
