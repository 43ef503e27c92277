"""Role mining: find sets of manually managed groups that the sync could grant by department or post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions.units import kind_of_group
from rostersync.operators import membership, overlap, peers
from rostersync.operators.joins import anti_join, semi_join, skew_join, union_all
from rostersync.operators.numbering import add_row_number
from rostersync.settings import SyncSettings
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize, materialize_all

# Kind of the synthetic unit that contains all active staff.
ALL_STAFF = "all"


def mine_roles(
    tables: Tables,
    settings: SyncSettings,
    min_confidence: float = 0.6,
    base_confidence: float = 0.9,
    min_holders: int = 3,
    min_grants: int = 25,
    hub_degree: int = peers.HUB_DEGREE,
) -> DataFrame:
    """Mine roles and return one row per role, target unit and group.

    A group is associated with a unit if at least ``min_holders`` and a ``min_confidence`` fraction of
    its staff hold it. Groups held by ``base_confidence`` of all staff form one base role and are
    excluded from the others; that threshold is higher so a few large units cannot extend their access
    to everyone. Units with identical group sets share a role, which is kept if it replaces at least
    ``min_grants`` manual grants. Roles are numbered in descending order of grants replaced.

    ``staff`` counts the unit's persons who have an account. ``holders`` counts those who already have
    the group on any account; the rest would gain it from the role. ``hub_degree`` only selects
    between two exact counting strategies and never changes the result.
    """
    rules = _rules(tables, settings, min_confidence, min_holders, hub_degree)
    is_all_staff = F.col("unit.kind") == ALL_STAFF
    base_rules = rules.where(is_all_staff & (F.col("confidence") >= base_confidence))
    rules = materialize(
        union_all(
            base_rules, anti_join(rules.where(~is_all_staff), base_rules, "group_dn")
        )
    )

    role_rules = skew_join(
        rules, overlap.find_identical_sets(rules, "unit", "group_dn"), "unit"
    )
    grant_counts = role_rules.groupBy("first_owner").agg(
        F.sum("holders").alias("role_grants")
    )
    qualifying_roles = grant_counts.where(F.col("role_grants") >= min_grants)
    roles = add_row_number(
        qualifying_roles, [F.desc("role_grants"), "first_owner"], "role_id"
    )
    return skew_join(role_rules, roles, "first_owner").select(
        "role_id",
        "role_grants",
        "unit.kind",
        F.when(~is_all_staff, F.col("unit.id")).alias("unit_id"),
        "group_dn",
        "staff",
        "holders",
        "confidence",
    )


def _rules(
    tables: Tables,
    settings: SyncSettings,
    min_confidence: float,
    min_holders: int,
    hub_degree: int,
) -> DataFrame:
    """Mine association rules from each ``unit`` to manually managed groups."""
    accounts = materialize(
        membership.get_member_accounts(tables).withColumn(
            "member_dn", F.lower("member_dn")
        )
    )
    active_staff = semi_join(
        membership.get_active_staff(tables.employees, settings), accounts, "person_id"
    )
    manual_grants = membership.member_pairs(
        tables.group_members.where(kind_of_group("group_dn", settings).isNull())
    )
    units = F.array(
        F.struct("kind", "id"),
        F.struct(F.lit(ALL_STAFF).alias("kind"), F.lit("").alias("id")),
    )
    member = F.col("person_id").alias("member")
    staff, grants = materialize_all(
        active_staff.select(F.explode(units).alias("unit"), member).distinct(),
        skew_join(manual_grants, accounts, "member_dn")
        .select("group_dn", member)
        .distinct(),
    )

    unit_sizes = staff.groupBy("unit").agg(F.count("*").alias("staff"))
    return materialize(
        skew_join(
            peers.count_holders(staff, grants, min_holders, hub_degree),
            unit_sizes,
            "unit",
        )
        .withColumn("confidence", F.col("holders") / F.col("staff"))
        .where(F.col("confidence") >= min_confidence)
    )
