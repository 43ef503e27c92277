"""Compare a member's manually managed groups with those of peers in the same department or position.

Counting grant holders per unit takes one row per combination of a member's units and groups. A
*hub* is a high-degree member, such as a service account, with too many combinations to enumerate,
so it is counted by lookup instead. ``staff`` contains ``unit`` and ``member`` rows; ``grants``
contains the distinct ``group_dn`` and ``member`` pairs of the manually managed groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions.units import kind_of_group
from rostersync.operators import membership
from rostersync.operators.joins import first_per_key, semi_join, skew_join, union_all
from rostersync.operators.overlap import find_identical_sets
from rostersync.settings import SyncSettings
from rostersync.sources.workspace import materialize

HUB_DEGREE = 32


def flag_hubs(
    staff: DataFrame, grants: DataFrame, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Add ``is_hub``: whether the member's unit count and grant count both exceed ``hub_degree``."""
    is_hub = F.least(F.count("unit"), F.count("group_dn")) > hub_degree
    hub_flags = union_all(staff, grants).groupBy("member").agg(is_hub.alias("is_hub"))
    return materialize(skew_join(staff, hub_flags, "member"))


def get_shared_hub_combinations(
    non_hub_grants: DataFrame, hubs: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return the hubs' unit-group combinations that at least one non-hub member also has."""
    unit_groups = non_hub_grants.select("unit", "group_dn").distinct()
    return skew_join(
        skew_join(unit_groups, hubs, "unit"), grants, ["group_dn", "member"]
    )


def count_holders(
    staff: DataFrame, grants: DataFrame, min_holders: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Count members (``holders``) per ``unit`` and ``group_dn``, keeping counts of at least ``min_holders``.

    The count is exact for any ``hub_degree``. Units with the same hubs form an equivalence class,
    and the hubs' groups are counted once per class instead of once per unit.
    """
    flagged = flag_hubs(staff, grants, hub_degree)
    key_cols = ["unit", "group_dn"]
    non_hub_grants = skew_join(flagged.where(~F.col("is_hub")), grants, "member")
    holder_counts = non_hub_grants.groupBy(*key_cols).agg(F.count("*").alias("holders"))
    hubs = flagged.where("is_hub").select("unit", "member")
    if not hubs.isEmpty():
        unit_classes = find_identical_sets(hubs, "unit", "member").select(
            "unit", "first_owner"
        )
        class_hubs = semi_join(
            hubs.withColumnRenamed("unit", "first_owner"), unit_classes, "first_owner"
        )
        hub_counts = materialize(
            skew_join(class_hubs, grants, "member")
            .groupBy("first_owner", "group_dn")
            .count()
        )
        hub_candidates = skew_join(
            unit_classes, hub_counts.where(F.col("count") >= min_holders), "first_owner"
        ).select(*key_cols)
        candidates = (
            union_all(holder_counts, hub_candidates)
            .groupBy(*key_cols)
            .agg(F.sum("holders").alias("holders"))
        )
        joined = skew_join(
            skew_join(candidates, unit_classes, "unit", "left"),
            hub_counts,
            ["first_owner", "group_dn"],
            "left",
        )
        holder_counts = joined.select(
            *key_cols,
            (F.zeroifnull("holders") + F.zeroifnull("count")).alias("holders"),
        )
    return holder_counts.where(F.col("holders") >= min_holders)


def _get_hub_peer_combinations(hubs: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the unit-group combinations where other hubs could determine a hub's maximum peer share.

    Among units with the same hubs, the smallest gives the highest share, so only that unit is included.
    """
    classified_hubs = skew_join(
        hubs, find_identical_sets(hubs, "unit", "member", min_size=2), "unit"
    )
    smallest_units = first_per_key(
        classified_hubs.select("first_owner", "peers", "unit"), "first_owner", "peers"
    )
    return skew_join(semi_join(hubs, smallest_units, "unit"), grants, "member")


def peer_outliers(
    group_members: DataFrame,
    settings: SyncSettings,
    min_peers: int = 5,
    max_share: float = 0.05,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Find manual grants held by less than ``max_share`` of the member's peers in each of the member's unit groups.

    ``hub_degree`` only selects between two exact counting strategies and never changes the result.
    """
    pairs = (
        membership.member_pairs(group_members)
        .withColumnRenamed("member_dn", "member")
        .distinct()
    )
    pairs = materialize(
        pairs.withColumn("is_unit", kind_of_group("group_dn", settings).isNotNull())
    )
    grants = pairs.where(~F.col("is_unit")).select("group_dn", "member")
    staff = pairs.where("is_unit").select(F.col("group_dn").alias("unit"), "member")
    peer_counts = (
        staff.groupBy("unit")
        .agg((F.count("*") - 1).alias("peers"))
        .where(F.col("peers") > 0)
    )
    staff = flag_hubs(skew_join(staff, peer_counts, "unit"), grants, hub_degree)

    holders = skew_join(staff.where(~F.col("is_hub")), grants, "member")
    hubs = staff.where("is_hub")
    if not hubs.isEmpty():
        hub_holders = union_all(
            get_shared_hub_combinations(holders, hubs, grants),
            _get_hub_peer_combinations(hubs, grants),
        )
        holders = union_all(holders, hub_holders.distinct())
    holder_counts = (
        holders.groupBy("unit", "group_dn").count().where(F.col("count") > 1)
    )
    share = (F.col("count") - 1) / F.col("peers")
    peer_shares = skew_join(holders, holder_counts, ["unit", "group_dn"]).withColumn(
        "share", share
    )

    rare_grants = (
        union_all(peer_shares, grants.withColumn("share", F.lit(0.0)))
        .groupBy("group_dn", "member")
        .agg(F.max("share").alias("best_share"))
        .where(F.col("best_share") < max_share)
    )
    max_peer_counts = staff.groupBy("member").agg(F.max("peers").alias("most_peers"))
    eligible_members = max_peer_counts.where(F.col("most_peers") >= min_peers)
    return skew_join(rare_grants, eligible_members, "member").select(
        "group_dn", F.col("member").alias("member_dn"), "most_peers", "best_share"
    )
