"""Nested group analysis: effective (transitive) membership and cycle detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions.units import kind_of_group
from rostersync.operators import graph, membership
from rostersync.operators.changes import ADD_VALUE, DELETE_VALUE
from rostersync.operators.joins import (
    flag_matching,
    semi_join,
    salted_join,
    skew_join,
    union_all,
)
from rostersync.operators.short_keys import HashKeys
from rostersync.settings import SyncSettings
from rostersync.sources.workspace import materialize


def _get_groups_as_members(group_members: DataFrame) -> DataFrame:
    return (
        group_members.select("group_dn")
        .distinct()
        .select(F.lower("group_dn").alias("member_dn"))
    )


def _flag_nested_pairs(group_members: DataFrame) -> DataFrame:
    """Materialize the lowercase group-member pairs, with a ``nested`` flag for members that are groups."""
    pairs = membership.member_pairs(group_members)
    return materialize(
        flag_matching(
            pairs, _get_groups_as_members(group_members), "member_dn", "nested"
        )
    )


def _build_parent_edges(pairs: DataFrame) -> DataFrame:
    """Build an edge from each nested group to each of its parent groups."""
    return pairs.where("nested").withColumnsRenamed(
        {"member_dn": "src", "group_dn": "dst"}
    )


def _find_ancestor_groups(pairs: DataFrame) -> DataFrame:
    """Find the ancestors (``group_dn``) and distances (``steps``) of each ``inner`` group with a non-group member."""
    edges = _build_parent_edges(pairs)
    start_edges = semi_join(
        edges,
        pairs.where(~F.col("nested")).select(F.col("group_dn").alias("src")),
        "src",
    )
    distances = graph.compute_shortest_distances(
        start_edges.select(F.col("src").alias("origin"), F.col("dst").alias("node")),
        edges,
    )
    return distances.select("origin", "node", F.col("steps") + 1).toDF(
        "inner", "group_dn", "steps"
    )


def effective_members(group_members: DataFrame) -> DataFrame:
    """Return direct and transitive memberships: lowercase ``group_dn``, ``member_dn`` and the minimum ``depth``.

    A nested group that is first (by DN) for any member gets one upward traversal, shared by all its
    members. Each member's remaining groups are covered by one multi-source traversal for that member.
    With at most two traversals per member, they produce no more than twice as many rows as the result,
    however much the groups overlap.
    """
    pairs = _flag_nested_pairs(group_members)
    direct = pairs.where(~F.col("nested"))
    edges = _build_parent_edges(pairs)
    subgroup_members = semi_join(
        direct, edges.select(F.col("src").alias("group_dn")), "group_dn"
    )
    first_groups = subgroup_members.groupBy("member_dn").agg(
        F.min("group_dn").alias("group_dn")
    )
    origin = F.when(F.col("together"), F.col("group_dn")).otherwise(F.col("member_dn"))
    start_nodes = materialize(
        flag_matching(subgroup_members, first_groups, "group_dn", "together").select(
            origin.alias("origin"), F.col("group_dn").alias("node"), "member_dn"
        )
    )
    ancestors = (
        graph.compute_shortest_distances(start_nodes, edges)
        .where(F.col("steps") > 0)
        .withColumnRenamed("node", "group_dn")
    )
    inherited = skew_join(
        start_nodes.select("origin", "member_dn").distinct(), ancestors, "origin"
    )
    paths = union_all(direct.withColumn("steps", F.lit(0)), inherited)
    return paths.groupBy("group_dn", "member_dn").agg(
        (F.min("steps") + 1).alias("depth")
    )


def find_redundant_members(
    group_members: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Find direct members of manually managed groups who also inherit membership through a subgroup.

    ``through_group`` is the minimum DN among those subgroups. Groups in the same cycle are not treated
    as subgroups of each other, since each would make the other's grant look redundant. Both groups
    have a direct member, so any reverse path is already among the computed ancestors.
    """
    pairs = _flag_nested_pairs(group_members)
    paths = _find_ancestor_groups(pairs).select("group_dn", "inner")
    acyclic_paths = paths.subtract(paths.select("inner", "group_dn")).toDF(
        "group_dn", "through_group"
    )
    direct = pairs.where(~F.col("nested")).select("group_dn", "member_dn")
    inherited = skew_join(
        direct.withColumnRenamed("group_dn", "through_group"),
        acyclic_paths.where(kind_of_group("group_dn", settings).isNull()),
        "through_group",
    )
    deduped_inherited = inherited.groupBy("group_dn", "member_dn").agg(
        F.min("through_group").alias("through_group")
    )
    return deduped_inherited.join(direct.distinct(), ["group_dn", "member_dn"])


def _explode_before_after(pairs_and_changes: DataFrame) -> DataFrame:
    """Unpivot pairs and their changes into one row per ``side`` (before or after) on which the pair exists."""

    def lacks_op(op: str) -> Column:
        return F.count_if(F.col("op") == op) == 0

    key_cols = ["group_dn", "member_dn", "nested"]
    states = pairs_and_changes.groupBy(*key_cols).agg(
        lacks_op(ADD_VALUE).alias("before"), lacks_op(DELETE_VALUE).alias("after")
    )
    return states.unpivot(key_cols, ["before", "after"], "side", "holds").where("holds")


def compute_access_changes(
    group_members: DataFrame, member_changes: DataFrame
) -> DataFrame:
    """Return the effective memberships that the changes grant or revoke, with their ``depth``.

    The before and after states share one traversal, limited to potentially affected members: those
    added or removed, and those within an added or removed subgroup. Every iteration shuffles all paths
    found so far, so the traversal starts only from nested groups and uses hash keys instead of DNs.
    """
    pair_cols = ["group_dn", "member_dn"]
    groups = _get_groups_as_members(union_all(group_members, member_changes))
    all_pairs = union_all(
        membership.member_pairs(group_members), member_changes.select(*pair_cols, "op")
    )
    hash_keys = HashKeys.covering(union_all(all_pairs, groups), *pair_cols)
    groups = hash_keys.shorten(groups, "member_dn").distinct()
    all_pairs = hash_keys.shorten(all_pairs, *pair_cols)
    flagged = salted_join(
        materialize(all_pairs.distinct()),
        groups.withColumn("nested", F.lit(True)),
        "member_dn",
        "left",
    )
    all_pairs = materialize(flagged.fillna({"nested": False}))

    nested = all_pairs.where("nested")
    changed_subgroups = (
        nested.where(F.col("op").isNotNull())
        .select(F.lit("changes"), "member_dn")
        .toDF("origin", "node")
    )
    descendants = graph.compute_shortest_distances(
        changed_subgroups,
        nested.withColumnsRenamed({"group_dn": "src", "member_dn": "dst"}),
    )
    descendant_pairs = skew_join(
        all_pairs,
        materialize(descendants.select(F.col("node").alias("group_dn"))),
        "group_dn",
    )
    changed_pairs = all_pairs.where(F.col("op").isNotNull())
    affected_members = materialize(
        union_all(changed_pairs, descendant_pairs).select("member_dn").distinct()
    )
    affected_pairs = salted_join(
        all_pairs.where(~F.col("nested")), affected_members, "member_dn"
    )
    subgroups = materialize(
        nested.select(F.col("member_dn").alias("group_dn")).distinct()
    )
    affected_pairs = materialize(
        flag_matching(affected_pairs, subgroups, "group_dn", "leads_on")
    )

    def build_start_nodes(df: DataFrame) -> DataFrame:
        return _explode_before_after(df).withColumnsRenamed(
            {"member_dn": "origin", "group_dn": "node"}
        )

    def min_depth(side: str) -> Column:
        return F.min(F.when(F.col("side") == side, F.col("steps") + 1)).alias(side)

    depth_before = F.col("before")
    depth_after = F.col("after")
    distances = graph.compute_shortest_distances(
        build_start_nodes(affected_pairs.where("leads_on")),
        _build_parent_edges(_explode_before_after(nested)),
        ["side"],
    )
    access_changes = (
        union_all(
            distances,
            build_start_nodes(affected_pairs.where(~F.col("leads_on"))).withColumn(
                "steps", F.lit(0)
            ),
        )
        .groupBy(F.col("node").alias("group_dn"), F.col("origin").alias("member_dn"))
        .agg(min_depth("before"), min_depth("after"))
        .where(depth_before.isNull() | depth_after.isNull())
        .select(
            "group_dn",
            "member_dn",
            F.when(depth_before.isNull(), "gained")
            .otherwise("lost")
            .alias("change_type"),
            F.coalesce(depth_before, depth_after).alias("depth"),
        )
    )
    return hash_keys.restore(access_changes, *pair_cols)


def find_cycles(group_members: DataFrame) -> DataFrame:
    """Find each ``group_dn`` in a membership cycle, with its component's minimum DN (``ring_dn``) and ``ring_size``."""

    def build_node_key(column: str) -> Column:
        # Order nodes by hash so that DNs ascending along a chain cannot slow the search down.
        return F.struct(F.xxhash64(column).alias("hash"), F.col(column).alias("dn"))

    nested = semi_join(
        membership.member_pairs(group_members),
        _get_groups_as_members(group_members),
        "member_dn",
    )
    components = graph.find_cyclic_components(
        nested.select(
            build_node_key("group_dn").alias("src"),
            build_node_key("member_dn").alias("dst"),
        )
    )
    components = components.select(
        F.col("node.dn").alias("group_dn"), F.col("ring.dn").alias("ring")
    )
    component_stats = components.groupBy("ring").agg(
        F.min("group_dn").alias("ring_dn"), F.count("*").alias("ring_size")
    )
    return skew_join(components, component_stats, "ring").drop("ring")
