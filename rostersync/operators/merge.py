"""Apply a change set to the directory export to produce the post-delivery directory state.

DNs and attribute names are matched case-insensitively, and merges are idempotent.
The export is never re-aggregated, and only the rows that the changes could affect are joined,
so the remaining rows avoid a shuffle even when the change set is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions import attributes
from rostersync.operators import changes as ops
from rostersync.operators import directory, membership
from rostersync.operators.accounts import USER_CLASSES
from rostersync.operators.groups import GROUP_CLASSES
from rostersync.operators.joins import (
    anti_join,
    flag_possible_duplicates,
    semi_join,
    skew_join,
    union_all,
)
from rostersync.sources.workspace import materialize

_NO_ATTRIBUTES = "cast(map() as map<string, array<string>>)"


def _filter_by_op(changes: DataFrame, *op_types: str) -> DataFrame:
    return changes.where(F.col("op").isin(*op_types)).withColumns(
        {"dn_key": F.lower("dn"), "attr": F.lower("attr")}
    )


def _patch_attributes(attrs: Column, patch: Column) -> Column:
    """Upsert ``patch`` into ``attrs``, removing attributes patched to null. Patch keys must be lowercase."""
    unchanged = F.map_filter(
        attrs, lambda name, _: ~F.map_contains_key(patch, F.lower(name))
    )
    upserts = F.map_filter(patch, lambda _, values: values.isNotNull())
    return F.map_concat(F.coalesce(unchanged, F.expr(_NO_ATTRIBUTES)), upserts)


def build_new_entries(changes: DataFrame) -> DataFrame:
    """Build export rows for added entries, including the three attributes a directory server generates."""
    class_order = F.array_position(F.lit([*USER_CLASSES, *GROUP_CLASSES]), F.col("val"))
    values = F.sort_array(
        F.collect_set(F.struct("attr", class_order.alias("place"), "val"))
    )
    entries = (
        _filter_by_op(changes, ops.ADD_ENTRY)
        .groupBy("dn")
        .agg(values.alias("values"))
        .select("dn", attributes.from_pairs(F.col("values")).alias("attrs"))
    )
    attrs = F.col("attrs")
    category = F.when(
        F.array_contains(attrs["objectclass"], "group"), "group"
    ).otherwise("person")
    derived_attrs = {
        "distinguishedname": F.array("dn"),
        "name": attrs["cn"],
        "objectcategory": F.array(category),
    }
    patch = F.map_from_arrays(
        F.lit(list(derived_attrs)), F.array(*derived_attrs.values())
    )
    return entries.select("dn", _patch_attributes(attrs, patch).alias("attrs"))


def merge_entries(dir_entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply entry additions and deletions, then attribute replacements and deletions, to ``dir_entries``."""
    existing = dir_entries.where(F.col("dn").isNotNull()).withColumn(
        "dn_key", F.lower("dn")
    )
    # New DNs rarely exist already. Prefilter by hash so Spark can broadcast the few possible matches.
    dn_hash = F.xxhash64("dn_key").alias("dn_hash")
    changed_dns = (
        _filter_by_op(changes, ops.ADD_ENTRY, ops.DELETE_ENTRY)
        .select("dn_key", dn_hash)
        .distinct()
    )
    dns_to_remove = materialize(
        semi_join(changed_dns, existing.select(dn_hash), "dn_hash")
    )
    entries = union_all(
        anti_join(existing, dns_to_remove, "dn_key"),
        build_new_entries(changes).withColumn("dn_key", F.lower("dn")),
    )
    patch_entry = F.struct("attr", F.when(F.col("val").isNotNull(), F.array("val")))
    updates = _filter_by_op(changes, ops.REPLACE_ATTR, ops.DELETE_ATTR)
    patches = (
        updates.groupBy("dn_key", "attr")
        .agg(F.max("val").alias("val"))
        .groupBy("dn_key")
        .agg(F.map_from_entries(F.collect_list(patch_entry)).alias("patch"))
    )
    attrs, patch = F.col("attrs"), F.col("patch")
    patched = F.when(patch.isNull(), attrs).otherwise(_patch_attributes(attrs, patch))
    candidates, unaffected = directory.split_by_container(entries, updates, "dn_key")
    return union_all(
        skew_join(candidates, patches, "dn_key", "left"), unaffected
    ).select("dn", patched.alias("attrs"))


def merge_pairs(group_members: DataFrame, changes: DataFrame) -> DataFrame:
    """Return lowercase group-member pairs after applying additions and removals. Empty groups have no rows."""
    pair_cols = ["group_dn", "member_dn"]
    updates = _filter_by_op(changes, ops.ADD_VALUE, ops.DELETE_VALUE).select(
        F.col("dn_key").alias("group_dn"), F.lower("val").alias("member_dn"), "op"
    )
    candidates, unaffected = directory.split_by_container(
        membership.member_pairs(group_members), updates, "group_dn"
    )
    unchanged = union_all(unaffected, anti_join(candidates, updates, pair_cols))
    return union_all(
        unchanged, updates.where(F.col("op") == ops.ADD_VALUE).select(*pair_cols)
    )


def merge_members(group_members: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes to ``group_members``, lowercasing DNs. An empty group has one row with a null member."""

    def select_group_dns(df: DataFrame) -> DataFrame:
        return df.select(F.col("dn_key").alias("group_dn"))

    is_group = (F.col("attr") == "objectclass") & (F.lower("val") == "group")
    all_groups = union_all(
        group_members.select(F.lower("group_dn").alias("group_dn")),
        select_group_dns(_filter_by_op(changes, ops.ADD_ENTRY).where(is_group)),
    )
    merged = membership.with_empty_groups(
        merge_pairs(group_members, changes), all_groups.distinct()
    )
    # Materialize so Spark knows this side is small before it shuffles all pairs for the join.
    deleted_groups = materialize(
        select_group_dns(_filter_by_op(changes, ops.DELETE_ENTRY))
    )
    return anti_join(merged, deleted_groups, "group_dn")


def merge_names(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply display name and description replacements to flattened entries."""
    attr_by_col = {"display_name": "displayname", "description": "description"}
    new_names = (
        _filter_by_op(changes, ops.REPLACE_ATTR)
        .groupBy("dn_key")
        .agg(
            *(
                F.max(F.when(F.col("attr") == attr, F.col("val"))).alias(f"new_{attr}")
                for attr in attr_by_col.values()
            )
        )
    )
    return (
        skew_join(entries, new_names, "dn_key", "left")
        .withColumns(
            {
                column: F.coalesce(f"new_{attr}", column)
                for column, attr in attr_by_col.items()
            }
        )
        .select(*entries.columns)
    )


def explode_directory(dir_entries: DataFrame, group_members: DataFrame) -> DataFrame:
    """Explode the directory into ``dn``, ``attr``, ``pos`` and ``val`` rows, keeping duplicates.

    ``dn``, ``attr`` and member values are lowercased. Members are unordered, so their ``pos`` is 0.
    """
    members = membership.member_pairs(group_members).select(
        F.col("group_dn").alias("dn"),
        F.lit(ops.MEMBER).alias("attr"),
        F.lit(0).alias("pos"),
        F.col("member_dn").alias("val"),
    )
    return union_all(
        directory.explode_attributes(dir_entries.withColumn("dn", F.lower("dn"))),
        members,
    )


def explode_directory_distinct(
    dir_entries: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Return the deduplicated rows of ``explode_directory``.

    Only entries with a duplicate DN or attribute name can produce duplicate rows, so the rest skip the shuffle.
    """
    entries = flag_possible_duplicates(dir_entries, F.lower("dn"), "repeated")
    attr_names = F.transform(F.map_keys("attrs"), lambda name: F.lower(name))
    needs_dedup = F.col("repeated") | (
        F.array_size(F.array_distinct(attr_names)) < F.size("attrs")
    )
    unique_values = directory.explode_attributes(
        entries.where(~needs_dedup).withColumn("dn", F.lower("dn"))
    )
    return union_all(
        unique_values,
        explode_directory(entries.where(needs_dedup), group_members).distinct(),
    )
