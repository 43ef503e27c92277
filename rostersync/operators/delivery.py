"""Reconcile a run against a later export to find unapplied and unplanned directory changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators import changes as ops
from rostersync.operators import directory, merge
from rostersync.operators.joins import (
    anti_join,
    flag_matching,
    semi_join,
    skew_join,
    union_all,
)
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize

_VALUE_COLUMNS = ["dn", "attr", "val"]


def find_missing_entries(created: DataFrame, dir_entries: DataFrame) -> DataFrame:
    """Return the rows whose ``san`` matches no export entry, regardless of case, object class or location."""
    keyed = created.withColumn("login_key", F.lower("san"))
    return anti_join(keyed, directory.flatten_entries(dir_entries), "login_key").drop(
        "login_key"
    )


def find_unapplied_changes(changes: DataFrame, later: Tables) -> DataFrame:
    """Return the rows of a run's change set that a later export does not reflect, each with a ``reason``.

    A new entry is matched by login, since it may have been moved and its DN reassigned to another
    entry. Its flags are not compared, since they change on activation. A replaced attribute must
    contain only the new value.
    """
    op = F.col("op")
    is_member = F.col("attr").eqNullSafe(ops.MEMBER)
    checked = union_all(
        _check_value_changes(changes.where(~is_member), later.dir_entries),
        _check_member_changes(changes.where(is_member), later),
    )
    reason = (
        F.when(op == ops.DELETE_VALUE, F.when(F.col("present"), "not_removed"))
        .when(F.col("dn").isNull(), "entry_missing")
        .when(
            ~F.col("present") & (F.col("attr") != "useraccountcontrol"), "value_missing"
        )
        .when((op == ops.REPLACE_ATTR) & F.col("several"), "old_value_kept")
    )
    with_reason = checked.select(
        "phase",
        "op",
        F.col("sent_to").alias("dn"),
        "attr",
        "val",
        reason.alias("reason"),
    )
    return with_reason.where(F.col("reason").isNotNull())


def _check_value_changes(changes: DataFrame, dir_entries: DataFrame) -> DataFrame:
    """Annotate each change with its entry's current ``dn`` and the ``present`` and ``several`` flags.

    ``present`` means the value is in the export; ``several`` means the attribute has multiple distinct values.
    Changes are joined to the export at entry level, so each DN is shuffled once rather than once per value.
    """
    is_creation = F.col("op") == ops.ADD_ENTRY
    logins = changes.where(is_creation & (F.col("attr") == "samaccountname"))
    dn_by_login = (
        directory.flatten_entries(dir_entries)
        .groupBy("login_key")
        .agg(F.min("dn_key").alias("found_at"))
    )
    current_dns = (
        logins.select("dn", F.lower("val").alias("login_key"))
        .join(dn_by_login, "login_key")
        .drop("login_key")
    )
    entry_changes = changes.groupBy("phase", "op", "dn").agg(
        F.collect_list(F.struct("attr", "val")).alias("values")
    )
    expected = (
        entry_changes.join(current_dns, "dn", "left")
        .withColumnRenamed("dn", "sent_to")
        .withColumn(
            "dn", F.when(is_creation, F.col("found_at")).otherwise(F.lower("sent_to"))
        )
        # Avoid null-key skew: missing entries would otherwise all land in one partition.
        .withColumn("dn_key", F.coalesce("dn", "sent_to"))
    )
    # Safe to collect: a run writes about a dozen distinct attributes, regardless of the number of entries.
    attr_names = [row.attr for row in changes.select("attr").distinct().collect()]
    written_attrs = F.map_filter(
        "attrs",
        lambda name, values: F.lower(name).isin(attr_names) & values.isNotNull(),
    )
    entries = dir_entries.where(F.col("dn").isNotNull()).select(
        F.lower("dn").alias("dn_key"), F.map_entries(written_attrs).alias("held")
    )
    attrs_by_dn = entries.groupBy("dn_key").agg(
        F.flatten(F.collect_set("held")).alias("held")
    )
    actual_values = F.flatten(
        F.filter("held", lambda attr: F.lower(attr["key"]) == F.col("attr"))["value"]
    )
    return (
        expected.join(attrs_by_dn, "dn_key", "left")
        .select("phase", "op", "sent_to", "dn", "held", F.inline("values"))
        .withColumn(
            "present", F.array_contains(actual_values, F.col("val")).eqNullSafe(True)
        )
        .withColumn("several", F.array_min(actual_values) != F.array_max(actual_values))
        .drop("held")
    )


def _check_member_changes(changes: DataFrame, later: Tables) -> DataFrame:
    """Flag each member addition or removal with whether the member is ``present`` in the exported group."""
    expected = changes.withColumnRenamed("dn", "sent_to").withColumn(
        "dn", F.lower("sent_to")
    )
    member_lists = later.dir_entries.withColumn(
        "attrs", F.map_filter("attrs", lambda name, _: F.lower(name) == ops.MEMBER)
    )
    candidates, _ = directory.split_by_container(
        merge.explode_directory(member_lists, later.group_members), expected, "dn"
    )
    return flag_matching(expected, candidates, ["dn", "val"], "present")


def find_unplanned_changes(
    changes: DataFrame, earlier: Tables, later: Tables
) -> DataFrame:
    """Return the ``diff_exports`` rows that a run's change set does not account for."""
    op = F.col("op")
    planned = changes.select("op", F.lower("dn").alias("dn"), "attr", "val")
    replaced = planned.where(op == ops.REPLACE_ATTR)
    expected = union_all(
        planned.where(op == ops.ADD_ENTRY).select("op", "dn"),
        planned.where(op.isin(ops.ADD_VALUE, ops.DELETE_VALUE)),
        replaced.withColumn("op", F.lit(ops.ADD_VALUE)),
    )
    # Use a struct as a null-safe join key: unlike plain columns, null struct fields compare equal.
    change = F.struct("op", *_VALUE_COLUMNS).alias("change")
    unmatched = anti_join(
        diff_exports(earlier, later).select(change), expected.select(change), "change"
    )
    # A replacement accounts for the removal of every value except the one it sets.
    replacements = replaced.groupBy("dn", "attr").agg(
        F.min("val").alias("least"), F.max("val").alias("greatest")
    )
    is_overwritten = (op == ops.DELETE_VALUE) & (
        (F.col("val") != F.col("least")) | (F.col("val") != F.col("greatest"))
    )
    joined = skew_join(
        unmatched.select("change.*"), replacements, ["dn", "attr"], "left"
    )
    return joined.where(~is_overwritten.eqNullSafe(True)).select("op", *_VALUE_COLUMNS)


def diff_exports(earlier: Tables, later: Tables) -> DataFrame:
    """Diff two exports, returning distinct rows of ``op``, lower-case ``dn`` and ``attr``, and ``val``.

    An entry in only one export produces a single add or delete row with null ``attr`` and ``val``, so a
    move appears as both. Entries in both exports produce a row per value or member found in only one.
    Entries are first compared by SHA-256 digest, and only those that differ are compared value by value.
    """

    def union_exports(extract: Callable[[Tables], DataFrame]) -> DataFrame:
        sides = {False: earlier, True: later}
        return union_all(
            *(
                extract(export).withColumn("is_later", F.lit(side))
                for side, export in sides.items()
            )
        )

    def hash_entries(export: Tables) -> DataFrame:
        digest = F.unhex(
            F.sha2(
                F.to_json(
                    F.struct(F.sort_array(F.map_entries("attrs")).alias("attrs"))
                ),
                256,
            )
        )
        return export.dir_entries.where(F.isnotnull("dn")).select(
            F.lower("dn").alias("dn"), digest.alias("digest")
        )

    is_added = F.col("added")
    in_both = F.col("kept")
    dn_hash = F.xxhash64("dn").alias("dn_hash")
    presence_aggs = F.min("is_later").alias("added"), (
        F.min("is_later") != F.max("is_later")
    ).alias("kept")
    is_modified = F.min("digest") != F.max("digest")
    entries = materialize(
        union_exports(hash_entries)
        .groupBy("dn")
        .agg(*presence_aggs, is_modified.alias("edited"))
    )
    modified_keys = materialize(
        entries.where(in_both & F.col("edited")).select(dn_hash)
    )

    def explode_values(export: Tables) -> DataFrame:
        hashed = export.dir_entries.withColumn("dn_hash", F.xxhash64(F.lower("dn")))
        values = merge.explode_directory(
            semi_join(hashed, modified_keys, "dn_hash"), export.group_members
        )
        return values.select(*_VALUE_COLUMNS).where(
            F.col("attr") != "distinguishedname"
        )

    values = (
        union_exports(explode_values)
        .groupBy(*_VALUE_COLUMNS)
        .agg(*presence_aggs)
        .where(~in_both)
    )
    values = skew_join(values, entries.where(in_both).select("dn"), "dn")
    return union_all(
        entries.where(~in_both).withColumn(
            "op", F.when(is_added, ops.ADD_ENTRY).otherwise(ops.DELETE_ENTRY)
        ),
        values.withColumn(
            "op", F.when(is_added, ops.ADD_VALUE).otherwise(ops.DELETE_VALUE)
        ),
    ).select("op", *_VALUE_COLUMNS)
