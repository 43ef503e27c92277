"""Build change sets: one row of ``phase``, ``op``, ``dn``, ``attr`` and ``val`` per value to deliver."""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions.units import select_by_kind
from rostersync.operators import accounts, conflicts, groups
from rostersync.operators.joins import union_all
from rostersync.settings import DEPARTMENT, POST, SyncSettings
from rostersync.sources.workspace import materialize

ADD_ENTRY = "add_entry"
DELETE_ENTRY = "delete_entry"
REPLACE_ATTR = "replace_attr"
DELETE_ATTR = "delete_attr"
ADD_VALUE = "add_value"
DELETE_VALUE = "delete_value"

MEMBER = "member"


class Phase(IntEnum):
    """Delivery order, which ensures that an entry is created before anything references it."""

    USERS = 1
    RENAMES = 2
    DEPARTMENT_GROUPS = 3
    DEPARTMENT_MEMBERS = 4
    POST_GROUPS = 5
    POST_MEMBERS = 6


_CREATION_PHASES = {
    DEPARTMENT: Phase.DEPARTMENT_GROUPS.value,
    POST: Phase.POST_GROUPS.value,
}
_MEMBER_PHASES = {
    DEPARTMENT: Phase.DEPARTMENT_MEMBERS.value,
    POST: Phase.POST_MEMBERS.value,
}


def _to_changes(df: DataFrame, phase: Column | int, op: Column | str) -> DataFrame:
    return df.select(
        F.lit(phase).alias("phase"), F.lit(op).alias("op"), "dn", "attr", "val"
    )


def explode_entry_values(
    outcomes: DataFrame, values: Sequence[tuple[str, Column]]
) -> DataFrame:
    """Explode each created candidate into one row per attribute value, adding ``attr`` and ``val`` columns."""
    pairs = (
        F.struct(F.lit(name).alias("attr"), value.alias("val"))
        for name, value in values
    )
    return conflicts.filter_created(outcomes).select("*", F.inline(F.array(*pairs)))


def user_creations(account_outcomes: DataFrame, settings: SyncSettings) -> DataFrame:
    """Build the changes that create the accepted accounts."""
    values = explode_entry_values(account_outcomes, accounts.user_attributes(settings))
    return _to_changes(values, Phase.USERS.value, ADD_ENTRY)


def group_creations(group_outcomes: DataFrame) -> DataFrame:
    """Build the changes that create the accepted groups."""
    values = explode_entry_values(group_outcomes, groups.build_group_attributes())
    return _to_changes(values, select_by_kind(_CREATION_PHASES.get), ADD_ENTRY)


def name_updates(replacements: DataFrame) -> DataFrame:
    """Build the changes that set attributes to ``new_val``, or delete them where it is null."""
    op = F.when(F.col("val").isNull(), DELETE_ATTR).otherwise(REPLACE_ATTR)
    return _to_changes(
        replacements.withColumnRenamed("new_val", "val"), Phase.RENAMES.value, op
    )


def member_updates(member_changes: DataFrame) -> DataFrame:
    """Build the changes that add and remove group members."""
    values = member_changes.withColumnsRenamed({"group_dn": "dn", "member_dn": "val"})
    return _to_changes(
        values.withColumn("attr", F.lit(MEMBER)),
        select_by_kind(_MEMBER_PHASES.get),
        F.col("op"),
    )


def account_updates(proposals: DataFrame, attr: str, value_col: str) -> DataFrame:
    """Build the changes that set ``attr`` on each account ``dn`` to the value in ``value_col``."""
    values = proposals.withColumns({"attr": F.lit(attr), "val": F.col(value_col)})
    return _to_changes(values, Phase.USERS.value, REPLACE_ATTR)


def combine_change_sets(change_sets: Sequence[DataFrame]) -> DataFrame:
    """Merge the change sets of consecutive runs, keeping the latest change to each value.

    No entry is created twice, so creations, which are most of the rows, skip deduplication.
    """
    combined = union_all(
        *(
            change_set.withColumn("turn", F.lit(i))
            for i, change_set in enumerate(change_sets)
        )
    )
    value_key = F.when(F.col("op") != REPLACE_ATTR, F.col("val"))
    latest_change = F.max(F.struct("turn", "val", "phase", "op", "dn"))
    updates = (
        combined.where(F.col("op") != ADD_ENTRY)
        .groupBy(F.lower("dn"), "attr", value_key)
        .agg(latest_change.alias("last"))
        .select("last.phase", "last.op", "last.dn", "attr", "last.val")
    )
    return union_all(
        materialize(updates), combined.where(F.col("op") == ADD_ENTRY).drop("turn")
    )


class GroupDecisions(NamedTuple):
    """A run's group plan: the results of ``compute_group_outcomes``, ``plan_renames`` and ``compute_member_changes``."""

    outcomes: DataFrame
    renames: DataFrame
    members: DataFrame

    def change_set(self) -> DataFrame:
        """Build the changes that rename groups, create groups and update their members."""
        return union_all(
            name_updates(groups.get_attribute_replacements(self.renames)),
            group_creations(self.outcomes),
            member_updates(self.members),
        )

    def rejects(self) -> DataFrame:
        """Return the groups that cannot be created or renamed, with the reject reason."""
        return union_all(
            conflicts.get_rejects(self.outcomes),
            groups.get_rename_rejects(self.renames),
        )

    def reversal(self) -> DataFrame:
        """Build the changes that roll back ``change_set``; ``undo_phase`` numbers the phases in reverse order."""
        null_string = F.lit(None).cast("string")
        new_groups = conflicts.filter_created(self.outcomes).withColumns(
            {"attr": null_string, "val": null_string}
        )
        inverse_op = F.when(F.col("op") == ADD_VALUE, DELETE_VALUE).otherwise(ADD_VALUE)
        rollback = union_all(
            _to_changes(new_groups, select_by_kind(_CREATION_PHASES.get), DELETE_ENTRY),
            name_updates(
                groups.get_attribute_replacements(self.renames).withColumn(
                    "new_val", F.col("old_val")
                )
            ),
            member_updates(self.members.withColumn("op", inverse_op)),
        )
        return rollback.select(
            (len(Phase) + 1 - F.col("phase")).alias("undo_phase"),
            "op",
            "dn",
            "attr",
            "val",
        )
