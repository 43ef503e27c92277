"""Track the directory state a run needs and update it incrementally from change sets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators import directory, merge
from rostersync.operators.joins import flag_possible_duplicates, union_all
from rostersync.session import run_concurrently
from rostersync.settings import SyncSettings
from rostersync.sources.workspace import materialize


def _select_keys(entries: DataFrame) -> DataFrame:
    return entries.select("dn_key", "login_key")


def _filter_groups(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("is_group") | F.col("in_group_category"))


def _build_snapshots(
    ad_users: DataFrame, groups: DataFrame, settings: SyncSettings
) -> dict[str, DataFrame]:
    ad_groups, rejects = directory.group_snapshot(
        directory.get_managed_groups(groups, settings)
    )
    return {"ad_users": ad_users, "ad_groups": ad_groups, "rejects": rejects}


@dataclass(frozen=True)
class DirectoryState:
    """The directory export, parsed once and split into the datasets that downstream operators read.

    A run only adds entries and renames groups, so the next state can be derived without rereading
    the export or reshuffling the accounts, which are most of the entries.

    Attributes:
        taken: The ``dn_key`` and ``login_key`` of every existing entry, which new entries must not reuse.
        groups: The flattened entries that are groups by object class or category.
        top_ous: The OUs directly under the root.
        snapshots: ``ad_users``, ``ad_groups`` and the group ``rejects``, keyed by name.
    """

    settings: SyncSettings
    taken: DataFrame
    groups: DataFrame
    top_ous: DataFrame
    snapshots: Mapping[str, DataFrame]

    @classmethod
    def from_export(
        cls, dir_entries: DataFrame, settings: SyncSettings
    ) -> DirectoryState:
        """Build the directory state from an export."""
        entries = materialize(directory.flatten_entries(dir_entries))
        groups = _filter_groups(entries)
        top_ous = materialize(directory.get_top_level_ous(entries, settings))
        # Only entries with a repeated DN can be duplicates, so the rest skip the deduplication shuffle.
        flagged = flag_possible_duplicates(entries, F.col("dn"), "repeated")
        is_possible_duplicate = F.col("repeated")
        ad_users = union_all(
            directory.get_users_under_ous(
                flagged.where(~is_possible_duplicate), top_ous, settings
            ).drop("dn"),
            directory.user_snapshot(
                flagged.where(is_possible_duplicate), top_ous, settings
            ),
        )
        return cls(
            settings,
            _select_keys(entries),
            groups,
            top_ous,
            _build_snapshots(ad_users, groups, settings),
        )

    def after(self, changes: DataFrame) -> DirectoryState:
        """Return the state after applying a run's change set."""
        new_entries, updated_groups = run_concurrently(
            changes.sparkSession,
            lambda: materialize(
                directory.flatten_entries(merge.build_new_entries(changes))
            ),
            lambda: materialize(merge.merge_names(self.groups, changes)),
        )
        groups = union_all(updated_groups, _filter_groups(new_entries))
        new_users = directory.get_users_under_ous(
            new_entries, self.top_ous, self.settings
        ).drop("dn")
        snapshots = _build_snapshots(
            union_all(self.snapshots["ad_users"], new_users), groups, self.settings
        )
        return replace(
            self,
            taken=union_all(self.taken, _select_keys(new_entries)),
            groups=groups,
            snapshots=snapshots,
        )

    def with_renames(self, changes: DataFrame) -> DirectoryState:
        """Apply only group renames; a cheaper equivalent of ``after`` for change sets that create no entries."""
        groups = materialize(merge.merge_names(self.groups, changes))
        return replace(
            self,
            groups=groups,
            snapshots=_build_snapshots(
                self.snapshots["ad_users"], groups, self.settings
            ),
        )
