"""Run the full sync iteratively on its own output until the directory converges."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import changes, conflicts, groups, merge
from rostersync.operators.joins import union_all
from rostersync.plans.sync import FullSync, write_merged_directory
from rostersync.session import run_concurrently
from rostersync.settings import EXAMPLE, PERSON, UNIT_KINDS, SyncSettings
from rostersync.sources.workspace import discarding_intermediates


def sync_until_stable(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
    max_runs: int = 10,
) -> DataFrame:
    """Repeat the full sync on its own output until nothing changes, and return one row of counts per run.

    A single run does not converge: memberships for new accounts and groups lag by one run, and a
    rejected name may be accepted once the entry with the same name exists. ``max_runs`` is needed
    because a group mapped to two units is renamed back and forth indefinitely. Each run stores its
    change set and ``summary``; the last also stores the merged directory and the closing snapshots.
    """
    with discarding_intermediates(spark):
        series = _RunSeries(FullSync.at(spark, input_dir, settings, output_dir))
        summaries = [series.do_run()]
        while series.apply_changes() and len(summaries) < max_runs:
            summaries.append(series.do_run())
        series.close()
    return union_all(*summaries)


class _RunSeries:
    """Consecutive full sync runs on the same HR tables.

    The export is read once at the start and merged once at the end. Each run sees it with the accumulated
    changes applied, and skips the steps that those changes cannot affect.
    """

    def __init__(self, first: FullSync) -> None:
        self.inputs = first.inputs
        self.store = first.store
        self.settings = first.settings
        first.run.begin()
        self.state = first.open()
        self.last_run = self.last_full_run = first.run
        self.change_sets: list[DataFrame] = []
        self.only_names_left = False

    def do_run(self) -> DataFrame:
        """Plan and record the next run, and return its summary."""
        sync = self._next_sync()
        with sync.run as run:
            if self.only_names_left:
                run.keep("changes", self._renames())
            else:
                sync.decide(self.state)
                sync.record()
                self.last_full_run = run
            self.last_run = run
            self.change_sets.append(run.read("changes"))
            return run.keep("summary", self._summary())

    def apply_changes(self) -> bool:
        """Apply the last run's changes to the state and return whether there were any.

        Candidates and memberships change only if the snapshots gain an entry: either a newly created one,
        or a group that was excluded for a missing display name and gets one from a rename.
        """
        change_set = self.change_sets[-1]
        prev_state = self.state
        if change_set.isEmpty():
            return False
        if change_set.where(F.col("op") == changes.ADD_ENTRY).isEmpty():
            self.state = prev_state.with_renames(change_set)
            is_unnamed = F.col("display_name").isNull()
            self.only_names_left = (
                self.state.groups.where(is_unnamed).count()
                == prev_state.groups.where(is_unnamed).count()
            )
        else:
            self.state = prev_state.after(change_set)
        return True

    def close(self) -> None:
        """Write the directory and the snapshots with the changes from all runs applied."""
        run_concurrently(
            self.store.spark,
            lambda: write_merged_directory(
                self.last_run,
                self.inputs,
                changes.combine_change_sets(self.change_sets),
            ),
            lambda: self.store.snapshots.publish(
                f"{self.last_run.id}-closing", lambda: self.state.snapshots
            ),
        )

    def _next_sync(self) -> FullSync:
        inputs = self.inputs
        if self.change_sets and not self.only_names_left:
            members = merge.merge_pairs(
                inputs.group_members, changes.combine_change_sets(self.change_sets)
            )
            inputs = inputs.replacing(group_members=members)
        run_number = self.settings.run_number + len(self.change_sets)
        return FullSync(
            inputs, self.store, replace(self.settings, run_number=run_number)
        )

    def _renames(self) -> DataFrame:
        tables = self.store.with_mappings(self.inputs, UNIT_KINDS).replacing(
            **self.state.snapshots
        )
        return changes.name_updates(
            groups.get_attribute_replacements(
                groups.plan_renames(tables, self.state.groups)
            )
        )

    def _summary(self) -> DataFrame:
        """Return one row of counts for the last run. A rename-only run reports the last full run's rejections."""

        def count_op(op: str) -> Column:
            return F.count_if(F.col("op") == op)

        outcomes = union_all(
            self.last_full_run.read("accounts"), self.last_full_run.read("groups")
        )
        is_person = F.col("kind") == PERSON.name
        is_created = F.col("outcome") == conflicts.CREATED
        return union_all(
            outcomes.select("kind", "outcome"), self.change_sets[-1].select("op")
        ).agg(
            F.lit(len(self.change_sets)).alias("run_no"),
            F.count_if(is_created & is_person).alias("users_created"),
            F.count_if(is_created & ~is_person).alias("groups_created"),
            count_op(changes.REPLACE_ATTR).alias("attributes_replaced"),
            count_op(changes.ADD_VALUE).alias("members_added"),
            count_op(changes.DELETE_VALUE).alias("members_removed"),
            F.count_if(~is_created & is_person).alias("users_refused"),
        )
