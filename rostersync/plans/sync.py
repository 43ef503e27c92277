"""The full sync pipeline: opening snapshots, accounts, groups, memberships, recording and closing snapshots."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import (
    accounts,
    change_records,
    changes,
    conflicts,
    groups,
    hr,
    membership,
    merge,
)
from rostersync.operators.changes import GroupDecisions
from rostersync.operators.directory_state import DirectoryState
from rostersync.operators.joins import skew_join, union_all
from rostersync.plans import recording
from rostersync.session import run_concurrently
from rostersync.settings import EXAMPLE, PERSON, SyncSettings
from rostersync.sources import files, ldif, schemas
from rostersync.sources.store import Run, SyncStore
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import discarding_intermediates, materialize

# A full run builds its own snapshots, so the stored snapshots are not inputs.
SYNC_INPUTS = (*schemas.HR_TABLES, "eligible_posts", *schemas.MAPPINGS, *schemas.EXPORT)


class FullSync:
    """The steps of one full run: ``open``, ``decide``, then ``record`` and ``close``.

    ``decide`` persists the entire plan before any mapping changes. The later steps read those stored
    tables and write idempotently, so the run can be interrupted at any point and resumed. Recomputing
    the plan instead would lose the candidates, since the new mappings would filter them out.
    """

    def __init__(
        self, inputs: Tables, store: SyncStore, settings: SyncSettings
    ) -> None:
        self.inputs = inputs
        self.store = store
        self.settings = settings
        self.spark = store.spark
        self.run = Run(store, "full_sync", settings)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        input_dir: str,
        settings: SyncSettings,
        output_dir: str | None,
    ) -> FullSync:
        """Validate the table schemas in ``input_dir`` and create a run that stores its state in ``output_dir``."""
        return cls(
            Tables.at(spark, input_dir, verify=SYNC_INPUTS),
            SyncStore(spark, output_dir),
            settings,
        )

    def execute(self, *extra_steps: Callable[[], object]) -> DataFrame:
        """Execute the run's remaining steps and return its change set.

        ``extra_steps`` run last, and the run is marked finished only after they complete.
        """
        if not self.run.is_finished():
            with self.run, discarding_intermediates(self.spark):
                state = self.open()
                self.decide(state)
                run_concurrently(self.spark, partial(self.close, state), self.record)
                run_concurrently(self.spark, *extra_steps)
        return self.run.read("changes")

    def open(self) -> DirectoryState:
        """Read the export and publish the opening snapshots."""
        state, _ = run_concurrently(
            self.spark,
            lambda: DirectoryState.from_export(self.inputs.dir_entries, self.settings),
            lambda: self.store.adopt_mappings(self.inputs),
        )
        snapshot_store = self.store.snapshots
        label = f"{self.run.id}-opening"
        snapshot_store.publish(label, lambda: state.snapshots)
        return replace(
            state,
            snapshots={
                name: snapshot_store.read(name, label) for name in state.snapshots
            },
        )

    def decide(self, state: DirectoryState) -> None:
        """Compute and store the outcome of every new account and group, the change set and the rejects."""
        run, settings = self.run, self.settings
        if run.has("changes", "rejects"):
            return
        tables = self.store.with_mappings(self.inputs).replacing(**state.snapshots)
        taken_names = self.store.with_holds(state.taken)

        def plan_members(tables: Tables, entries: DataFrame) -> DataFrame:
            return materialize(
                membership.compute_member_changes(tables, entries, settings)
            )

        steps = (
            lambda: run.keep(
                "accounts", accounts.account_outcomes(tables, taken_names, settings)
            ),
            lambda: run.keep(
                "groups", groups.compute_group_outcomes(tables, taken_names, settings)
            ),
            lambda: materialize(groups.plan_renames(tables, state.groups)),
        )
        if settings.same_run_membership:
            new_users, new_groups, renames = run_concurrently(self.spark, *steps)
            member_changes = plan_members(
                *membership.include_created_entries(
                    tables, state.groups, new_users, new_groups
                )
            )
        else:
            steps += (partial(plan_members, tables, state.groups),)
            new_users, new_groups, renames, member_changes = run_concurrently(
                self.spark, *steps
            )

        decisions = GroupDecisions(new_groups, renames, member_changes)
        run.keep_all(
            changes=union_all(
                changes.user_creations(new_users, settings), decisions.change_set()
            ),
            rejects=union_all(
                conflicts.get_rejects(new_users),
                decisions.rejects(),
                state.snapshots["rejects"],
            ),
        )

    def record(self) -> None:
        """Append the created entries to the three mapping tables, reserve their names and write the audit log."""
        steps = (
            recording.record_accounts,
            recording.record_groups,
            recording.reserve_names,
            recording.log_accounts,
        )
        run_concurrently(self.spark, *(partial(step, self.run) for step in steps))

    def close(self, state: DirectoryState) -> None:
        """Publish the closing snapshots, with the run's changes applied."""
        self.store.snapshots.publish(
            f"{self.run.id}-closing",
            lambda: state.after(self.run.read("changes")).snapshots,
        )


def full_sync(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile the directory with HR and return the change set to deliver.

    Refreshes the snapshots, creates missing accounts and groups, updates group names and members,
    appends to the mappings and the audit log, and refreshes the snapshots again. ``output_dir``
    holds the state between runs. A restarted run resumes without repeating completed work. Logins
    and DNs from earlier runs stay reserved until ``settle_delivery`` has settled those runs.
    """
    return FullSync.at(spark, input_dir, settings, output_dir).execute()


def full_sync_one_pass(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full sync with collision-free names, assigning memberships for new users and groups in the same run."""
    return full_sync(
        spark,
        input_dir,
        replace(settings, unique_names=True, same_run_membership=True),
        output_dir,
    )


def full_sync_ldif(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
    max_members: int = 5000,
) -> DataFrame:
    """Run the full sync, write its change set as LDIF files for ``ldapmodify`` and return their lines.

    The files are written to ``ldif/phase=<n>`` in the run's folder and must be applied in phase order. A
    group with more than ``max_members`` additions and removals is split into several records, numbered
    by ``piece``, to avoid overloading a Spark task or the directory server.
    """
    sync = FullSync.at(spark, input_dir, settings, output_dir)
    lines = change_records.change_lines(sync.execute(), max_members)
    files.publish(spark, f"{sync.run.folder}/ldif", partial(ldif.write_records, lines))
    return lines.where(F.col("line") != "")


def full_sync_restart(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: interrupt a run, restart it twice and count the stored rows.

    The first attempt stops after appending to ``person_san``. The restarts share only its output folder.
    Returns each mapping with its stored row count and the number of audit lines for its login.
    """
    interrupted_sync = FullSync.at(spark, input_dir, settings, output_dir)
    interrupted_sync.run.begin()
    with discarding_intermediates(spark):
        interrupted_sync.decide(interrupted_sync.open())
    recording.record_accounts(interrupted_sync.run)
    for _ in range(2):
        full_sync(spark, input_dir, settings, interrupted_sync.store.folder)

    mappings = hr.mappings(
        interrupted_sync.store.with_mappings(interrupted_sync.inputs)
    )
    mapping_counts = mappings.groupBy(
        "kind", F.col("id").alias("source_id"), "san"
    ).agg(F.count("*").alias("mapping_rows"))
    audit_lines = interrupted_sync.store.audit_log.read().withColumn(
        "kind", F.lit(PERSON.name)
    )
    audit_counts = audit_lines.groupBy("kind", "san").agg(
        F.count("*").alias("audit_lines")
    )
    return (
        skew_join(mapping_counts, audit_counts, ["kind", "san"], "left")
        .select(*mapping_counts.columns, "audit_lines")
        .fillna(0)
    )


def write_merged_directory(
    run: Run, inputs: Tables, change_set: DataFrame
) -> list[DataFrame]:
    """Merge the change set into ``dir_entries`` and ``group_members`` and store both as run outputs."""
    return run_concurrently(
        run.spark,
        lambda: run.keep(
            "dir_entries", merge.merge_entries(inputs.dir_entries, change_set)
        ),
        lambda: run.keep(
            "group_members", merge.merge_members(inputs.group_members, change_set)
        ),
    )


def merge_changes(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full sync and merge its changes into the export to produce the next run's directory.

    The merged ``dir_entries`` and ``group_members`` are stored as run outputs. Returns one row per attribute value.
    """
    sync = FullSync.at(spark, input_dir, settings, output_dir)
    return merge.explode_directory_distinct(
        *write_merged_directory(sync.run, sync.inputs, sync.execute())
    )
