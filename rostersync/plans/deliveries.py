"""Post-delivery jobs that verify applied changes, retry failures and detect unplanned changes.

A run records its new logins before delivery, and reserves them and their DNs until it is *settled*,
i.e. reconciled against a later export. Jobs that compare two exports read the later one from the run's
input directory, as ``dir_entries_later`` and ``group_members_later``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import conflicts, delivery
from rostersync.operators.changes import ADD_ENTRY
from rostersync.operators.joins import flag_matching, semi_join, union_all
from rostersync.plans.sync import FullSync
from rostersync.settings import EXAMPLE, SyncSettings
from rostersync.sources import files, schemas
from rostersync.sources.store import Run, SyncStore
from rostersync.sources.tables import Tables


def settle_delivery(
    spark: SparkSession, input_dir: str, settings: SyncSettings, output_dir: str
) -> DataFrame:
    """Withdraw the mappings of new entries missing from an export, so that the next run proposes them again.

    Reconciles all runs up to and including the given date and run number, so the export in ``input_dir``
    must have been taken after their delivery. The export then becomes the source of truth for which of
    their logins and DNs are in use. Returns the mappings withdrawn from these runs. The job is idempotent.
    """
    store = SyncStore(spark, output_dir)
    export = Tables.at(spark, input_dir, verify=["dir_entries"])
    return _reconcile_deliveries(store, settings, export)


def withdraw_mappings(
    spark: SparkSession, input_dir: str, settings: SyncSettings, output_dir: str
) -> DataFrame:
    """Withdraw the mappings of a rolled-back group run, so that the next run recreates those groups.

    ``input_dir`` is the output of ``undo_group_changes``, and ``output_dir`` is the sync's output folder.
    """
    reverted_mappings = files.read_table(
        spark, f"{input_dir}/withdrawn_mappings", schemas.columns("kind id san")
    )
    with Run(SyncStore(spark, output_dir), "withdraw_mappings", settings) as run:
        return run.store.withdraw(run.id, reverted_mappings)


def retry_refused_entries(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile a partially failed delivery against the later export, then rerun the sync on that export.

    The initial run is executed unless it is already stored. Returns the change set of the retry, which
    uses the next run number. ``retried`` flags the creation of an entry whose mapping was withdrawn.
    """
    initial_sync = FullSync.at(spark, input_dir, settings, output_dir)
    later_export = _load_later_export(spark, input_dir)
    initial_sync.execute()
    withdrawn_mappings = _reconcile_deliveries(
        initial_sync.store, settings, later_export
    )
    retry_sync = FullSync(
        later_export,
        initial_sync.store,
        replace(settings, run_number=settings.run_number + 1),
    )
    change_set = retry_sync.execute()
    retried_entries = semi_join(
        conflicts.filter_created(_read_outcomes(retry_sync.run)),
        withdrawn_mappings,
        ["kind", "id"],
    )
    return flag_matching(
        change_set,
        retried_entries.withColumn("op", F.lit(ADD_ENTRY)),
        ["op", "dn"],
        "retried",
    )


def reserve_pending_logins(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
    next_date: date | None = None,
) -> DataFrame:
    """Run the sync, then rerun it for ``next_date`` before the export reflects the first delivery.

    The second run rejects every login and DN reserved by the first. ``next_date`` defaults to the
    first day of the next month. Returns every candidate's ``outcome`` for each ``run_no``.
    """
    next_date = next_date or (
        settings.run_date.replace(day=1) + timedelta(days=31)
    ).replace(day=1)
    if next_date <= settings.run_date:
        raise ValueError(f"the next run must come after {settings.run_date}")
    folder = SyncStore(spark, output_dir).folder
    outcomes = []
    for run_no, run_settings in enumerate(
        [settings, replace(settings, run_date=next_date, run_number=1)], start=1
    ):
        sync = FullSync.at(spark, input_dir, run_settings, folder)
        sync.execute()
        outcomes.append(
            _read_outcomes(sync.run).select(
                F.lit(run_no).alias("run_no"), "kind", "id", "san", "dn", "outcome"
            )
        )
    return union_all(*outcomes)


def undelivered_changes(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Find changes from a full sync that the later export does not reflect, with a reason for each.

    ``reason`` is ``entry_missing``, ``value_missing``, ``old_value_kept`` (alongside a new name) or
    ``not_removed``. Members are compared by DN, so a member that has since been moved counts as missing.
    """
    run = _get_or_run_full_sync(spark, input_dir, settings, output_dir)
    return delivery.find_unapplied_changes(
        run.read("changes"), _load_later_export(spark, input_dir)
    )


def unplanned_changes(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Find entry, value and membership changes in the later export that the sync did not request.

    Results are written once per run to ``unplanned/<run>`` for review, separately from the change sets.
    """
    run = _get_or_run_full_sync(spark, input_dir, settings, output_dir)
    unplanned = delivery.find_unplanned_changes(
        run.read("changes"),
        Tables.at(spark, input_dir),
        _load_later_export(spark, input_dir),
    )
    path = f"{run.store.folder}/unplanned/{run.id}"
    files.publish(spark, path, unplanned.write.parquet)
    return files.read_table(spark, path, unplanned.schema)


def _get_or_run_full_sync(
    spark: SparkSession, input_dir: str, settings: SyncSettings, output_dir: str | None
) -> Run:
    """Return the full run in ``output_dir``. Run a new sync only if it is unset, as reports must not provision there."""
    sync = FullSync.at(spark, input_dir, settings, output_dir)
    if output_dir and not sync.run.is_finished():
        raise ValueError(f"{output_dir} holds no finished run {sync.run.id}")
    sync.execute()
    return sync.run


def _load_later_export(spark: SparkSession, input_dir: str) -> Tables:
    tables = Tables.at(spark, input_dir, verify=schemas.LATER_EXPORT)
    return tables.replacing(
        dir_entries=tables.dir_entries_later, group_members=tables.group_members_later
    )


def _read_outcomes(run: Run) -> DataFrame:
    return union_all(run.read("accounts"), run.read("groups"))


def _reconcile_deliveries(
    store: SyncStore, settings: SyncSettings, export: Tables
) -> DataFrame:
    delivered_run_ids = [
        run_id
        for run_id in store.handed_out.batches()
        if run_id[: len(settings.run_label)] <= settings.run_label
    ]
    with Run(store, "settle_delivery", settings):
        for run_id in sorted(set(delivered_run_ids) & set(store.unsettled_runs())):
            store.settle(
                run_id,
                delivery.find_missing_entries(
                    store.entries_of(run_id), export.dir_entries
                ),
            )
    return store.withdrawals.read().where(F.col("recorded_by").isin(delivered_run_ids))
