"""Persistent sync state and idempotent per-run writes.

::

    mappings/<table>/batch=<run>/          person_san, department_san and post_san
    handed_out/batch=<run>/                logins and DNs that a run reserved for new entries
    withdrawals/batch=<name>/              tombstones for withdrawn mappings
    snapshots/<number>-<label>/<table>/    ad_users, ad_groups and rejects
    users/<number>-<label>/ad_users/       user snapshot maintained by upserts, one row per login
    history/<number>-<label>/versions/     version history of each account
    audit/log_month=<month>/batch=<run>/   audit log
    runs/<run>/<table>/                    run outputs: changes, rejects, outcomes
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators.joins import anti_join, semi_join, union_all
from rostersync.session import run_concurrently
from rostersync.settings import KINDS, Kind, SyncSettings
from rostersync.sources import files, schemas
from rostersync.sources.audit import AuditLog
from rostersync.sources.stored import BatchedTable, VersionedTables
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import resolve_output_folder

_SNAPSHOT_TABLES = {
    "ad_users": schemas.AD_USERS,
    "ad_groups": schemas.AD_GROUPS,
    "rejects": schemas.REJECTS,
}
_RUN_TABLES = {
    "accounts": schemas.ACCOUNT_OUTCOMES,
    "groups": schemas.GROUP_OUTCOMES,
    "changes": schemas.CHANGES,
    "rejects": schemas.REJECTS,
    "dir_entries": schemas.DIR_ENTRIES,
    "group_members": schemas.GROUP_MEMBERS,
}
_FINISHED_MARKER = "_FINISHED"
_INITIAL_LABEL = "initial"
_LOGIN_COLUMNS = ["kind", "id", "san"]


class UnfinishedRunError(RuntimeError):
    """Raised when another run has planned new entries but has not recorded all of them."""


class SyncStore:
    """State store for mappings, snapshots and the audit log. Defaults to a new working folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self.snapshots = VersionedTables(
            spark, f"{self.folder}/snapshots", _SNAPSHOT_TABLES
        )
        self.user_table = VersionedTables(
            spark, f"{self.folder}/users", {"ad_users": schemas.AD_USERS}
        )
        self.user_history = VersionedTables(
            spark, f"{self.folder}/history", {"versions": schemas.USER_HISTORY}
        )
        self.audit_log = AuditLog(spark, f"{self.folder}/audit")
        self.handed_out = BatchedTable(
            spark, f"{self.folder}/handed_out", schemas.RESERVATIONS
        )
        self.withdrawals = BatchedTable(
            spark, f"{self.folder}/withdrawals", schemas.WITHDRAWALS
        )

    def mapping(self, kind: Kind) -> BatchedTable:
        """Return the mapping table for a kind, including withdrawn mappings."""
        name = kind.mapping_table
        return BatchedTable(
            self.spark, f"{self.folder}/mappings/{name}", schemas.INPUTS[name]
        )

    def adopt_mappings(self, tables: Tables, kinds: Sequence[Kind] = KINDS) -> None:
        """Seed each mapping table from ``tables`` if it has no batches yet."""

        def seed(kind: Kind) -> None:
            self.mapping(kind).append(_INITIAL_LABEL, tables[kind.mapping_table])

        run_concurrently(
            self.spark,
            *(
                partial(seed, kind)
                for kind in kinds
                if not self.mapping(kind).batches()
            ),
        )

    def with_mappings(self, tables: Tables, kinds: Sequence[Kind] = KINDS) -> Tables:
        """Return ``tables`` with the store's active mappings, seeding the store from ``tables`` on first use."""

        def read_active_mapping(kind: Kind) -> DataFrame:
            return self.logins([kind]).select("san", F.col("id").alias(kind.mapping_id))

        self.adopt_mappings(tables, kinds)
        return tables.replacing(
            **{kind.mapping_table: read_active_mapping(kind) for kind in kinds}
        )

    def logins(self, kinds: Sequence[Kind] = KINDS) -> DataFrame:
        """Return the active mappings as ``kind``, ``id``, ``san`` and ``recorded_by`` (the source batch)."""

        def read_mapping(kind: Kind) -> DataFrame:
            stored = self.mapping(kind).read_with_batch()
            return stored.select(
                F.lit(kind.name), kind.mapping_id, "san", "batch"
            ).toDF(*schemas.WITHDRAWALS.names)

        return self._without_withdrawn(union_all(*map(read_mapping, kinds)))

    def withdraw(self, batch: str, logins: DataFrame) -> DataFrame:
        """Withdraw mappings matching on ``kind``, ``id`` and ``san``, once per batch, and return the stored rows.

        Their HR records become candidates again, and their logins and DNs are released. Seeded
        mappings are never withdrawn, and a mapping recorded again by a later run is unaffected.
        """
        withdrawable = self.logins().where(F.col("recorded_by") != _INITIAL_LABEL)
        self.withdrawals.append(batch, semi_join(withdrawable, logins, _LOGIN_COLUMNS))
        return self.withdrawals.read_batch(batch)

    def unsettled_runs(self) -> list[str]:
        """Return the runs whose new entries have not yet been reconciled against a later export."""
        return sorted(set(self.handed_out.batches()) - set(self.withdrawals.batches()))

    def entries_of(self, *run_ids: str) -> DataFrame:
        """Return the ``kind``, ``id``, ``san`` and ``dn`` reserved by the given runs, excluding withdrawals."""
        reserved = self.handed_out.read_with_batch().where(
            F.col("batch").isin(*run_ids)
        )
        return self._without_withdrawn(
            reserved.withColumnRenamed("batch", "recorded_by")
        ).drop("recorded_by")

    def settle(self, run_id: str, missing: DataFrame) -> DataFrame:
        """Atomically withdraw a run's ``missing`` entries and release all its login and DN reservations."""
        return self.withdraw(run_id, missing)

    def with_holds(self, entries: DataFrame) -> DataFrame:
        """Return the ``dn_key`` and ``login_key`` of ``entries``, plus those reserved by unreconciled runs.

        An export may predate the last delivery, so relying on it alone could assign one login to two people.
        """
        used_keys = entries.select("dn_key", "login_key")
        run_ids = self.unsettled_runs()
        return (
            used_keys.union(
                self.entries_of(*run_ids).select(F.lower("dn"), F.lower("san"))
            )
            if run_ids
            else used_keys
        )

    def _without_withdrawn(self, logins: DataFrame) -> DataFrame:
        if not self.withdrawals.batches():
            return logins
        return anti_join(logins, self.withdrawals.read(), schemas.WITHDRAWALS.names)

    def adopt_snapshots(self, tables: Tables) -> None:
        """Seed the snapshots from ``tables`` if the store has none yet."""
        if not self.snapshots.labels():
            empty_rejects = files.empty_table(self.spark, schemas.REJECTS)
            initial_tables = {
                "ad_users": tables.ad_users,
                "ad_groups": tables.ad_groups,
                "rejects": empty_rejects,
            }
            self.snapshots.publish("initial", lambda: initial_tables)


class Run:
    """Context manager for a single job run. Its writes are idempotent across restarts.

    Entering the block calls ``begin``, and exiting without an error marks the run as finished.
    """

    def __init__(self, store: SyncStore, job: str, settings: SyncSettings) -> None:
        self.store = store
        self.spark = store.spark
        self.settings = settings
        self.id = f"{settings.run_label}-{job}"
        self._runs_folder = f"{store.folder}/runs"
        self.folder = f"{self._runs_folder}/{self.id}"

    def __enter__(self) -> Run:
        self.begin()
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            files.touch(self.spark, f"{self.folder}/{_FINISHED_MARKER}")

    def begin(self) -> None:
        """Reject new work while another run is unfinished, to avoid creating that run's accounts twice."""
        if self.is_finished():
            return
        for run_id in files.children(self.spark, self._runs_folder):
            if run_id != self.id and not files.exists(
                self.spark, f"{self._runs_folder}/{run_id}/{_FINISHED_MARKER}"
            ):
                raise UnfinishedRunError(
                    f"start run {run_id} again and let it finish before {self.id}"
                )

    def is_finished(self) -> bool:
        """Return whether a previous attempt completed this run."""
        return files.exists(self.spark, f"{self.folder}/{_FINISHED_MARKER}")

    def has(self, *names: str) -> bool:
        """Return whether the run has written all of the named tables."""
        return set(names) <= set(files.children(self.spark, self.folder))

    def read(self, name: str) -> DataFrame:
        """Read one of the run's standard tables, which may have been written by a previous attempt."""
        return files.read_table(self.spark, f"{self.folder}/{name}", _RUN_TABLES[name])

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table unless a previous attempt did, and read it back. ``changes`` is partitioned by phase."""
        path = f"{self.folder}/{name}"
        partition_by = "phase" if name == "changes" else None
        write = partial(
            df.write.parquet, partitionBy=partition_by, compression=files.OUTPUT_CODEC
        )
        files.publish(self.spark, path, write)
        return files.read_table(self.spark, path, df.schema)

    def keep_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently with ``keep`` and return the stored tables."""
        return run_concurrently(
            self.spark, *(partial(self.keep, name, df) for name, df in tables.items())
        )

    def record(self, logins: DataFrame, kinds: Sequence[Kind]) -> None:
        """Append rows of ``kind``, ``id`` and ``san`` to the mapping tables for the given kinds."""

        def append_mapping(kind: Kind) -> None:
            mappings = logins.where(F.col("kind") == kind.name).withColumnRenamed(
                "id", kind.mapping_id
            )
            self.store.mapping(kind).append(self.id, mappings)

        run_concurrently(self.spark, *(partial(append_mapping, kind) for kind in kinds))
