"""Jobs that build and refresh the user and group snapshots and track their changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import directory, history
from rostersync.operators.directory_state import DirectoryState
from rostersync.session import run_concurrently
from rostersync.settings import EXAMPLE, EXAMPLE_SNAPSHOT_DATE, SyncSettings
from rostersync.sources.files import write_table
from rostersync.sources.store import Run, SyncStore
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize, resolve_output_folder


def user_snapshot(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Return the users and computers under all top-level OUs of the export, flattened into nine columns.

    Each column holds the first value of its attribute, or an empty string. Name generation and membership
    sync read this table, so they ignore accounts outside those OUs.
    """
    entries = directory.flatten_entries(Tables.at(spark, input_dir).dir_entries)
    return directory.user_snapshot(
        entries, materialize(directory.get_top_level_ous(entries, settings)), settings
    )


def group_snapshot(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the groups under the group OU, flattened into four columns. Incomplete groups go to ``rejects``."""
    groups = directory.get_managed_groups(
        directory.flatten_entries(Tables.at(spark, input_dir).dir_entries), settings
    )
    ad_groups, rejects = directory.group_snapshot(materialize(groups))
    write_table(rejects, f"{resolve_output_folder(spark, output_dir)}/rejects")
    return ad_groups


def snapshot_refresh(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Atomically refresh both stored snapshots from the export and return their contents.

    Users and groups are returned in one table, distinguished by ``table_name``. Groups with a missing
    attribute are stored alongside the snapshots as ``rejects``.
    """
    store = SyncStore(spark, output_dir)
    tables = Tables.at(spark, input_dir, verify=["dir_entries"])
    with Run(store, "snapshot_refresh", settings) as run:
        state, _ = run_concurrently(
            spark,
            lambda: DirectoryState.from_export(tables.dir_entries, settings),
            lambda: store.adopt_snapshots(tables),
        )
        store.snapshots.publish(run.id, lambda: state.snapshots)

    users = store.snapshots.read("ad_users").withColumnsRenamed(
        {"distinguished_name": "dn", "uname": "entry_name"}
    )
    groups = store.snapshots.read("ad_groups").withColumnRenamed("gname", "entry_name")
    return (
        users.withColumn("table_name", F.lit("ad_users"))
        .unionByName(
            groups.withColumn("table_name", F.lit("ad_groups")),
            allowMissingColumns=True,
        )
        .select(
            "table_name",
            "dn",
            "entry_name",
            "san",
            "cn",
            "mail",
            "display_name",
            "given_name",
            "sn",
            "upn",
        )
    )


def _get_exported_users(tables: Tables, settings: SyncSettings) -> DataFrame:
    """Return the user snapshot rows including duplicates, for jobs that deduplicate by login downstream."""
    entries = directory.flatten_entries(tables.dir_entries)
    return directory.get_users_under_ous(
        entries, materialize(directory.get_top_level_ous(entries, settings)), settings
    ).drop("dn")


def user_snapshot_upsert(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored user snapshot and return the changes per login.

    Logins are matched case-insensitively, and accounts without a login are excluded. Updates list their
    ``changed_columns``, and ``old_dn`` and ``new_dn`` show whether an account has moved.
    """
    store = SyncStore(spark, output_dir)
    tables = Tables.at(spark, input_dir, verify=["dir_entries"])
    with Run(store, "user_snapshot_upsert", settings) as run:
        store.user_table.publish("initial", lambda: {"ad_users": tables.ad_users})
        stored_users = history.deduplicate_by_login(store.user_table.read("ad_users"))
        exported_users = history.deduplicate_by_login(
            _get_exported_users(tables, settings)
        )
        user_changes = run.keep(
            "user_changes", history.diff_snapshots(stored_users, exported_users)
        )
        store.user_table.publish(
            run.id,
            lambda: {
                "ad_users": history.apply_snapshot_diff(stored_users, user_changes)
            },
        )
    return user_changes.select(
        "login",
        "change_type",
        "changed_columns",
        F.col("old.distinguished_name").alias("old_dn"),
        F.col("new.distinguished_name").alias("new_dn"),
    )


def user_snapshot_history(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
    stored_on: date = EXAMPLE_SNAPSHOT_DATE,
) -> DataFrame:
    """Load the exported users into the account history (SCD Type 2) and return the full history.

    An empty history is first seeded with the stored ``ad_users`` as of ``stored_on``.
    Exports must be loaded in date order, since each load closes the versions missing from its export.
    """
    versions = SyncStore(spark, output_dir).user_history
    tables = Tables.at(spark, input_dir, verify=["dir_entries"])

    def load_into_history(label: str, as_of: date, snapshot: DataFrame) -> None:
        loaded_labels = versions.labels()
        if label not in loaded_labels and label < max(loaded_labels, default=""):
            raise ValueError(
                f"the history already reaches {max(loaded_labels)}, which is after {label}"
            )
        versions.publish(
            label,
            lambda: {
                "versions": history.load_snapshot(
                    versions.read("versions"), snapshot, as_of
                )
            },
        )

    if not versions.labels():
        load_into_history(str(stored_on), stored_on, tables.ad_users)
    load_into_history(
        settings.run_label, settings.run_date, _get_exported_users(tables, settings)
    )
    return versions.read("versions")
