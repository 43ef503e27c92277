"""Jobs that name and create accounts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import accounts, changes, conflicts, directory, naming
from rostersync.operators.numbering import add_row_number
from rostersync.plans import recording
from rostersync.session import run_concurrently
from rostersync.settings import EXAMPLE, PERSON, SyncSettings
from rostersync.sources.files import write_table
from rostersync.sources.store import Run, SyncStore
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import resolve_output_folder

_INPUTS = (
    "persons",
    "employees",
    "eligible_posts",
    "person_san",
    "ad_users",
    "dir_entries",
)


def name_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split every person's full name into display name, surname and given name, and derive the login base.

    The given name is everything after the first word. The login base is the surname plus two initials.
    """
    return naming.name_parts(Tables.at(spark, input_dir).persons)


def new_accounts(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Find persons who need an account and propose a common name and login for each.

    Returns one row per unmapped person with an employment that is both active and in an eligible post.
    ``cn`` and ``san`` are the full name and the login base, each suffixed if it collides with the stored
    user snapshot. These are only proposals: ``provision_users`` decides which can be created.
    """
    return accounts.new_accounts(Tables.at(spark, input_dir), settings)


def unique_names(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Generate unique common names and logins for new accounts using numeric suffixes.

    Suffixes continue from the highest in the user snapshot, in person id order, and the suffix 1 is omitted.
    Persons without a name are excluded.
    """
    candidates = new_accounts(spark, input_dir, replace(settings, unique_names=True))
    return candidates.where(F.col("cn").isNotNull()).select("id", "cn", "san")


def creation_order(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign sequence numbers to new accounts by login, then id, and write them in that order.

    ``seq`` starts at 1 and has no gaps, so a delivery can be split into batches and resumed from a known
    offset.
    """
    candidates = new_accounts(spark, input_dir, settings).select("id", "san")
    numbered_accounts = add_row_number(
        candidates, [F.asc_nulls_last("san"), "id"], "seq"
    ).select("seq", "id", "san")
    return write_table(
        numbered_accounts.orderBy("seq"),
        f"{resolve_output_folder(spark, output_dir)}/creation_order",
    )


def user_entries(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Build entries for the accounts that the directory would accept, with one row per attribute value."""
    tables = Tables.at(spark, input_dir)
    outcomes = accounts.account_outcomes(
        tables, directory.flatten_entries(tables.dir_entries), settings
    )
    return changes.explode_entry_values(
        outcomes, accounts.user_attributes(settings)
    ).select("id", "dn", "attr", "val")


def provision_users(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Create the missing accounts and return every candidate's outcome.

    Accepted accounts are written to the change set, ``person_san`` and the audit log; the rest to ``rejects``.
    Logins and DNs reserved by an earlier, unsettled run are treated as unavailable.
    """
    store = SyncStore(spark, output_dir)
    with Run(store, "provision_users", settings) as run:
        tables = store.with_mappings(
            Tables.at(spark, input_dir, verify=_INPUTS), [PERSON]
        )
        entries_with_reservations = store.with_holds(
            directory.flatten_entries(tables.dir_entries)
        )
        outcomes = run.keep(
            "accounts",
            accounts.account_outcomes(tables, entries_with_reservations, settings),
        )
        run_concurrently(
            spark,
            lambda: run.keep("changes", changes.user_creations(outcomes, settings)),
            lambda: run.keep("rejects", conflicts.get_rejects(outcomes)),
            lambda: recording.record_accounts(run),
            lambda: recording.reserve_names(run),
            lambda: recording.log_accounts(run),
        )
    return outcomes.select("id", "cn", "san", "dn", "outcome")


def audit_log(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Create the missing accounts and return the audit log as read back from its text files."""
    store = SyncStore(spark, output_dir)
    provision_users(spark, input_dir, settings, store.folder)
    return store.audit_log.read()
