"""Reports on persons, their names and their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersync.operators import (
    account_reports,
    accounts,
    changes,
    directory,
    mailboxes,
    name_reports,
)
from rostersync.settings import EXAMPLE, SyncSettings
from rostersync.sources.files import write_table
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import resolve_output_folder


def provisioning_status(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Report whether each person has an account and, if not, why.

    Returns one row per person, for the help desk. ``status`` is the first match among ``has_account``,
    ``account_missing`` (mapped, but the login is not in the snapshot), ``never_employed``,
    ``not_active``, ``post_not_eligible`` and ``waiting``. Each row also includes counts of active
    employments and logins.
    """
    return account_reports.provisioning_status(Tables.at(spark, input_dir), settings)


def provisioning_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how long new staff waited for their first account, by hire year.

    The delay is measured from a person's first hire in an eligible post to the creation of their oldest
    account, and may be negative. Returns one row per year with the number provisioned within a week,
    and the exact median, 90th percentile and maximum in days.
    """
    tables = Tables.at(spark, input_dir)
    return account_reports.provisioning_delay(
        tables, directory.flatten_entries(tables.dir_entries)
    )


def account_coverage(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Compute the share of active staff with an account, by department, by post, by both and overall.

    ``grain`` identifies the aggregation level. Each row counts distinct persons, so counts are not
    additive across levels. Employments with a null person, department or post id are excluded.
    """
    return account_reports.account_coverage(Tables.at(spark, input_dir), settings)


def account_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode each account's control bitmask into the eight named flags.

    Returns one row per user or computer, with a boolean per flag and the remaining bits in ``other_bits``.
    All are null if ``userAccountControl`` is missing or non-numeric.
    """
    return account_reports.account_flags(
        directory.flatten_entries(Tables.at(spark, input_dir).dir_entries)
    )


def activation_backlog(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """List accounts of active staff that still need to be enabled or given a mailbox.

    The sync creates accounts disabled and without mail, so administrators must finish the setup. Returns
    one row per account with a flag for each step, the active owner with the lowest id and their hire date.
    """
    tables = Tables.at(spark, input_dir)
    return account_reports.activation_backlog(
        tables, directory.flatten_entries(tables.dir_entries), settings
    )


def mailbox_addresses(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Propose an unused, Latin-script email address for each active staff account without a mailbox.

    The sync never sets addresses, so the required changes are written separately to ``proposed_changes``.
    """
    tables = Tables.at(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    backlog = activation_backlog(spark, input_dir, settings)
    addresses = mailboxes.assign_addresses(
        backlog, tables.persons, tables.dir_entries, settings
    )
    addresses = write_table(addresses, f"{folder}/mailbox_addresses")
    write_table(
        changes.account_updates(addresses, "mail", "mail"), f"{folder}/proposed_changes"
    )
    return addresses


def leaver_accounts(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Find accounts that are still enabled after their owners have left.

    The sync never disables accounts, so the required changes are written separately to ``proposed_changes``.
    Returns one row per account, with the latest leave date and the number of remaining group memberships.
    Shared accounts are excluded while any owner is still employed.
    """
    tables = Tables.at(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    leavers = account_reports.leaver_accounts(
        tables, directory.flatten_entries(tables.dir_entries), settings
    )
    leavers = write_table(leavers, f"{folder}/leaver_accounts")
    write_table(
        changes.account_updates(leavers, "useraccountcontrol", "new_flags"),
        f"{folder}/proposed_changes",
    )
    return leavers


def orphan_accounts(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Find user accounts with no known owner and count their group memberships.

    Offboarding will never close these accounts. ``reason`` is ``unmapped``, or ``unknown_person``
    if the account maps only to ids missing from HR. Computer accounts are excluded.
    """
    tables = Tables.at(spark, input_dir)
    return account_reports.orphan_accounts(
        tables, directory.flatten_entries(tables.dir_entries), settings
    )


def user_name_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts whose display name no longer matches HR, since the sync never renames users.

    Returns one row per person and account with the old and new names. The comparison ignores case and
    spaces. ``surname_changed`` flags accounts whose login is probably outdated too.
    """
    return name_reports.find_name_drift(Tables.at(spark, input_dir))


def namesake_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find login collisions and count the accounts that already use each login.

    Returns one row per lowercase login ``base`` shared by two or more persons. ``exact_accounts`` counts
    exact matches; ``numbered_accounts`` counts logins with a numeric suffix, which the counting rule ignores.
    """
    return name_reports.find_login_collisions(Tables.at(spark, input_dir))


def login_rule_breaches(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Find proposed account names that violate directory constraints, which the naming rule does not enforce.

    Returns one row per person and constraint, with the invalid value: a login that is too long, contains a
    forbidden character or ends in a dot, or a common name that is too long or has run out of suffixes.
    """
    return name_reports.find_rule_violations(
        accounts.new_accounts(Tables.at(spark, input_dir), settings)
    )


def near_duplicate_persons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find names at edit distance 1: likely duplicate persons who would get a second account.

    An edit is one character inserted, deleted or substituted, ignoring case and spaces. Returns one row per
    pair of names, with the minimum person id and person count for each. All matching pairs are returned.
    """
    return name_reports.find_near_duplicates(Tables.at(spark, input_dir).persons)


def frequent_surnames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the most frequent surnames, a source of login collisions, without counting every name.

    Returns every lowercase surname with a frequency of at least 1 in 500, and none below 1 in 1,000.
    """
    return name_reports.find_frequent_surnames(Tables.at(spark, input_dir).persons)
