"""Track account changes across user snapshots, keyed by login."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.joins import anti_join, first_per_key, union_all
from rostersync.sources import schemas

USER_COLUMNS = tuple(schemas.AD_USERS.names)
TRACKED_COLUMNS = ("display_name", "mail", "distinguished_name")


def deduplicate_by_login(ad_users: DataFrame) -> DataFrame:
    """Deduplicate a snapshot by ``login`` (the lowercased, non-empty ``san``), keeping the smallest DN."""
    with_login = ad_users.where(F.col("san") != "").withColumn("login", F.lower("san"))
    return first_per_key(with_login, "login", "distinguished_name")


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots keyed by login.

    Columns: ``login``, ``change_type``, ``changed_columns`` (for updates) and both rows as ``old`` and ``new``.
    """
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(before[name] != after[name], name) for name in USER_COLUMNS)
    )
    return (
        old_snapshot.select("login", F.struct(*USER_COLUMNS).alias("old"))
        .join(
            new_snapshot.select("login", F.struct(*USER_COLUMNS).alias("new")),
            "login",
            "full",
        )
        .where(~before.eqNullSafe(after))
        .withColumns(
            {
                "change_type": change_type,
                "changed_columns": F.nullif(changed_columns, F.lit("")),
            }
        )
    )


def apply_snapshot_diff(old_snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes to ``old_snapshot`` and return the result without the ``login`` key."""
    upserts = changes.where(F.col("new").isNotNull()).select("new.*")
    return union_all(
        anti_join(old_snapshot, changes, "login").select(*USER_COLUMNS), upserts
    )


def load_snapshot(
    history: DataFrame, ad_users: DataFrame, snapshot_date: date
) -> DataFrame:
    """Merge a snapshot into the SCD Type 2 history and return the result.

    The open version of each changed or deleted login is closed on ``snapshot_date``, and each new or
    changed login gets a version valid from that date. Closed versions pass through without a shuffle.
    """
    is_open = F.col("valid_to").isNull()
    current = history.where(is_open).select(
        "login", "valid_from", F.struct(*TRACKED_COLUMNS).alias("old")
    )
    incoming = deduplicate_by_login(ad_users).select(
        "login", F.struct(*TRACKED_COLUMNS).alias("new")
    )

    effective_date = F.lit(snapshot_date)
    is_changed = ~F.col("old").eqNullSafe(F.col("new"))
    # Drop a version that a second load replaces on the day it was opened: its validity interval is empty.
    old_state = F.when(
        ~is_changed | (F.col("valid_from") < effective_date), F.col("old")
    )
    versions = F.array(
        F.struct(
            "valid_from",
            F.when(is_changed, effective_date).alias("valid_to"),
            old_state.alias("state"),
        ),
        F.struct(
            effective_date.alias("valid_from"),
            F.lit(None).alias("valid_to"),
            F.when(is_changed, F.col("new")).alias("state"),
        ),
    )
    merged = (
        current.join(incoming, "login", "full")
        .select("login", F.inline(versions))
        .where(F.col("state").isNotNull())
    )
    return union_all(
        history.where(~is_open),
        merged.select("login", "valid_from", "valid_to", "state.*"),
    )
