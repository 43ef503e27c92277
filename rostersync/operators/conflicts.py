"""Validate new entries before delivery to find those the directory would reject, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions.text import is_blank
from rostersync.operators.joins import first_per_key, semi_join
from rostersync.sources.workspace import materialize

CREATED = "created"
MISSING_ATTRIBUTE = "missing_attribute"
DN_EXISTS = "dn_exists"
LOGIN_EXISTS = "login_exists"
DUPLICATE_IN_BATCH = "duplicate_in_batch"
ENTRY_MISSING = "entry_missing"


def check_conflicts(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Add an ``outcome`` to candidates that have ``id``, ``display_name``, ``san`` and ``dn``.

    The first matching rule sets the outcome: blank name, existing DN, existing login, duplicate of an
    earlier candidate's login or DN, otherwise ``created``. Candidates are ordered by login, then id.
    They are checked against the full export, including entries excluded from the snapshots.
    Matching is case-insensitive, as in the directory.
    """
    keyed = materialize(
        candidates.withColumns({"dn_key": F.lower("dn"), "login_key": F.lower("san")})
    )
    order_cols = ["san", "id"]
    join_keys = ["field", "key"]
    exploded_keys = F.posexplode(F.array("dn_key", "login_key")).alias(*join_keys)
    candidate_keys = keyed.select(*order_cols, exploded_keys)
    # Scan the export once and filter it to the few candidate keys before any shuffle.
    existing_keys = semi_join(entries.select(exploded_keys), candidate_keys, join_keys)
    conflicts = (
        semi_join(candidate_keys, existing_keys, join_keys)
        .groupBy(*order_cols)
        .agg(F.min("field").alias("clash"))
    )
    reject_reason = (
        F.when(is_blank("display_name"), MISSING_ATTRIBUTE)
        .when(F.col("clash") == 0, DN_EXISTS)
        .when(F.col("clash") == 1, LOGIN_EXISTS)
    )
    checked = materialize(
        keyed.join(conflicts, order_cols, "left").withColumn("refusal", reject_reason)
    )

    valid_candidates = checked.where(F.col("refusal").isNull()).select(
        *order_cols, "dn_key", "login_key"
    )
    first_per_login = first_per_key(valid_candidates, "login_key", order_cols).drop(
        "login_key"
    )
    accepted = first_per_key(first_per_login, "dn_key", order_cols).select(
        *order_cols, F.lit(True).alias("won")
    )
    outcome = F.coalesce(
        "refusal", F.when(F.col("won"), CREATED).otherwise(DUPLICATE_IN_BATCH)
    )
    return checked.join(accepted, order_cols, "left").select(
        *candidates.columns, outcome.alias("outcome")
    )


def filter_created(outcomes: DataFrame) -> DataFrame:
    """Return the candidates that passed the conflict check."""
    return outcomes.where(F.col("outcome") == CREATED)


def get_rejects(outcomes: DataFrame) -> DataFrame:
    """Return the candidates that failed the conflict check, in the rejects schema."""
    return to_rejects(
        outcomes.where(F.col("outcome") != CREATED), F.col("kind"), F.col("outcome")
    )


def to_rejects(df: DataFrame, kind: Column | str, reason: Column | str) -> DataFrame:
    """Project rows to the rejects schema, using null for any missing ``id``, ``san`` or ``dn`` column."""

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast("string")

    return df.select(
        F.lit(kind).alias("kind"),
        col_or_null("id").alias("source_id"),
        col_or_null("san").alias("san"),
        col_or_null("dn").alias("dn"),
        F.lit(reason).alias("reason"),
    )
