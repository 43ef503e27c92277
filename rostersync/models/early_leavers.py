"""Predict which employments end within a year, using only features known on the hire date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.models.classifier import TokenClassifier, word_tokens
from rostersync.operators.joins import skew_join
from rostersync.settings import DEPARTMENT, UNIT_KINDS, SyncSettings
from rostersync.sources.tables import Tables

SHORT_TENURE_DAYS = 365


def _with_tokens(
    employments: DataFrame, tables: Tables, settings: SyncSettings
) -> DataFrame:
    """Add ``tokens`` built from the ids and names of the post and the department.

    Archive departments are excluded to prevent target leakage: an employment is moved to the
    archive only after it has ended.
    """
    df = employments.withColumn("tokens", F.array())
    for kind in UNIT_KINDS:
        units = tables[kind.hr_table]
        if kind is DEPARTMENT:
            units = units.where(~F.col("id").isin(*settings.archive_departments))
        tokens = F.array_append(
            word_tokens("description", kind.name),
            F.concat(F.lit(f"{kind.name} id:"), "id"),
        )
        unit_tokens = units.select(
            F.col("id").alias(kind.employment_column), tokens.alias("unit_tokens")
        )
        df = skew_join(df, unit_tokens, kind.employment_column, "left").select(
            *employments.columns,
            F.concat("tokens", F.coalesce("unit_tokens", F.array())).alias("tokens"),
        )
    return df


def train(
    employments: DataFrame, tables: Tables, settings: SyncSettings
) -> TokenClassifier:
    """Train on employments that started long enough ago for their outcome to be known."""
    is_short_tenure = (
        F.datediff("leave_date", "recept_date") < SHORT_TENURE_DAYS
    ).eqNullSafe(True)
    examples = _with_tokens(
        employments.withColumn("short", is_short_tenure), tables, settings
    )
    return TokenClassifier.train(examples, "short", penalty=10.0)


def score(
    model: TokenClassifier,
    employments: DataFrame,
    tables: Tables,
    settings: SyncSettings,
) -> DataFrame:
    """Add ``score``, the probability of a short tenure. ``leave_date`` is not used as a feature."""
    return model.score(_with_tokens(employments, tables, settings))
