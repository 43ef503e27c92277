"""Base views of the HR and mapping tables, used by the other operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions.employment import is_active
from rostersync.operators.joins import flag_matching, semi_join, skew_join, union_all
from rostersync.settings import KINDS, UNIT_KINDS, Kind, UnitKind
from rostersync.sources.tables import Tables


def union_records(tables: Tables, kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """Union the HR records of the given kinds: ``kind``, ``id``, ``description``."""
    return union_all(
        *(
            tables[k.hr_table].select(F.lit(k.name).alias("kind"), "id", "description")
            for k in kinds
        )
    )


def mappings(tables: Tables, kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """Union the mapping tables of the given kinds, keeping duplicates: ``kind``, ``id``, ``san``."""

    def select_mapping(kind: Kind) -> DataFrame:
        mapping = tables[kind.mapping_table]
        return mapping.select(
            F.lit(kind.name).alias("kind"), F.col(kind.mapping_id).alias("id"), "san"
        )

    return union_all(*map(select_mapping, kinds))


def split_mappings(
    logins: DataFrame, kinds: Sequence[Kind] = KINDS
) -> dict[str, DataFrame]:
    """Split ``kind``, ``id``, ``san`` rows into mapping tables keyed by table name; the inverse of ``mappings``."""
    return {
        kind.mapping_table: logins.where(F.col("kind") == kind.name).select(
            "san", F.col("id").alias(kind.mapping_id)
        )
        for kind in kinds
    }


def unpivot_employments(
    employees: DataFrame, kinds: Sequence[UnitKind] = UNIT_KINDS
) -> DataFrame:
    """Unpivot each employment to one row per referenced unit, adding the unit's ``kind`` and ``id``."""
    unit_structs = (
        F.struct(F.lit(k.name).alias("kind"), F.col(k.employment_column).alias("id"))
        for k in kinds
    )
    return employees.select(F.inline(F.array(*unit_structs)), "*").where(
        F.col("id").isNotNull()
    )


def filter_eligible(employees: DataFrame, eligible_posts: DataFrame) -> DataFrame:
    """Return the employments whose post is eligible for an account."""
    return semi_join(
        employees,
        eligible_posts.withColumnRenamed("id", "current_post_id"),
        "current_post_id",
    )


def flag_eligible(employees: DataFrame, eligible_posts: DataFrame) -> DataFrame:
    """Add an ``eligible`` flag indicating whether each employment's post is eligible for an account."""
    posts = eligible_posts.withColumnRenamed("id", "current_post_id")
    return flag_matching(employees, posts, "current_post_id", "eligible")


def get_eligible_person_ids(
    employees: DataFrame, eligible_posts: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the distinct ``id`` of everyone with an active employment in an eligible post on ``as_of_date``."""
    active = employees.where(is_active(as_of_date) & F.col("person_id").isNotNull())
    return (
        filter_eligible(active, eligible_posts)
        .select(F.col("person_id").alias("id"))
        .distinct()
    )


def get_person_accounts(tables: Tables) -> DataFrame:
    """Return each person's accounts: ``person_id`` and the ``ad_users`` columns. Logins must match exactly."""
    return skew_join(tables.person_san.distinct(), tables.ad_users, "san")


def get_account_holder_ids(tables: Tables) -> DataFrame:
    """Return the ``person_id`` of every mapping whose login is in the user snapshot; may contain duplicates."""
    return semi_join(tables.person_san, tables.ad_users, "san").select("person_id")
