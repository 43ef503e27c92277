"""Provision accounts, logins and memberships from a stream of employments.

Each micro-batch reuses the batch job operators, with lookup tables prepared once when the job is
built. Spark's state store tracks previously emitted rows, so deduplication does not read earlier
output. Employments whose person or unit is missing from the lookup tables are deferred to the
next full run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rostersync.functions import digits, names
from rostersync.functions.employment import is_active
from rostersync.functions.text import is_blank
from rostersync.operators import accounts, directory, hr, membership, naming
from rostersync.operators.joins import anti_join, skew_join, union_all
from rostersync.settings import EXAMPLE, PERSON, SyncSettings
from rostersync.sources import schemas
from rostersync.sources.store import SyncStore
from rostersync.sources.stored import StreamTable
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize, materialize_all
from rostersync.streaming.job import (
    StreamJob,
    deduplicate_stream,
    join_static_table,
    build_batch_writer,
)
from rostersync.streaming.monitoring import filter_qualifying_employments

_PROPOSALS_SCHEMA = schemas.columns(" ".join(accounts.ACCOUNT_COLUMNS))
_LOGINS_SCHEMA = schemas.columns(
    "id stem highest_existing login_number san",
    highest_existing=LongType(),
    login_number=LongType(),
)
_ADDITIONS_SCHEMA = schemas.columns("kind group_dn member_dn")


def _get_unmapped_people(tables: Tables) -> DataFrame:
    mapped_df = tables.person_san.withColumnRenamed("person_id", "id")
    return naming.name_parts(anti_join(tables.persons, mapped_df, "id"))


def _get_newly_qualified_ids(
    employees: DataFrame, tables: Tables, settings: SyncSettings
) -> DataFrame:
    """Emit each person's ``id`` once, in the micro-batch containing their first qualifying employment."""
    return deduplicate_stream(
        filter_qualifying_employments(employees, tables, settings).select(
            F.col("person_id").alias("id")
        )
    )


def new_accounts(
    employees: DataFrame,
    tables: Tables,
    output_dir: str,
    settings: SyncSettings = EXAMPLE,
) -> StreamJob:
    """Append each unmapped person to ``proposals`` once, when their first qualifying employment arrives."""
    proposals = StreamTable(
        employees.sparkSession, f"{output_dir}/proposals", _PROPOSALS_SCHEMA
    )
    candidates_df = materialize(
        naming.with_counted_names(_get_unmapped_people(tables), tables.ad_users)
    )

    def write_proposals(batch_name: str, qualified_df: DataFrame) -> None:
        proposals.append(batch_name, candidates_df.join(qualified_df, "id"))

    return StreamJob(
        [
            build_batch_writer(
                _get_newly_qualified_ids(employees, tables, settings),
                output_dir,
                write_proposals,
            )
        ],
        proposals.read,
    )


def _assign_logins(
    people_df: DataFrame, counters_df: DataFrame, snapshot_suffixes_df: DataFrame
) -> DataFrame:
    """Assign logins, continuing from each stem's ``highest`` suffix across the snapshot and the counters."""
    max_suffixes_df = (
        union_all(snapshot_suffixes_df, counters_df)
        .groupBy("stem")
        .agg(digits.numeric_max(F.col("highest")).alias("highest"))
    )
    numbered_df = naming.with_next_numbers(people_df, "login_base", max_suffixes_df)
    return skew_join(numbered_df, snapshot_suffixes_df, "stem", "left").select(
        "id",
        "stem",
        digits.to_bigint(F.coalesce("highest", F.lit("0"))).alias("highest_existing"),
        digits.to_bigint(F.col("number")).alias("login_number"),
        names.with_numeric_suffix("login_base", F.col("number")).alias("san"),
    )


def unique_logins(
    employees: DataFrame,
    tables: Tables,
    output_dir: str,
    settings: SyncSettings = EXAMPLE,
) -> StreamJob:
    """Assign each unmapped person a unique login when their first qualifying employment arrives.

    Suffixes continue from the snapshot and from ``counters``, which has one row per stem. Logins are
    written to ``logins`` first, and the counters and stored ``person_san`` are updated from that table,
    so an interruption between writes cannot change a login. A suffix that overflows bigint fails the batch.
    """
    spark = employees.sparkSession
    logins = StreamTable(spark, f"{output_dir}/logins", _LOGINS_SCHEMA)
    store = SyncStore(spark, output_dir)
    counters = StreamTable(
        spark, f"{output_dir}/counters", schemas.columns("stem highest"), keys=["stem"]
    )
    named_people_df = _get_unmapped_people(store.with_mappings(tables, [PERSON])).where(
        ~is_blank("display_name")
    )
    candidates_df, snapshot_suffixes_df = materialize_all(
        named_people_df.select("id", "login_base"),
        naming.get_max_suffixes(tables.ad_users, "san"),
    )

    def write_logins(batch_name: str, qualified_df: DataFrame) -> None:
        logins.append(
            batch_name,
            _assign_logins(
                candidates_df.join(qualified_df, "id"),
                counters.read(),
                snapshot_suffixes_df,
            ),
        )
        assigned_df = logins.read_batch(batch_name)
        counters.append(batch_name, naming.get_max_suffixes(assigned_df, "san"))
        store.mapping(PERSON).append(
            batch_name, assigned_df.withColumnRenamed("id", "person_id")
        )

    return StreamJob(
        [
            build_batch_writer(
                _get_newly_qualified_ids(employees, tables, settings),
                output_dir,
                write_logins,
            )
        ],
        logins.read,
    )


def member_additions(
    employees: DataFrame,
    tables: Tables,
    output_dir: str,
    settings: SyncSettings = EXAMPLE,
) -> StreamJob:
    """Append the missing memberships required by incoming employments to ``additions``, without duplicates.

    Removals require the complete set of employments, so they are deferred to the full run.
    """
    additions = StreamTable(
        employees.sparkSession, f"{output_dir}/additions", _ADDITIONS_SCHEMA
    )
    targets_df = membership.get_existing_targets(
        tables, directory.flatten_entries(tables.dir_entries), settings
    )
    group_units_df = membership.get_group_units(tables, settings).withColumn(
        "group_dn", F.lower("group_dn")
    )
    member_accounts_df, current_df = materialize_all(
        membership.get_member_accounts(tables).withColumn(
            "member_dn", F.lower("member_dn")
        ),
        membership.get_current_members(tables.group_members, settings).distinct(),
    )
    assignments_df = hr.unpivot_employments(
        employees.where(is_active(settings.run_date))
    ).select("kind", "id", "person_id")
    person_groups_df = join_static_table(
        assignments_df,
        skew_join(group_units_df, targets_df, ["kind", "group_dn"]),
        ["kind", "id"],
    ).drop("id")
    desired_df = (
        deduplicate_stream(person_groups_df)
        .join(member_accounts_df, "person_id")
        .drop("person_id")
        .dropDuplicates()
    )

    def write_additions(batch_name: str, batch_df: DataFrame) -> None:
        # Semi-join to the batch first, so a small batch scans the current memberships without shuffling them.
        join_keys = ["group_dn", "member_dn"]
        additions.append(
            batch_name,
            batch_df.join(
                current_df.join(batch_df, join_keys, "left_semi"),
                join_keys,
                "left_anti",
            ),
        )

    return StreamJob(
        [build_batch_writer(desired_df, output_dir, write_additions)], additions.read
    )
