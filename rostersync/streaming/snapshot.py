"""Incrementally update the user snapshot from a stream of directory entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators import directory
from rostersync.operators.joins import anti_join
from rostersync.settings import EXAMPLE, SyncSettings
from rostersync.sources import files, schemas
from rostersync.sources.stored import StreamTable
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize
from rostersync.streaming.job import StreamJob, build_batch_writer


def _get_arrived_users_table(spark: SparkSession, output_dir: str) -> StreamTable:
    return StreamTable(
        spark, f"{output_dir}/ad_users", schemas.AD_USERS, keys=schemas.AD_USERS.names
    )


def user_snapshot(
    dir_entries: DataFrame,
    tables: Tables,
    output_dir: str,
    settings: SyncSettings = EXAMPLE,
) -> StreamJob:
    """Upsert streamed users into a stored copy of ``tables.ad_users``, matching logins case-insensitively.

    A streamed user replaces initial rows with the same login but never another streamed row, so arrival
    order does not matter. Each batch writes only its own rows; ``read_user_snapshot`` filters out the
    replaced initial rows at read time. The top-level OUs come from ``tables.dir_entries``.
    """
    spark = dir_entries.sparkSession
    snapshot = _get_arrived_users_table(spark, output_dir)
    files.publish(spark, f"{output_dir}/starting_users", tables.ad_users.write.parquet)
    top_ous_df = materialize(
        directory.get_top_level_ous(
            directory.flatten_entries(tables.dir_entries), settings
        )
    )

    def upsert_users(batch_name: str, entries_df: DataFrame) -> None:
        users_df = directory.get_users_under_ous(entries_df, top_ous_df, settings).drop(
            "dn"
        )
        snapshot.append(batch_name, users_df.where(F.col("san") != ""))

    writer = build_batch_writer(
        directory.flatten_entries(dir_entries), output_dir, upsert_users
    )
    return StreamJob([writer], lambda: read_user_snapshot(spark, output_dir))


def read_user_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot written by ``user_snapshot``. Safe to call while the job is running."""
    streamed_df = _get_arrived_users_table(spark, output_dir).read()
    initial_df = files.read_table(
        spark, f"{output_dir}/starting_users", schemas.AD_USERS
    )
    login_key = F.lower("san").alias("login")
    return streamed_df.union(
        anti_join(
            initial_df.select("*", login_key), streamed_df.select(login_key), "login"
        ).drop("login")
    )
