"""Streaming metrics for monthly hires and pending accounts.

Both are streaming aggregations in update mode: Spark keeps the totals in its state store, and each
micro-batch upserts only the rows that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from rostersync.functions.employment import is_active
from rostersync.operators.joins import union_all
from rostersync.settings import EXAMPLE, SyncSettings
from rostersync.sources import schemas
from rostersync.sources.stored import StreamTable
from rostersync.sources.tables import Tables
from rostersync.streaming.job import (
    StreamJob,
    deduplicate_stream,
    join_static_table,
    build_batch_writer,
)

_COUNTS_SCHEMA = schemas.columns(
    "department_id hire_month hires eligible_hires fixed_term",
    hire_month=DateType(),
    hires=LongType(),
    eligible_hires=LongType(),
    fixed_term=LongType(),
)
_STATUS_SCHEMA = schemas.columns(
    "person_id first_hired san status", first_hired=DateType()
)


def _get_counts_table(spark: SparkSession, output_dir: str) -> StreamTable:
    return StreamTable(
        spark,
        f"{output_dir}/counts",
        _COUNTS_SCHEMA,
        keys=["department_id", "hire_month"],
    )


def _get_status_table(spark: SparkSession, output_dir: str) -> StreamTable:
    return StreamTable(
        spark, f"{output_dir}/status", _STATUS_SCHEMA, keys=["person_id"]
    )


def flag_eligible(employees: DataFrame, eligible_posts: DataFrame) -> DataFrame:
    """Add an ``eligible`` column to an employment stream, indicating whether the post qualifies for an account."""
    posts_df = eligible_posts.distinct().select(
        F.col("id").alias("current_post_id"), F.lit(True).alias("eligible")
    )
    return join_static_table(employees, posts_df, ["current_post_id"], "left").fillna(
        {"eligible": False}
    )


def filter_qualifying_employments(
    employees: DataFrame, tables: Tables, settings: SyncSettings
) -> DataFrame:
    """Filter a stream to active employments that have a person ID and an account-eligible post."""
    active_df = employees.where(
        is_active(settings.run_date) & F.col("person_id").isNotNull()
    )
    return flag_eligible(active_df, tables.eligible_posts).where("eligible")


def monthly_hires(employees: DataFrame, tables: Tables, output_dir: str) -> StreamJob:
    """Maintain ``counts`` of distinct hires per department and month, including arbitrarily late data.

    Rows without a hire date go to ``quarantine``. The state store retains every distinct employment.
    """
    spark = employees.sparkSession
    has_hire_date = F.col("recept_date").isNotNull()
    hires_df = (
        flag_eligible(
            deduplicate_stream(employees.where(has_hire_date)), tables.eligible_posts
        )
        .groupBy(
            F.col("current_department_id").alias("department_id"),
            F.trunc("recept_date", "month").alias("hire_month"),
        )
        .agg(
            F.count("*").alias("hires"),
            F.count_if("eligible").alias("eligible_hires"),
            F.count("leave_date").alias("fixed_term"),
        )
    )
    quarantine_writer = (
        employees.where(~has_hire_date)
        .writeStream.format("parquet")
        .options(
            path=f"{output_dir}/quarantine",
            checkpointLocation=f"{output_dir}/quarantine_checkpoint",
        )
    )
    counts_writer = build_batch_writer(
        hires_df, output_dir, _get_counts_table(spark, output_dir).append
    ).outputMode("update")
    return StreamJob(
        [counts_writer, quarantine_writer],
        lambda: read_monthly_hires(spark, output_dir),
    )


def read_monthly_hires(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current counts written by ``monthly_hires``. Safe to call while the job is running."""
    return _get_counts_table(spark, output_dir).read()


def pending_accounts(
    employees: DataFrame,
    person_san: DataFrame,
    tables: Tables,
    output_dir: str,
    settings: SyncSettings = EXAMPLE,
) -> StreamJob:
    """Maintain the provisioning ``status`` of everyone who needs an account, from employment and login streams.

    The streams are unioned and aggregated, which keeps one state row per person. A stream-stream
    join without a time bound would retain every row from both sides.
    """
    spark = employees.sparkSession
    status_df = (
        union_all(
            filter_qualifying_employments(employees, tables, settings).select(
                "person_id", "recept_date", "eligible"
            ),
            person_san,
        )
        .groupBy("person_id")
        .agg(
            F.min("recept_date").alias("first_hired"),
            F.min("san").alias("san"),
            F.bool_or("eligible").alias("needs_account"),
        )
        .where("needs_account")
        .drop("needs_account")
        .withColumn(
            "status", F.when(F.isnull("san"), "pending").otherwise("provisioned")
        )
    )
    writer = build_batch_writer(
        status_df, output_dir, _get_status_table(spark, output_dir).append
    ).outputMode("update")
    return StreamJob([writer], lambda: read_pending_accounts(spark, output_dir))


def read_pending_accounts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current statuses written by ``pending_accounts``. Safe to call while the job is running."""
    return _get_status_table(spark, output_dir).read()
