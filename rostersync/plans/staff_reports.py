"""Reports on employments over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersync.operators import staffing
from rostersync.settings import EXAMPLE, SyncSettings
from rostersync.sources.tables import Tables


def membership_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each person's continuous membership periods in each department and post.

    Overlapping or adjacent employments are merged into one period. ``last_day`` is null for
    open-ended periods.
    """
    return staffing.compute_membership_periods(Tables.at(spark, input_dir).employees)


def membership_forecast(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    days: int = 90,
) -> DataFrame:
    """Who will join or leave each group in the coming days by dates alone, with no new HR input.

    One row per ``change_date``, group and member. A member is removed on the day after their last,
    unless another employment keeps them in.
    """
    return staffing.membership_forecast(Tables.at(spark, input_dir), settings, days)


def monthly_unit_staff(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    months: int = 60,
) -> DataFrame:
    """Return month-end headcount, joiners and leavers per department and post for months before the run month.

    Unlike the sync, this counts a person only from their hire date. ``joined`` and ``departed`` are relative
    to the previous month end. Months in which all three counts are zero are omitted.
    """
    return staffing.compute_monthly_headcount(
        Tables.at(spark, input_dir).employees, settings.run_date, months
    )


def staff_transfers(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Find transfers between departments, which should prompt an access review.

    A transfer occurs when a person's next employment starts in another department within 31 days of the
    previous one ending. Overlapping employments (second jobs) and the archive department are excluded.
    """
    return staffing.find_transfers(Tables.at(spark, input_dir).employees, settings)


def approx_tenure_quantiles(
    spark: SparkSession, input_dir: str, settings: SyncSettings = EXAMPLE
) -> DataFrame:
    """Estimate tenure quantiles per post to help choose account expiry dates.

    Covers employments that ended before the run date. Returns one row per post with the median, 90th and
    99th percentiles in days, plus an overall row with a null post.
    """
    return staffing.estimate_tenure_quantiles(
        Tables.at(spark, input_dir).employees, settings.run_date
    )
