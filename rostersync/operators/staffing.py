"""Employment history analysis: membership periods, monthly headcount, transfers and membership forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions.employment import has_valid_dates
from rostersync.operators import hr, membership
from rostersync.operators.changes import ADD_VALUE, DELETE_VALUE
from rostersync.operators.numbering import add_row_number
from rostersync.operators.spans import merge_spans
from rostersync.settings import SyncSettings
from rostersync.sources.tables import Tables

# End value for open-ended periods, in days since the Unix epoch. Greater than any real date.
_OPEN_END_SENTINEL = 2**31 - 1


def compute_membership_periods(employees: DataFrame) -> DataFrame:
    """Return continuous membership periods per person and unit; ``last_day`` is null if open-ended."""
    valid_employments = employees.where(
        F.col("person_id").isNotNull() & has_valid_dates()
    ).distinct()
    spans = hr.unpivot_employments(valid_employments).withColumns(
        {
            "first": F.unix_date("recept_date"),
            "last": F.coalesce(F.unix_date("leave_date"), F.lit(_OPEN_END_SENTINEL)),
        }
    )
    return merge_spans(spans, ["person_id", "kind", "id"]).select(
        "kind",
        F.col("id").alias("unit_id"),
        "person_id",
        F.date_from_unix_date("first").alias("first_day"),
        F.date_from_unix_date(F.nullif("last", F.lit(_OPEN_END_SENTINEL))).alias(
            "last_day"
        ),
        F.col("spans").alias("employments"),
    )


def _to_month_index(date_col: Column) -> Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def compute_monthly_headcount(
    employees: DataFrame, cutoff_date: date, num_months: int
) -> DataFrame:
    """Count month-end staff, joiners and leavers per unit for the ``num_months`` full months before ``cutoff_date``.

    To limit shuffle size, each period emits an entry and an exit event instead of one row per month.
    """
    last_month = cutoff_date.year * 12 + cutoff_date.month - 2
    baseline_month = last_month - num_months
    spans = hr.unpivot_employments(
        employees.where(F.col("person_id").isNotNull() & has_valid_dates())
    ).withColumns(
        {
            "first": F.greatest(
                _to_month_index(F.col("recept_date")), F.lit(baseline_month)
            ),
            "last": F.least(
                _to_month_index(F.date_add("leave_date", 1)) - 1, F.lit(last_month)
            ),
        }
    )
    periods = merge_spans(
        spans.where(F.col("first") <= F.col("last")), ["person_id", "kind", "id"]
    )
    events = (
        periods.select(
            "kind",
            "id",
            F.posexplode(F.array("first", F.col("last") + 1)).alias("is_exit", "month"),
        )
        .where(F.col("month") <= last_month)
        .groupBy("kind", "id", "month")
        .agg(
            F.sum(1 - F.col("is_exit")).alias("joined"),
            F.sum("is_exit").alias("departed"),
        )
    )

    unit_window = Window.partitionBy("kind", "id").orderBy("month")
    headcounts = events.withColumns(
        {
            "staff": F.sum(F.col("joined") - F.col("departed")).over(unit_window),
            "until": F.lead("month", default=last_month + 1).over(unit_window) - 1,
        }
    )
    report_month = F.col("shown")
    is_event_month = F.col("shown") == F.col("month")
    return (
        headcounts.withColumn("shown", F.explode(F.sequence("month", "until")))
        .where(
            (report_month > baseline_month) & (is_event_month | (F.col("staff") > 0))
        )
        .select(
            "kind",
            F.col("id").alias("unit_id"),
            F.last_day(
                F.make_date(
                    F.floor(report_month / 12).cast("int"),
                    report_month % 12 + 1,
                    F.lit(1),
                )
            ).alias("month_end"),
            "staff",
            *(
                F.when(is_event_month, F.col(name)).otherwise(0).alias(name)
                for name in ("joined", "departed")
            ),
        )
    )


def find_transfers(
    employees: DataFrame, settings: SyncSettings, max_gap_days: int = 31
) -> DataFrame:
    """Find department transfers, where the next employment starts within ``max_gap_days`` after the last one ends.

    Consecutive rows are paired by a self-join on row number instead of a window, to tolerate skewed person ids.
    """
    department = F.col("current_department_id")
    has_active_department = department.isNotNull() & ~department.isin(
        *settings.archive_departments
    )
    # Deduplicate rows that differ only in post: they are adjacent within one department and yield no transfer.
    employments = (
        employees.where(
            F.col("person_id").isNotNull() & has_active_department & has_valid_dates()
        )
        .select(
            "person_id", "recept_date", "leave_date", department.alias("department")
        )
        .distinct()
    )
    employments = add_row_number(
        employments,
        ["person_id", "recept_date", F.asc_nulls_last("leave_date"), "department"],
        "place",
    )
    previous_employments = employments.select(
        (F.col("place") + 1).alias("place"),
        "person_id",
        F.col("leave_date").alias("left_on"),
        F.col("department").alias("from_department"),
    )
    next_employments = employments.select(
        "place",
        "person_id",
        F.col("recept_date").alias("started_on"),
        F.col("department").alias("to_department"),
    )
    return (
        previous_employments.join(next_employments, ["place", "person_id"])
        .where(F.col("from_department") != F.col("to_department"))
        .where(F.datediff("started_on", "left_on").between(0, max_gap_days))
        .select(
            "person_id", "left_on", "started_on", "from_department", "to_department"
        )
        .distinct()
    )


def membership_forecast(
    tables: Tables, settings: SyncSettings, horizon_days: int
) -> DataFrame:
    """Forecast member additions and removals from hire and leave dates in the ``horizon_days`` after the run date."""
    run_date = settings.run_date
    end_date = settings.run_date + timedelta(days=horizon_days)
    hire_date = F.col("recept_date")
    leave_date = F.col("leave_date")
    is_active_in_range = leave_date.isNull() | (
        has_valid_dates() & (hire_date <= end_date) & (leave_date >= run_date)
    )
    staff = hr.unpivot_employments(tables.employees.where(is_active_in_range)).select(
        "kind",
        "id",
        "person_id",
        F.when(leave_date.isNull(), 0)
        .otherwise(F.greatest(F.datediff(hire_date, F.lit(run_date)), F.lit(0)))
        .alias("first"),
        F.least(F.datediff(leave_date, F.lit(run_date)), F.lit(horizon_days)).alias(
            "last"
        ),
    )
    accounts = membership.get_member_accounts(tables)
    units = membership.get_group_units(tables, settings)
    spans = membership.map_staff_to_members(staff.distinct(), accounts, units)
    events = F.create_map(
        F.lit(ADD_VALUE), "first", F.lit(DELETE_VALUE), F.col("last") + 1
    )
    return (
        merge_spans(spans, ["member_dn", "group_dn"])
        .select("group_dn", "member_dn", F.explode(events).alias("op", "day"))
        .where(F.col("day").between(1, horizon_days))
        .select(
            F.date_add(F.lit(run_date), "day").alias("change_date"),
            "group_dn",
            "member_dn",
            "op",
        )
    )


def estimate_tenure_quantiles(
    employees: DataFrame, cutoff_date: date, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile tenure of ended employments, per post and overall.

    The overall row has a null ``post_id``. The rank error of each estimate is at most n / ``accuracy``.
    """
    ended_employments = employees.where(
        F.col("current_post_id").isNotNull()
        & has_valid_dates()
        & (F.col("leave_date") < cutoff_date)
    )
    tenure_days = F.datediff("leave_date", "recept_date") + 1
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    aggregations = (
        F.count("*").alias("employments"),
        F.percentile_approx(tenure_days, list(quantiles.values()), accuracy).alias(
            "days"
        ),
    )
    post_stats = ended_employments.groupBy(
        F.col("current_post_id").alias("post_id")
    ).agg(*aggregations)
    return post_stats.unionByName(
        ended_employments.agg(*aggregations), allowMissingColumns=True
    ).select(
        "post_id",
        "employments",
        *(F.get("days", index).alias(name) for index, name in enumerate(quantiles)),
    )
