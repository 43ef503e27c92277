"""Row-level predicates for the ``employees`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_active(as_of_date: date) -> Column:
    """Check whether the employment is active on ``as_of_date``. Never returns null.

    An open-ended employment is always active, even before its hire date, so that accounts and groups
    are ready on the first day. Otherwise it is active from the hire date to the leave date, inclusive.
    """
    hire_date = F.col("recept_date")
    leave_date = F.col("leave_date")
    return leave_date.isNull() | (
        hire_date.isNotNull() & (hire_date <= as_of_date) & (leave_date >= as_of_date)
    )


def has_valid_dates() -> Column:
    """Check that the employment has a hire date and does not end before it. Never returns null."""
    hire_date = F.col("recept_date")
    leave_date = F.col("leave_date")
    return hire_date.isNotNull() & (leave_date.isNull() | (leave_date >= hire_date))
