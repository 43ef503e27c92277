"""Helpers for labelling rows with the named conditions they match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_labels(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true for the row."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
