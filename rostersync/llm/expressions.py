"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def split_words(text: Column) -> Column:
    """Split the text into words. Returns an empty array for null."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"{WORD_CHARACTER}+"), 0
    )


def normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim the text. Returns an empty string for null."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression captured by a lambda for every array element, which would take
    quadratic time on a long text.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
