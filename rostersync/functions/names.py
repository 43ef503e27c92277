"""Parse surname-first full names and derive account names from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostersync.functions import digits
from rostersync.functions.text import ColumnOrName, stem, trailing_digits

_LOGIN_PARTS_PATTERN = (
    r"(?s)^(?<surname>[^ ]++) ++(?<initial>[^ ])"
    r"(?:[^ ]*+ ++(?<third>[^ ]).*"  # three or more words: the initial of the third word
    r"|[^ ]*?(?<last>[^ ]?))\z"  # two words: the last character of the second word, if it has more than one
)


def display_name(full_name: ColumnOrName) -> Column:
    """Return the full name with leading and trailing spaces trimmed."""
    return F.trim(full_name)


def surname(full_name: ColumnOrName) -> Column:
    """Return the first word of the full name."""
    return F.substring_index(F.trim(full_name), " ", 1)


def given_name(full_name: ColumnOrName) -> Column:
    """Return everything after the first word, including any patronymic, or the whole name if it is a single word."""
    name = F.trim(full_name)
    return F.ltrim(F.substr(name, F.instr(name, " ") + 1))


def login_base(full_name: ColumnOrName) -> Column:
    """Build the login without a numeric suffix: ``Lee Ann Mei`` becomes ``LeeAM`` and ``Lee Ann`` becomes ``LeeAn``."""
    return F.regexp_replace(
        F.trim(full_name), _LOGIN_PARTS_PATTERN, "${surname}${initial}${third}${last}"
    )


def count_suffix(collision_count: Column) -> Column:
    """Return the suffix for a name collision count: empty for 0, ``2`` to ``9`` for 1 to 8, then ``#``."""
    return (
        F.when(collision_count >= 9, "#")
        .when(collision_count >= 1, (collision_count + 1).cast("string"))
        .otherwise("")
    )


def numeric_suffix(name: ColumnOrName) -> Column:
    """Return a name's numeric suffix as a digit string of any length, or ``1`` if it has none."""
    return digits.strip_leading_zeros(
        F.coalesce(F.nullif(trailing_digits(name), F.lit("")), F.lit("1"))
    )


def with_numeric_suffix(base: ColumnOrName, number: Column) -> Column:
    """Replace any trailing digits of ``base`` with ``number``, omitting the suffix when it is 1."""
    return F.concat(stem(base), F.when(number == "1", "").otherwise(number))
