"""Arbitrary-precision arithmetic on digit strings, since a name's numeric suffix can overflow any numeric type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of low-order digits that fit in a bigint with room for a carry.
_LOW_DIGITS = 18


def strip_leading_zeros(number: Column) -> Column:
    """Strip leading zeros to produce the canonical form used by the other functions in this module."""
    return F.regexp_replace(number, "^0+(?=.)", "")


def numeric_max(number: Column) -> Column:
    """Aggregate digit strings to their numeric maximum."""
    return F.max(F.struct(F.length(number), number.alias("digits")))["digits"]


def add(number: Column, increment: Column) -> Column:
    """Add an integer of at most 18 digits to a digit string."""
    low_sum = F.right(number, F.lit(_LOW_DIGITS)).cast("bigint") + increment
    high_digits = F.concat(F.lit("0"), F.left(number, F.length(number) - _LOW_DIGITS))
    prefix = F.rtrim(high_digits, F.lit("9"))
    incremented_digit = F.translate(F.right(prefix, F.lit(1)), "012345678", "123456789")
    high_with_carry = F.rpad(
        F.concat(F.left(prefix, F.length(prefix) - 1), incremented_digit),
        F.length(high_digits),
        "0",
    )
    low_digits = F.lpad((low_sum % 10**_LOW_DIGITS).cast("string"), _LOW_DIGITS, "0")
    return strip_leading_zeros(
        F.concat(
            F.when(low_sum < 10**_LOW_DIGITS, high_digits).otherwise(high_with_carry),
            low_digits,
        )
    )


def to_bigint(number: Column) -> Column:
    """Cast a digit string to bigint, failing the job on overflow regardless of ANSI mode."""
    return F.coalesce(
        number.try_cast("bigint"),
        F.raise_error(F.concat(number, F.lit(" is too great for a bigint"))),
    )
