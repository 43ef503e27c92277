"""Generate common names and logins for new accounts using the count-based or collision-free naming rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions import digits, names, text
from rostersync.operators.joins import skew_join
from rostersync.operators.numbering import add_row_number_by_key


def name_parts(persons: DataFrame) -> DataFrame:
    """Return the ``id``, ``display_name``, ``sn``, ``given_name`` and ``login_base`` of each person."""
    return persons.select(
        "id",
        names.display_name("description").alias("display_name"),
        names.surname("description").alias("sn"),
        names.given_name("description").alias("given_name"),
        names.login_base("description").alias("login_base"),
    )


def count_existing_names(ad_users: DataFrame, column: str) -> DataFrame:
    """Count accounts (``namesakes``) per lowercase value of ``column`` (``name_key``)."""
    return ad_users.groupBy(F.lower(column).alias("name_key")).agg(
        F.count("*").alias("namesakes")
    )


def _with_suffix(
    people: DataFrame,
    name_counts: DataFrame,
    join_key: Column,
    base_col: str,
    output_col: str,
) -> DataFrame:
    joined = skew_join(
        people.withColumn("name_key", F.lower(join_key)),
        name_counts,
        "name_key",
        "left",
    )
    return joined.select(
        *people.columns,
        F.concat(base_col, names.count_suffix(F.col("namesakes"))).alias(output_col),
    )


def with_counted_cn(people: DataFrame, ad_users: DataFrame) -> DataFrame:
    """Add ``cn``: the display name plus a suffix based on the number of existing accounts with that name.

    The join key drops the name's first space or digit, but existing names keep theirs, so
    multi-word names fail to match their duplicates. Directories populated under this rule
    depend on that behaviour; ``with_unique_names`` does not have this flaw.
    """
    join_key = F.regexp_replace("display_name", r"^([^ 0-9]*+)[ 0-9]", "$1")
    return _with_suffix(
        people, count_existing_names(ad_users, "uname"), join_key, "display_name", "cn"
    )


def with_counted_login(people: DataFrame, ad_users: DataFrame) -> DataFrame:
    """Add ``san``: the login base plus a suffix based on the number of accounts with exactly that login.

    Other rows in the same batch are not counted, so people with the same name get duplicate logins.
    """
    return _with_suffix(
        people,
        count_existing_names(ad_users, "san"),
        F.col("login_base"),
        "login_base",
        "san",
    )


def with_counted_names(people: DataFrame, ad_users: DataFrame) -> DataFrame:
    """Add ``cn`` and ``san`` to parsed name parts using the count-based rule."""
    return with_counted_login(with_counted_cn(people, ad_users), ad_users)


def build_stem_key(column: str) -> Column:
    """Return the lowercase stem used as the grouping key when numbering names."""
    return F.lower(text.stem(column))


def get_max_suffixes(existing_names: DataFrame, column: str) -> DataFrame:
    """Return the ``highest`` numeric suffix in use, as a digit string, for each name ``stem`` in ``column``."""
    suffixes = existing_names.select(
        build_stem_key(column).alias("stem"),
        names.numeric_suffix(column).alias("number"),
    )
    return suffixes.groupBy("stem").agg(
        digits.numeric_max(F.col("number")).alias("highest")
    )


def with_next_numbers(
    people: DataFrame, base_col: str, max_suffixes: DataFrame
) -> DataFrame:
    """Add ``stem`` and ``number`` (a digit string), incrementing from the stem's highest suffix in ``id`` order.

    Gaps below the highest suffix are never filled, so a deleted login is not reused.
    """
    ranked = add_row_number_by_key(
        people.withColumn("stem", build_stem_key(base_col)), ["stem"], ["id"], "place"
    )
    next_number = digits.add(F.coalesce("highest", F.lit("0")), F.col("place"))
    return skew_join(ranked, max_suffixes, "stem", "left").select(
        *people.columns, "stem", next_number.alias("number")
    )


def with_unique_names(people: DataFrame, ad_users: DataFrame) -> DataFrame:
    """Add a ``cn`` and a ``san`` that are case-insensitively unique across the batch and existing accounts.

    Every row must have a name.
    """
    for base_col, existing_col, output_col in (
        ("display_name", "uname", "cn"),
        ("login_base", "san", "san"),
    ):
        numbered = with_next_numbers(
            people, base_col, get_max_suffixes(ad_users, existing_col)
        )
        people = numbered.select(
            *people.columns,
            names.with_numeric_suffix(base_col, F.col("number")).alias(output_col),
        )
    return people
