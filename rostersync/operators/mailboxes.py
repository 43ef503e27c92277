"""Assign email addresses to accounts that need a mailbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions import attributes, names
from rostersync.functions.spelling import name_words
from rostersync.operators import naming
from rostersync.operators.joins import skew_join
from rostersync.settings import SyncSettings

# The address base used when no part of the holder's name can be transliterated to Latin letters.
FALLBACK_NAME = "user"


def build_address_base(full_name_column: str) -> Column:
    """Initial and surname in ASCII letters: ``Щукина Юлия Олеговна`` gives ``y.shchukina``."""
    ascii_name = F.regexp_replace(
        F.array_join(name_words(full_name_column), " "), "[^a-z ]", ""
    )
    words = F.regexp_extract_all(ascii_name, F.lit("[a-z]+"), 0)
    base = F.concat_ws(".", F.left(F.get(words, 1), F.lit(1)), F.get(words, 0))
    return F.coalesce(F.nullif(base, F.lit("")), F.lit(FALLBACK_NAME))


def _get_used_local_parts(dir_entries: DataFrame, realm: str) -> DataFrame:
    """Return the local part of every address in the realm, including secondary and group addresses."""
    domain = f"@{realm.lower()}"
    addresses = dir_entries.select(
        F.explode(attributes.values("mail")).alias("address")
    )
    local_part = F.left("address", F.length("address") - len(domain))
    return addresses.where(F.lower("address").endswith(domain)).select(
        local_part.alias("local_part")
    )


def assign_addresses(
    backlog: DataFrame,
    persons: DataFrame,
    dir_entries: DataFrame,
    settings: SyncSettings,
) -> DataFrame:
    """Return ``dn``, ``person_id`` and an unused ``mail`` address for each backlog account that needs a mailbox.

    Accounts with the same address base are numbered in DN order, after the highest suffix in the directory.
    """
    pending = backlog.where("needs_mailbox").select(
        F.col("dn").alias("id"), "person_id"
    )
    holders = skew_join(
        pending, persons.withColumnRenamed("id", "person_id"), "person_id", "left"
    )
    max_suffixes = naming.get_max_suffixes(
        _get_used_local_parts(dir_entries, settings.realm), "local_part"
    )
    with_base = holders.select(
        "id", "person_id", build_address_base("description").alias("base")
    )
    address = F.concat(
        names.with_numeric_suffix("base", F.col("number")), F.lit(f"@{settings.realm}")
    )
    numbered = naming.with_next_numbers(with_base, "base", max_suffixes)
    return numbered.select(F.col("id").alias("dn"), "person_id", address.alias("mail"))
