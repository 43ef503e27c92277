"""Name quality reports: login collisions, directory constraint violations and likely typos."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions import names, text
from rostersync.functions.checks import matching_labels
from rostersync.operators import hr, naming
from rostersync.operators.joins import flag_matching, skew_join
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize

# Active Directory's limits on sAMAccountName and cn.
MAX_LOGIN_LENGTH = 20
MAX_CN_LENGTH = 64
_FORBIDDEN_IN_LOGIN = r'["/\\\[\]:;|=,+*?<>\x00-\x1f]'

_CHUNK_SIZE = 64


def find_login_collisions(tables: Tables) -> DataFrame:
    """Find login bases shared by multiple persons, with counts of the accounts already using them."""
    people = flag_matching(
        tables.persons,
        tables.person_san.withColumnRenamed("person_id", "id"),
        "id",
        "mapped",
    )
    collisions = (
        people.where(~text.is_blank("description"))
        .groupBy(F.lower(names.login_base("description")).alias("base"))
        .agg(
            F.count("*").alias("person_count"),
            F.count_distinct(F.lower(names.display_name("description"))).alias(
                "name_count"
            ),
            F.count_if(~F.col("mapped")).alias("unmapped_count"),
        )
        .where(F.col("person_count") > 1)
    )
    # A base may itself end in a digit, so count each login under every possible base/numeric suffix split.
    suffix_length = F.col("cut")
    account_count = F.col("namesakes")
    existing_counts = (
        naming.count_existing_names(tables.ad_users, "san")
        .withColumn(
            "cut",
            F.explode(F.sequence(F.lit(0), F.length(text.trailing_digits("name_key")))),
        )
        .groupBy(F.left("name_key", F.length("name_key") - suffix_length).alias("base"))
        .agg(
            F.sum(F.when(suffix_length == 0, account_count)).alias("exact_accounts"),
            F.sum(F.when(suffix_length > 0, account_count)).alias("numbered_accounts"),
        )
    )
    return collisions.join(existing_counts, "base", "left").fillna(0)


def find_rule_violations(new_accounts: DataFrame) -> DataFrame:
    """Return one row per proposed account and violated rule: ``id``, ``rule_name`` and the invalid ``val``."""
    login, cn = F.col("san"), F.col("cn")
    login_violations = matching_labels(
        login_too_long=F.length(login) > MAX_LOGIN_LENGTH,
        login_bad_character=login.rlike(_FORBIDDEN_IN_LOGIN),
        login_ends_with_dot=login.endswith("."),
    )
    cn_violations = matching_labels(
        cn_too_long=F.length(cn) > MAX_CN_LENGTH, suffix_overflow=cn.endswith("#")
    )
    return (
        new_accounts.where(~text.is_blank("display_name"))
        .select(
            "id",
            F.stack(F.lit(2), login, login_violations, cn, cn_violations).alias(
                "val", "broken"
            ),
        )
        .select("id", F.explode("broken").alias("rule_name"), "val")
    )


def find_frequent_surnames(persons: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find surnames with a frequency of roughly ``min_share`` or more, in one pass with a fixed-size sketch.

    The count error is less than ``0.25 * min_share`` of the total, so a cutoff of ``0.75 * min_share``
    includes every surname that reaches ``min_share`` and none below ``0.5 * min_share``.
    """
    surname = F.lower(names.surname("description"))
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    sketch = persons.where(~text.is_blank("description")).agg(
        F.call_function(
            "approx_top_k", surname, F.lit(top_k), F.lit(max_items_tracked)
        ).alias("top"),
        F.count("*").alias("total_persons"),
    )
    estimates = sketch.select(
        F.inline("top").alias("surname", "approx_count"), "total_persons"
    )
    return estimates.where(
        F.col("approx_count") >= 0.75 * min_share * F.col("total_persons")
    )


def find_near_duplicates(persons: DataFrame) -> DataFrame:
    """Find all pairs of names with an edit distance of 1, ignoring case and spaces.

    Two names differ by a substitution if deleting the same position from both gives the same string,
    and by an insertion if deleting a character from one gives the other. Joining on these deletion
    variants matches only true near-duplicates, however many names share a prefix or suffix.
    """
    distinct_names = materialize(
        persons.where(~text.is_blank("description"))
        .groupBy(text.normalise_name("description").alias("name"))
        .agg(F.min("id").alias("id"), F.count("*").alias("persons"))
    )

    def add_suffix(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
        return df.toDF(
            *(
                column if column in join_keys else f"{column}_{suffix}"
                for column in df.columns
            )
        )

    # Force a sort-merge join: Spark estimates an exploded table's size from its source and could broadcast it.
    variants = generate_deletion_variants(distinct_names).hint("merge")
    is_single_edit = (F.col("deleted_a") == F.col("deleted_b")) | (
        F.least("deleted_a", "deleted_b") == 0
    )
    candidates = (
        add_suffix(variants, "a", "variant")
        .join(add_suffix(variants, "b", "variant"), "variant")
        .where(is_single_edit & (F.col("id_a") != F.col("id_b")))
        .select("id_a", "id_b")
        .distinct()
    )
    name_pairs = skew_join(
        skew_join(candidates, add_suffix(distinct_names, "a"), "id_a"),
        add_suffix(distinct_names, "b"),
        "id_b",
    )
    matches = name_pairs.where(
        (F.col("name_a") < F.col("name_b"))
        & (F.levenshtein("name_a", "name_b", 1) == 1)
    )
    return matches.select("name_a", "name_b", "id_a", "id_b", "persons_a", "persons_b")


def generate_deletion_variants(distinct_names: DataFrame) -> DataFrame:
    """Generate a hash (``variant``) for each single-character deletion of each ``name``.

    Rows also carry the ``id`` and the ``deleted`` position within a chunk, where 0 means no deletion.
    Names are split into chunks so the surrounding text is hashed once per chunk instead of once per
    character. This avoids quadratic cost on very long values, such as a pasted page of text.
    """
    name = F.col("name")
    start = F.col("start")
    deleted_pos = F.col("deleted")
    prefix = F.left(name, start - 1)
    chunk_starts = F.sequence(F.lit(1), F.length(name) + 1, F.lit(_CHUNK_SIZE))
    chunks = distinct_names.withColumn("start", F.explode(chunk_starts)).select(
        "id",
        F.substr(name, start, F.lit(_CHUNK_SIZE)).alias("chunk"),
        F.xxhash64(prefix, F.substr(name, start + _CHUNK_SIZE)).alias("around"),
        F.xxhash64(prefix, F.substr(name, start + _CHUNK_SIZE - 1)).alias(
            "around_shorter"
        ),
    )
    edited_chunk = F.concat(
        F.left("chunk", deleted_pos - 1), F.substr("chunk", deleted_pos + 1)
    )
    original_hash = F.xxhash64(
        "around_shorter", F.left("chunk", F.lit(_CHUNK_SIZE - 1))
    )
    return chunks.withColumn(
        "deleted", F.explode(F.sequence(F.lit(0), F.length("chunk")))
    ).select(
        F.when(deleted_pos == 0, original_hash)
        .otherwise(F.xxhash64("around", edited_chunk))
        .alias("variant"),
        "deleted",
        "id",
    )


def find_name_drift(tables: Tables) -> DataFrame:
    """Find accounts whose display name differs from the person's HR name, ignoring case and spaces."""
    persons = tables.persons.where(~text.is_blank("description")).withColumnRenamed(
        "id", "person_id"
    )
    accounts = skew_join(hr.get_person_accounts(tables), persons, "person_id")
    return accounts.where(text.names_differ("description", "display_name")).select(
        "person_id",
        F.col("distinguished_name").alias("dn"),
        F.col("display_name").alias("old_name"),
        names.display_name("description").alias("new_name"),
        names.surname("description").alias("new_sn"),
        (F.lower(names.surname("description")) != F.lower("sn")).alias(
            "surname_changed"
        ),
    )
