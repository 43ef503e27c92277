"""Exact set-similarity comparison of group memberships, without cross joining groups or members."""

from __future__ import annotations

import itertools
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators import membership
from rostersync.operators.joins import skew_join
from rostersync.operators.numbering import add_row_number_by_key
from rostersync.operators.short_keys import HashKeys
from rostersync.sources.workspace import materialize

# Members of at least this many groups are hot keys, joined on only when correctness requires it.
_COMMON_THRESHOLD = 100


def _materialize_distinct_pairs(group_members: DataFrame) -> DataFrame:
    """Materialize the distinct lowercase group-member pairs for reuse across multiple passes."""
    return materialize(membership.member_pairs(group_members).distinct())


def find_identical_sets(
    pairs: DataFrame, owner_col: str, element_col: str, min_size: int = 1
) -> DataFrame:
    """Group owners of at least ``min_size`` elements into equivalence classes of identical sets.

    ``pairs`` must be distinct. Returns ``owner_col``, ``set_size``, and the class's minimum owner
    (``first_owner``) and owner count (``owners``). Sets are grouped by an XOR of element hashes, which
    supports partial aggregation, so no set is ever collected. Sets of the same size are equal if and
    only if their union also has that size. If a class fails this check, there was a hash collision
    and the grouping is retried with another seed.
    """
    for seed in itertools.count(step=2):
        hashes = (
            F.bit_xor(F.xxhash64(F.lit(seed + n), element_col)).alias(f"hash{n}")
            for n in range(2)
        )
        fingerprints = (
            pairs.groupBy(owner_col)
            .agg(F.count("*").alias("set_size"), *hashes)
            .where(F.col("set_size") >= min_size)
        )
        key_cols = ["set_size", "hash0", "hash1"]
        classes = fingerprints.groupBy(*key_cols).agg(
            F.min(owner_col).alias("first_owner"), F.count("*").alias("owners")
        )
        owner_classes = materialize(
            skew_join(fingerprints, classes, key_cols).select(
                owner_col, "first_owner", "owners", "set_size"
            )
        )

        pairs_to_verify = skew_join(
            pairs, owner_classes.where(F.col("owners") > 1), owner_col
        )
        union_sizes = pairs_to_verify.groupBy("first_owner", "set_size").agg(
            F.count_distinct(element_col).alias("union_size")
        )
        if union_sizes.where(F.col("union_size") != F.col("set_size")).isEmpty():
            return owner_classes


def find_identical_groups(group_members: DataFrame, min_size: int = 2) -> DataFrame:
    """Find groups with identical member sets, with the minimum group DN and group count for each set."""
    group_classes = find_identical_sets(
        _materialize_distinct_pairs(group_members), "group_dn", "member_dn", min_size
    )
    return group_classes.where(F.col("owners") > 1).toDF(
        "group_dn", "first_group", "group_count", "member_count"
    )


def similar_groups(
    group_members: DataFrame, threshold: Fraction = Fraction(4, 5), min_size: int = 5
) -> DataFrame:
    """Find all group pairs with a Jaccard similarity of at least ``threshold``, with their ``shared_members`` count.

    Identical groups are deduplicated to one representative for the search and expanded again in the
    result. The search shuffles the pairs several times, so it uses hash keys instead of DNs.
    """
    dn_pairs = membership.member_pairs(group_members)
    hash_keys = HashKeys.covering(dn_pairs, *dn_pairs.columns)
    pairs = materialize(hash_keys.shorten(dn_pairs, *dn_pairs.columns).distinct())
    group_classes = find_identical_sets(pairs, "group_dn", "member_dn", min_size)
    representatives = group_classes.where(F.col("group_dn") == F.col("first_owner"))

    candidates = _generate_candidate_pairs(
        pairs, representatives.select("group_dn", "set_size"), threshold
    )
    smaller_set_members = skew_join(
        candidates, pairs.withColumnRenamed("group_dn", "set_a"), "set_a"
    )
    intersection_size = F.col("shared_members")
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_members")
    similar = (
        skew_join(
            smaller_set_members,
            pairs.withColumnRenamed("group_dn", "set_b"),
            ["set_b", "member_dn"],
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_members"))
        .where(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "set_a",
            "set_b",
            "shared_members",
            (intersection_size / union_size).alias("similarity"),
        )
    )
    identical = representatives.where(F.col("owners") > 1).select(
        "group_dn", "first_owner", "set_size", F.lit(1.0)
    )

    matches = similar.union(identical)
    dn_lookup = materialize(
        hash_keys.restore(group_classes.select("first_owner", "group_dn"), "group_dn")
    )
    for side in "ab":
        groups = dn_lookup.select(
            F.col("first_owner").alias(f"set_{side}"),
            F.col("group_dn").alias(f"dn_{side}"),
        )
        matches = skew_join(matches, groups, f"set_{side}")
    return matches.where(
        (F.col("set_a") != F.col("set_b")) | (F.col("dn_a") < F.col("dn_b"))
    ).select(
        F.least("dn_a", "dn_b").alias("group_a"),
        F.greatest("dn_a", "dn_b").alias("group_b"),
        "shared_members",
        "similarity",
    )


def _generate_candidate_pairs(
    pairs: DataFrame, set_sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate a superset of the similar pairs, smaller set first: ``set_a``, ``size_a``, ``set_b``, ``size_b``.

    The threshold bounds how many of a set's members can be missing from a similar set. With members
    sorted by ascending frequency, the k rarest shared members therefore fall within each set's prefix
    of length ``max_missing + k`` (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Only
    prefixes are joined, so an account in very many groups sorts last and generates no candidates.
    There are no false negatives for any k. A larger k prunes sets that share a member or two by
    chance, so k grows with the set size as long as it adds no high-frequency member to the prefix.
    """
    frequencies = pairs.groupBy("member_dn").agg(F.count("*").alias("frequency"))
    members = skew_join(
        skew_join(pairs, set_sizes, "group_dn"), frequencies, "member_dn"
    )
    ranked = add_row_number_by_key(
        members, ["group_dn"], ["frequency", "member_dn"], "place"
    )
    size = F.col("set_size")
    frequency = F.col("frequency")

    def select_prefix(df: DataFrame, missing_share: Fraction) -> DataFrame:
        max_missing = F.floor(
            size * missing_share.numerator / missing_share.denominator
        )
        max_k = 1 + F.floor(size * float(threshold) / 8)
        return df.withColumn("k", F.col("place") - max_missing).where(
            F.col("k") <= max_k
        )

    # The smaller set of a pair tolerates a lower fraction of missing members, so its prefix is shorter.
    long_prefixes = materialize(
        select_prefix(ranked.where(frequency > 1), 1 - threshold)
    )
    short_prefixes = select_prefix(
        long_prefixes, (1 - threshold) / (1 + threshold)
    ).where((F.col("k") <= 1) | (frequency < _COMMON_THRESHOLD))
    smaller = short_prefixes.select(
        "member_dn", F.col("group_dn").alias("set_a"), size.alias("size_a"), "k"
    )
    larger = long_prefixes.select(
        "member_dn", F.col("group_dn").alias("set_b"), size.alias("size_b")
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    prefix_overlaps = (
        skew_join(smaller, larger, "member_dn")
        .where(
            (size_a < size_b) | ((size_a == size_b) & (F.col("set_a") < F.col("set_b")))
        )
        .where(size_a * threshold.denominator >= size_b * threshold.numerator)
        .groupBy("set_a", "size_a", "set_b", "size_b")
        .count()
    )
    min_overlaps = smaller.groupBy("set_a").agg(F.max("k").alias("k"))
    return (
        skew_join(prefix_overlaps, min_overlaps, "set_a")
        .where(F.col("count") >= F.col("k"))
        .drop("count", "k")
    )
