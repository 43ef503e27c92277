"""Equi-joins that stay balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs were shuffled for
that join alone and nothing downstream relies on its partitioning. The most common join here, rows
against an aggregate on the same key, breaks the first condition and would send an entire hot key to
one task. Joining on a hash of the key as well as the key restores both conditions. It also lets
the sort compare one number instead of DNs with a common prefix.

Broadcast hints are never used on inputs that grow with the data: Spark broadcasts automatically
when it has measured a side to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.sources.workspace import materialize

Keys = str | Sequence[str]

_HASH = "_key_hash"
_DIGEST = "_digest"
_MATCHED = "_matched"
_SALT = "_salt"
_MAX_HOT_KEYS = 100
_SALT_BUCKETS = 64


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Equi-join on the keys and their hash so that Spark can split hot keys across tasks.

    An inner join may be skewed on either side. A left join can only be split on the left, so
    ``right`` should then have at most a few rows per key.
    """
    keys = _normalize_keys(on)
    key_hash = F.xxhash64(*keys)
    joined = left.withColumn(_HASH, key_hash).join(
        right.withColumn(_HASH, key_hash), [_HASH, *keys], how
    )
    return joined.drop(_HASH)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` against a ``lookup`` with one row per key, salting the most frequent keys of ``rows``.

    AQE detects skew by compressed size, so it misses a hot key whose rows are nearly
    identical. ``rows`` should be distinct, and materialized because it is read twice.
    """
    keys = _normalize_keys(on)
    top_keys = (
        rows.groupBy(*keys).count().orderBy(F.desc("count"), *keys).limit(_MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(top_keys.select(*keys, F.lit(_SALT_BUCKETS).alias(_SALT)))
    num_buckets = F.coalesce(_SALT, F.lit(1))
    salted_rows = rows.join(hot_keys, keys, "left").withColumn(
        _SALT, F.pmod(F.hash(*rows.columns), num_buckets)
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return skew_join(salted_rows, replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def semi_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in ``other``, by joining against its distinct keys."""
    return skew_join(rows, other.select(*_normalize_keys(on)).distinct(), on).select(
        *rows.columns
    )


def flag_matching(
    rows: DataFrame, other: DataFrame, on: Keys, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's key exists in ``other``."""
    other_keys = (
        other.select(*_normalize_keys(on))
        .distinct()
        .withColumn(flag_column, F.lit(True))
    )
    return skew_join(rows, other_keys, on, "left").select(
        *rows.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def anti_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Null keys never match.

    Implemented as an outer join because Catalyst pushes an anti join below the projection that
    computes its keys, and would then lowercase a DN again at every comparison.
    """
    return (
        flag_matching(rows, other, on, _MATCHED).where(~F.col(_MATCHED)).drop(_MATCHED)
    )


def flag_possible_duplicates(
    rows: DataFrame, key: Column, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is false only if the row's ``key`` is unique.

    Only hashes are counted, so wide rows with few duplicates are not shuffled. ``rows`` is read twice.
    """
    hashed = rows.withColumn(_DIGEST, F.xxhash64(key))
    duplicate_hashes = materialize(
        hashed.groupBy(_DIGEST).count().where(F.col("count") > 1).select(_DIGEST)
    )
    return flag_matching(hashed, duplicate_hashes, _DIGEST, flag_column).drop(_DIGEST)


def first_per_key(rows: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` and then the remaining columns, nulls first.

    Uses an aggregate instead of a window, so each task emits one row per key however many it reads.
    """
    keys, order_by = _normalize_keys(keys), _normalize_keys(order_by)
    other_columns = [name for name in rows.columns if name not in keys + order_by]
    first_rows = rows.groupBy(*keys).agg(
        F.min(F.struct(*order_by, *other_columns)).alias("least")
    )
    return first_rows.select(*keys, "least.*").select(*rows.columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    result = dfs[0]
    for df in dfs[1:]:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
