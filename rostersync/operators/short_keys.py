"""Numeric surrogate keys that replace DNs to reduce the cost of repeated shuffles."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.operators.joins import skew_join
from rostersync.sources.workspace import materialize


def _key(name: str, seed: int) -> Column:
    return F.when(F.isnotnull(name), F.xxhash64(F.lit(seed), name))


@dataclass(frozen=True)
class HashKeys:
    """64-bit hash keys for ``names``, verified to be collision-free. Encoding requires no lookup join."""

    names: DataFrame
    seed: int

    @classmethod
    def covering(cls, df: DataFrame, *columns: str) -> HashKeys:
        """Build keys for all values in ``columns``, retrying with another seed on a hash collision."""
        names = materialize(
            df.select(F.explode(F.array(*columns)).alias("_name")).dropna().distinct()
        )
        for seed in itertools.count():
            if (
                names.groupBy(_key("_name", seed))
                .count()
                .where(F.col("count") > 1)
                .isEmpty()
            ):
                return cls(names, seed)

    def shorten(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the names in ``columns`` with their hash keys, preserving nulls."""
        return df.withColumns({column: _key(column, self.seed) for column in columns})

    def restore(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the hash keys in ``columns`` with the original names."""
        for column in columns:
            joined = skew_join(
                df,
                self.names.withColumn(column, _key("_name", self.seed)),
                column,
                "left",
            )
            df = joined.withColumn(column, F.col("_name")).select(*df.columns)
        return df
