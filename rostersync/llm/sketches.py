"""Mergeable quantile sketches of non-negative numbers, stored as rows of keys, ``bin`` and ``count``.

Implements DDSketch (Masson et al., 2019): values are counted in bins of equal relative width. Merging
sums the counts, so unlike Spark's built-in sketches, the result is deterministic and independent of
partitioning. A sketch has about 116 bins per power of ten, regardless of the number of values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_RATIO = 1.02
_MIN_VALUE = 1e-9


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-null values for each key. Values are clamped to a minimum of 1e-9."""
    bin_index = F.ceil(
        F.log(F.greatest(value_col, F.lit(_MIN_VALUE))) / math.log(BIN_RATIO)
    )
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bin_index.alias("bin"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by key. The result equals a sketch built from their combined values."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each sketch's ``count`` and its ``quantiles`` at ``probabilities``, overestimated by at most 2%."""
    bins = F.sort_array(F.collect_list(F.struct("bin", "count")))
    histograms = sketches.groupBy(*keys).agg(
        F.sum("count").alias("count"), bins.alias("bins")
    )

    def estimate_quantile(probability: float) -> Column:
        def accumulate(acc: Column, next_bin: Column) -> Column:
            updated = next_bin.withField("count", acc["count"] + next_bin["count"])
            return F.when(
                acc["count"] < probability * F.col("count"), updated
            ).otherwise(acc)

        quantile_bin = F.aggregate(
            F.slice("bins", 2, F.size("bins")), F.col("bins")[0], accumulate
        )
        return F.pow(F.lit(BIN_RATIO), quantile_bin["bin"])

    return histograms.select(
        *keys,
        "count",
        F.array(*map(estimate_quantile, probabilities)).alias("quantiles"),
    )
