"""Scalable row numbering for large tables and skewed keys.

``row_number`` over a window sorts each window partition in a single task, and one name or group may
account for a third of all rows. This module range-partitions on the full sort key instead, so a hot
key spans many tasks, then offsets each partition's local row numbers by the count of preceding rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.operators.joins import skew_join
from rostersync.sources.workspace import materialize


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive 1-based row numbers, ordered by ``order_by``."""
    # Range bounds are sampled and IDs are assigned per task, so both are nondeterministic.
    # Materialize them before any read so that a task retry cannot change a row's number.
    indexed = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_stats = (
        indexed.groupBy("_slice").agg(F.count("*"), F.min("_tick")).collect()
    )

    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    preceding_rows = 0
    for partition_id, row_count, min_id in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - min_id
        preceding_rows += row_count
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_slice")]
    return indexed.withColumn(output_col, F.col("_tick") + offset).drop(
        "_slice", "_tick"
    )


def add_row_number_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with 1-based row numbers within each group of ``keys``, ordered by ``order_by``.

    The keys must not be null.
    """
    numbered = add_row_number(df, [*keys, *order_by], output_col)
    group_starts = numbered.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    return skew_join(numbered, group_starts, keys).select(
        *df.columns, (F.col(output_col) - F.col("_start") + 1).alias(output_col)
    )
