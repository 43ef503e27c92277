"""Merge integer intervals, such as day or month ranges, into contiguous spans (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key. The ``first`` and ``last`` bounds are inclusive.

    Returns the keys, ``first``, ``last`` and ``spans``, the number of input rows in the merged span.
    Spans with the same start are pre-aggregated, so each window partition has at most one row per
    calendar day or month, regardless of how many input rows the key has.
    """
    spans_by_start = spans.groupBy(*keys, "first").agg(
        F.max("last").alias("last"), F.count("*").alias("spans")
    )
    window = Window.partitionBy(*keys).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = prev_max_end.isNull() | (F.col("first") - 1 > prev_max_end)
    return (
        spans_by_start.withColumn("opened", F.when(is_run_start, F.col("first")))
        .withColumn(
            "run",
            F.max("opened").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, F.col("run").alias("first"))
        .agg(F.max("last").alias("last"), F.sum("spans").alias("spans"))
    )
