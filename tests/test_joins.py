"""Tests for the join and row-numbering helpers that handle data skew from hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rostersync.operators import joins
from rostersync.operators.numbering import add_row_number, add_row_number_by_key
from rostersync.operators.spans import merge_spans
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    override_spark_conf,
    create_df,
    get_physical_plan,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 30,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(30_000, numPartitions=8).select(
        key.alias("key"), F.md5(F.bin("id")).alias("text")
    )


def test_semi_and_anti_joins_preserve_duplicates_and_never_match_null(spark):
    left_df = create_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, n int"
    )
    right_df = create_df(spark, [("a",), ("a",), (None,)], "key string")
    assert_same_rows(joins.semi_join(left_df, right_df, "key"), [("a", 1), ("a", 1)])
    assert_same_rows(joins.anti_join(left_df, right_df, "key"), [("b", 2), (None, 3)])


def test_first_per_key_breaks_ties_by_remaining_columns(spark):
    df = create_df(
        spark,
        [("z", "a", 1), ("y", "a", 1), ("x", "a", 2), ("w", None, 5)],
        "text string, key string, n int",
    )
    assert_same_rows(
        joins.first_per_key(df, "key", "n"), [("y", "a", 1), ("w", None, 5)]
    )


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, skewed):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        counts = skewed.groupBy("key").count()
        plain_join_df = skewed.join(counts, "key")
        skew_join_df = joins.skew_join(skewed, counts, "key")
        assert_same_rows(skew_join_df, plain_join_df)
    assert "skew=true" in get_physical_plan(skew_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


def test_salted_join_distributes_hot_key_without_aqe_skew_handling(spark, skewed):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), F.lit("found").alias("found")
    )
    with override_spark_conf(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        salted_df = joins.salted_join(skewed, lookup_df, "key", "left")
        assert_same_rows(salted_df, skewed.join(lookup_df, "key", "left"))
        assert (
            salted_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 3500
        )


@pytest.mark.parametrize("operator", [joins.semi_join, joins.anti_join])
def test_hot_key_on_both_sides_is_split_without_row_explosion(spark, skewed, operator):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        result = operator(skewed, skewed.where("key < 500"), "key")
        assert len(result.collect()) < 30_000
    assert "skew=true" in get_physical_plan(result)


def test_distributed_row_numbering_matches_window_function(spark, skewed):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        actual = add_row_number_by_key(skewed, ["key"], [F.desc("text")], "place")
        expected = skewed.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("key").orderBy(F.desc("text"))),
        )
        assert_same_rows(actual, expected)


def test_add_row_number_handles_empty_input(skewed):
    assert add_row_number(skewed.where("key < 0"), ["text"], "place").isEmpty()


def test_merge_spans_combines_adjacent_and_nested_intervals(spark):
    spans = [
        ("a", 1, 10),
        ("a", 2, 3),
        ("a", 11, 11),
        ("a", 13, 14),
        ("a", 13, 13),
        ("b", 12, 12),
    ]
    merged = merge_spans(
        create_df(spark, spans, "key string, first int, last int"), ["key"]
    )
    assert_same_rows(merged, [("a", 1, 11, 3), ("a", 13, 14, 2), ("b", 12, 12, 1)])
