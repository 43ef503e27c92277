"""Tests for generating group suggestions for a large number of members."""

from __future__ import annotations

from pyspark.sql import functions as F

from rostersync.models import suggestions
from tests.support import LARGE_DATA_CONF, override_spark_conf


def test_global_peer_group_candidates_are_distributed_across_partitions(spark):
    peer_groups_df = spark.range(5000).selectExpr(
        "id AS member", "2L AS degree", "0L AS circle"
    )
    scores_df = spark.range(1, 50).selectExpr(
        "0L AS circle", "id AS group", "1 / id AS score", "id AS place"
    )
    with override_spark_conf(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        partition_counts_df = (
            suggestions._candidates(peer_groups_df, scores_df, 5)
            .groupBy(F.spark_partition_id())
            .count()
        )
        max_partition_rows, total_rows = partition_counts_df.agg(
            F.max("count"), F.sum("count")
        ).first()
    assert total_rows == 7 * 5000
    assert max_partition_rows < total_rows / 5
