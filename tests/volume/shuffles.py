"""Measure a job's shuffle volume when it is planned as if its inputs were large."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import LARGE_DATA_CONF, override_spark_conf, capture_writes

# Restrict broadcast joins to stored tables with only a few rows.
_CONF = LARGE_DATA_CONF | {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


class ShuffleMetrics(NamedTuple):
    """A job's ``result``, the number of ``rows`` it shuffled and their uncompressed ``size`` in bytes."""

    result: list[Row]
    rows: int
    size: int


def _iter_exchanges(plan: JavaObject) -> Iterator[JavaObject]:
    node_type = plan.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield plan
    if node_type == "AdaptiveSparkPlanExec":
        children = [plan.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [plan.plan()]
    else:
        children = [plan.children().apply(n) for n in range(plan.children().size())]
    for child in children:
        yield from _iter_exchanges(child)


def measure_shuffles(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> ShuffleMetrics:
    """Run a job and sum the shuffle metrics for its result and every table it writes."""
    with override_spark_conf(spark, _CONF):
        with capture_writes() as written_tables:
            result_df = job()
        exchanges = []
        for df in [*(table.rows for table in written_tables), result_df]:
            result_rows = df.collect()
            exchanges += _iter_exchanges(df._jdf.queryExecution().executedPlan())

    def sum_metric(metric: str) -> int:
        return sum(exchange.metrics().apply(metric).value() for exchange in exchanges)

    return ShuffleMetrics(
        result_rows, sum_metric("shuffleRecordsWritten"), sum_metric("dataSize")
    )
