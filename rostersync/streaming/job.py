"""Utilities for reading file streams and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rostersync.sources import schemas
from rostersync.sources.workspace import discarding_intermediates, materialize

BROADCAST_ROWS = 500_000
_SALT_BUCKETS = 32


def arrivals(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the schema of the given input table."""
    reader = spark.readStream.schema(schemas.INPUTS[table])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(folder)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream using the state store, emitting each row in the first micro-batch that contains it.

    Spark drops duplicates only after a shuffle, so a salted first pass spreads heavily duplicated rows across tasks.
    """
    salted_df = stream_df.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    return salted_df.dropDuplicates().drop("_salt").dropDuplicates()


def join_static_table(
    stream_df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed stream to a static table that has few rows per join key.

    Stateful queries run without adaptive query execution (AQE), so the table is broadcast if it is
    small enough. Otherwise, the join keys are salted.
    """
    table = materialize(table)
    if table.count() <= BROADCAST_ROWS:
        return stream_df.join(F.broadcast(table), list(keys), how)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    ).hint("merge")
    salted_df = stream_df.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def build_batch_writer(
    stream_df: DataFrame, folder: str, handler: Callable[[str, DataFrame], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``handler`` with a name that sorts in batch order.

    A batch replayed after a failure keeps its name, which makes writes to a ``StreamTable`` idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state when the batch is evaluated, so evaluate it exactly once, even on replay.
        # Reading the batch back through the job's own session also re-enables AQE.
        with discarding_intermediates(batch_df.sparkSession):
            handler(f"{batch_id:012d}", materialize(batch_df, stream_df.sparkSession))

    return stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).foreachBatch(process_batch)


@dataclass(frozen=True)
class StreamJob:
    """A set of configured stream writers and a function that reads their output."""

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries with a trigger, such as ``processingTime="1 minute"``."""
        return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the queries, and return the stored result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()
