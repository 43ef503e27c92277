"""Parquet tables persisted across runs, as either append-only batches or versioned snapshots.

Nothing is overwritten or deleted. Every write is named and idempotent, so an interrupted run or
stream can be restarted safely. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rostersync.session import run_concurrently
from rostersync.sources import files


@dataclass(frozen=True)
class BatchedTable:
    """An append-only table partitioned by batch name, stored as ``<folder>/batch=<name>``."""

    spark: SparkSession
    folder: str
    schema: StructType

    def batches(self) -> list[str]:
        """Return the names of all committed batches."""
        return [
            name.removeprefix("batch=")
            for name in files.children(self.spark, self.folder)
        ]

    def append(self, batch: str, df: DataFrame) -> None:
        """Append ``df`` as a named batch. No-op if the batch already exists."""
        files.publish(
            self.spark,
            f"{self.folder}/batch={batch}",
            df.select(*self.schema.names).write.parquet,
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read a single batch."""
        return files.read_table(self.spark, f"{self.folder}/batch={batch}", self.schema)

    def read_with_batch(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        if not self.batches():
            return files.empty_table(self.spark, self._schema_with_batch())
        return files.read_table(self.spark, self.folder, self._schema_with_batch())

    def read(self) -> DataFrame:
        """Read all rows appended so far. Later batches are not visible in the returned DataFrame."""
        return self.read_with_batch().drop("batch")

    def _schema_with_batch(self) -> StructType:
        return StructType([*self.schema, StructField("batch", StringType())])


@dataclass(frozen=True)
class StreamTable(BatchedTable):
    """A table of micro-batches with tiered compaction. Batch names must sort in arrival order.

    Every ``fan_in`` consecutive parts at one level are compacted into ``_merged/<last batch>-<level>``.
    The number of parts per read and of rewrites per row therefore grows logarithmically with the
    batch count. With ``keys``, an append is an upsert whose cost is proportional to the batch
    size: reads return the latest row per key, and compaction drops superseded rows.
    """

    keys: Sequence[str] = ()
    fan_in: int = 8

    def append(self, batch: str, df: DataFrame) -> None:
        """Append ``df`` unless the batch already exists, then run any pending compactions."""
        super().append(batch, df)
        while (
            len(tail := self._parts()[-self.fan_in :]) == self.fan_in
            and tail[0].level == tail[-1].level
        ):
            target = f"{self.folder}/_merged/{tail[-1].batch}-{tail[-1].level + 1}"
            files.publish(
                self.spark, target, self._rows_of(tail).hint("rebalance").write.parquet
            )

    def read_with_batch(self) -> DataFrame:
        """Read the current rows, including the ``batch`` column."""
        return self._rows_of(self._parts())

    def _parts(self) -> list[_Part]:
        """List the fewest parts covering all batches, oldest first. A part supersedes earlier lower-level parts."""
        compacted = (
            name.rpartition("-")
            for name in files.children(self.spark, f"{self.folder}/_merged")
        )
        all_parts = [_Part(batch, int(level)) for batch, _, level in compacted]
        all_parts += [_Part(batch, 0) for batch in self.batches()]
        active_parts: list[_Part] = []
        for part in sorted(all_parts):
            active_parts = [
                *(earlier for earlier in active_parts if earlier.level >= part.level),
                part,
            ]
        return active_parts

    def _rows_of(self, parts: Sequence[_Part]) -> DataFrame:
        df = files.empty_table(self.spark, self._schema_with_batch())
        for batch, level in parts:
            if level:
                df = df.union(
                    files.read_table(
                        self.spark, f"{self.folder}/_merged/{batch}-{level}", df.schema
                    )
                )
            else:
                df = df.union(self.read_batch(batch).withColumn("batch", F.lit(batch)))
        if not self.keys:
            return df
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(F.struct("*"), "batch").alias("row"))
            .select("row.*")
        )


class _Part(NamedTuple):
    batch: str
    level: int


@dataclass(frozen=True)
class VersionedTables:
    """Tables that are versioned together, stored as ``<folder>/<number>-<label>/<table>``.

    The highest-numbered version is current.
    """

    spark: SparkSession
    folder: str
    schemas: Mapping[str, StructType]

    def labels(self) -> list[str]:
        """Return the labels of all versions, oldest first."""
        return list(self._versions())

    def publish(
        self, label: str, build_tables: Callable[[], Mapping[str, DataFrame]]
    ) -> None:
        """Atomically publish the result of ``build_tables`` as a new version. No-op if the label already exists."""
        versions = self._versions()
        if label in versions:
            return

        def write_tables(folder: str) -> None:
            writes = (
                partial(
                    df.write.parquet, f"{folder}/{name}", compression=files.OUTPUT_CODEC
                )
                for name, df in build_tables().items()
            )
            run_concurrently(self.spark, *writes)

        next_version = (
            max((int(name.partition("-")[0]) for name in versions.values()), default=0)
            + 1
        )
        files.publish(
            self.spark, f"{self.folder}/{next_version:08d}-{label}", write_tables
        )

    def read(self, table: str, label: str | None = None) -> DataFrame:
        """Read a table at the labelled version, or by default the current one (empty if none exists yet)."""
        versions = self._versions()
        if label is None and not versions:
            return files.empty_table(self.spark, self.schemas[table])
        version = max(versions.values()) if label is None else versions[label]
        return files.read_table(
            self.spark, f"{self.folder}/{version}/{table}", self.schemas[table]
        )

    def _versions(self) -> dict[str, str]:
        return {
            name.partition("-")[2]: name
            for name in files.children(self.spark, self.folder)
        }
