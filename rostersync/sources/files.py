"""File system helpers and atomic writes for Hadoop-compatible storage."""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_log = logging.getLogger(__name__)

# Codec for tables that get a new copy on every run. It compresses DNs and names much better than Snappy.
OUTPUT_CODEC = "zstd"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted names in a folder, excluding those Spark treats as hidden. Empty if the folder is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def publish(spark: SparkSession, target: str, write: Callable[[str], object]) -> None:
    """Create the ``target`` folder atomically and idempotently.

    ``write`` populates a hidden sibling staging folder, which is then renamed. Readers never see
    partial output, a failed attempt commits nothing, and a repeated call is a no-op. Like a
    streaming checkpoint, this requires a file system with atomic folder renames.
    """
    file_system, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        _log.info("kept %s from an earlier start", target)
        return
    staging = posixpath.join(posixpath.dirname(target), f"_staging-{uuid.uuid4().hex}")
    write(staging)
    if not file_system.rename(resolve_hadoop_path(spark, staging)[1], target_path):
        raise OSError(f"could not rename {staging} to {target}")
    _log.info("wrote %s", target)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, returning all columns, including partition columns, in schema order."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in schema.names))
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    _log.info("wrote %s", path)
    return read_table(rows.sparkSession, path, rows.schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )
