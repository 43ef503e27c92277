"""Working folders and intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rostersync.session import run_concurrently
from rostersync.sources import files

# Folders created by ``materialize`` inside the innermost ``discarding_intermediates`` block.
_created_folders: ContextVar[list[str]] = ContextVar("created_folders")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rostersync-"))
    return sc.getCheckpointDir()


def new_working_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. All paths for one application share a parent folder."""
    return f"{_get_shared_root(spark)}/rostersync/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new working folder."""
    return output_dir.rstrip("/") if output_dir else new_working_folder(spark, "output")


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in the shared folder and read the table back.

    Use this for results shared by several branches of a plan, or to truncate lineage in loops. Unlike a
    cache, the table survives executor loss. Unlike an RDD checkpoint, it lets Spark prune
    columns and choose join strategies from its actual size. ``reader`` is the session used to
    read the table back, and defaults to the session of ``rows``.
    """
    folder = new_working_folder(rows.sparkSession, "intermediate")
    # Spark picks broadcast joins by file size, and dictionary encoding would make millions of repeated DNs look small.
    rows.write.option("parquet.enable.dictionary", "false").parquet(folder)
    _created_folders.get([]).append(folder)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(folder)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(materialize, df) for df in tables)
    )


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created inside the block.

    Write or collect results inside the block: DataFrames built on these tables cannot be read after it exits.
    """
    folders: list[str] = []
    token = _created_folders.set(folders)
    try:
        yield
    finally:
        _created_folders.reset(token)
        for folder in folders:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)
