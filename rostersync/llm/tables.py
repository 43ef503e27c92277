"""Helpers for reading corpus tables, deduplicating by id and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder, clean up its shuffle files and return the stored table.

    Spark would otherwise keep shuffle files until the next garbage collection, so a multi-step job
    would need scratch disk for all of its steps rather than just the largest.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per id, for operators that need a unique key.

    Rows with a null id are dropped. For duplicate ids, the maximum row is kept, compared column by
    column. If a scan of the id column finds no duplicates, the full table is not shuffled.
    """
    valid_df = df.where(F.col(id_column).isNotNull()).withColumn(
        id_column, F.col(id_column).cast("long")
    )
    if valid_df.groupBy(id_column).count().where(F.col("count") > 1).isEmpty():
        return valid_df
    return (
        valid_df.groupBy(id_column)
        .agg(F.max(F.struct("*")).alias("row"))
        .select("row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(docs.select("doc_id", F.col("text").cast("string")))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
