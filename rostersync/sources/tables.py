"""Lazily loaded input tables for a job."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rostersync.session import run_concurrently
from rostersync.sources import schemas


class Tables:
    """Exposes HR records, mappings, snapshots and the directory export as attributes, such as ``tables.persons``.

    ``schemas.INPUTS`` lists the table names and schemas. A job loads only the tables it accesses.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str, verify: Iterable[str] = ()) -> Tables:
        """Load tables lazily from ``<folder>/<name>.parquet`` using their declared schemas.

        Parquet fills a missing column with nulls, and a null ``leave_date`` means "still employed".
        Jobs that modify the directory therefore list their inputs in ``verify``, which raises
        ``SchemaError`` for a missing column or a type mismatch before any work is done.
        """

        def validate_schema(name: str) -> None:
            schemas.check_schema(
                name, spark.read.parquet(f"{folder}/{name}.parquet").schema
            )

        run_concurrently(spark, *(partial(validate_schema, name) for name in verify))
        return cls(
            lambda name: spark.read.schema(schemas.INPUTS[name]).parquet(
                f"{folder}/{name}.parquet"
            )
        )

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with some tables overridden, for example to use fresh snapshots instead of stored ones."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.INPUTS:
            raise AttributeError(f"there is no input table named {name!r}")
        return self[name]
