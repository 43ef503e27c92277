"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostersync.sources import schemas
from rostersync.sources.tables import Tables

# Lower the thresholds so Spark plans a few thousand rows like a table too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Map DuckDB type names to their Spark equivalents.
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def get_dataset_dir(name: str) -> str:
    """Return the directory of a shared test dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the given rows and schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_input_tables(
    spark: SparkSession, **rows_by_table: Iterable[Sequence]
) -> Tables:
    """Create input tables from the given rows. Unspecified tables are empty."""
    return Tables(
        lambda name: create_df(spark, rows_by_table.get(name, []), schemas.INPUTS[name])
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schemas.INPUTS[table_name]), path)


def write_inputs(
    input_dir: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write all input tables to a directory and return its path. Unspecified tables are empty."""
    for name in schemas.INPUTS:
        write_rows(input_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(input_dir)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def override_spark_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``df`` is collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


class CapturedWrite(NamedTuple):
    """The output path, physical plan and source DataFrame of a write."""

    path: str
    plan: str
    rows: DataFrame


_captured_writes: ContextVar[list[CapturedWrite] | None] = ContextVar(
    "written", default=None
)


def install_write_spy(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch ``DataFrameWriter`` to record Parquet and text writes for ``capture_writes``."""

    def make_spy(original_write):
        def record_and_write(writer, path, *args, **kwargs):
            if (writes := _captured_writes.get()) is not None:
                writes.append(
                    CapturedWrite(path, get_physical_plan(writer._df), writer._df)
                )
            return original_write(writer, path, *args, **kwargs)

        return record_and_write

    for name in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )


@contextmanager
def capture_writes() -> Iterator[list[CapturedWrite]]:
    """Capture all writes in the block, including intermediate tables and writes from its threads."""
    token = _captured_writes.set([])
    try:
        yield _captured_writes.get()
    finally:
        _captured_writes.reset(token)


def run_sql(input_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in a directory."""
    connection = duckdb.connect()
    for name in schemas.INPUTS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order but counting duplicates. Show a few differences on failure."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"


def assert_matches_sql(actual_df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(input_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df, expected.fetchall())
