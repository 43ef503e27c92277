"""Data quality checks on the HR export. Invalid rows are reported but never dropped: the sync reads them as is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions.checks import matching_labels
from rostersync.functions.text import is_blank
from rostersync.operators.joins import flag_matching, union_all
from rostersync.settings import PERSON, UNIT_KINDS
from rostersync.sources.schemas import HR_TABLES
from rostersync.sources.tables import Tables

# The foreign key column in ``employees`` for each kind of record.
_FOREIGN_KEYS = {
    PERSON: "person_id",
    **{kind: kind.employment_column for kind in UNIT_KINDS},
}


def _build_checks(table_name: str) -> dict[str, Column]:
    """Map each check name to its failure condition, evaluated on ``_prepare_for_checks`` rows."""
    if table_name != "employees":
        is_name_blank = is_blank("description")
        return {
            "no_name": is_name_blank,
            "padded_name": ~is_name_blank
            & (F.trim("description") != F.col("description")),
        }
    checks = {
        "no_hire_date": F.isnull("recept_date"),
        "leave_before_hire": F.col("leave_date") < F.col("recept_date"),
        "repeated_row": F.col("copies") > 1,
    }
    for kind, column in _FOREIGN_KEYS.items():
        checks[f"no_{kind.name}"] = F.isnull(column)
        checks[f"unknown_{kind.name}"] = F.isnotnull(column) & ~F.col(
            f"known_{kind.name}"
        )
    return checks


def _prepare_for_checks(tables: Tables, table_name: str) -> DataFrame:
    """Add a ``copies`` count; for ``employees``, also deduplicate and flag whether each foreign key exists in HR."""
    if table_name != "employees":
        return tables[table_name].withColumn("copies", F.lit(1).cast("bigint"))
    employments = tables.employees.groupBy(*tables.employees.columns).agg(
        F.count("*").alias("copies")
    )
    for kind, column in _FOREIGN_KEYS.items():
        employments = flag_matching(
            employments,
            tables[kind.hr_table].withColumnRenamed("id", column),
            column,
            f"known_{kind.name}",
        )
    return employments


def find_invalid_rows(tables: Tables) -> DataFrame:
    """Return each distinct invalid row as JSON in ``content``, with ``table_name``, failed ``checks`` and ``copies``."""

    def validate_table(table_name: str) -> DataFrame:
        checked = _prepare_for_checks(tables, table_name).withColumn(
            "checks", matching_labels(**_build_checks(table_name))
        )
        content = F.to_json(
            F.struct(*tables[table_name].columns), {"ignoreNullFields": "false"}
        )
        return checked.where(F.array_size("checks") > 0).select(
            F.lit(table_name).alias("table_name"),
            content.alias("content"),
            "checks",
            "copies",
        )

    return union_all(*map(validate_table, HR_TABLES))


def summarize_checks(tables: Tables, invalid_rows: DataFrame) -> DataFrame:
    """Return ``row_count`` per ``table_name`` and ``check_name``, including zeros and an ``all_rows`` total."""

    def build_baseline_counts(table_name: str) -> DataFrame:
        check_names = list(_build_checks(table_name))
        counts = F.map_from_arrays(
            F.lit(["all_rows", *check_names]),
            F.array_prepend(F.lit([0] * len(check_names)), F.count("*")),
        )
        totals = tables[table_name].agg(counts.alias("counts"))
        return totals.select(
            F.lit(table_name).alias("table_name"),
            F.explode("counts").alias("check_name", "rows"),
        )

    first_occurrence = (F.col("check_name") == "repeated_row").cast("int")
    failures = invalid_rows.withColumn("check_name", F.explode("checks")).withColumn(
        "rows", F.col("copies") - first_occurrence
    )
    counts = union_all(failures, *map(build_baseline_counts, HR_TABLES))
    return counts.groupBy("table_name", "check_name").agg(
        F.sum("rows").alias("row_count")
    )
