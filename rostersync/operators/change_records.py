"""Render a change set as LDIF change records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions.ldif import format_line
from rostersync.operators import changes as ops
from rostersync.operators.joins import union_all
from rostersync.operators.numbering import add_row_number_by_key

_MODIFY_KEYWORDS = {
    ops.ADD_VALUE: "add",
    ops.DELETE_VALUE: "delete",
    ops.DELETE_ATTR: "delete",
    ops.REPLACE_ATTR: "replace",
}


def _explode_lines(df: DataFrame, *lines: tuple[int, int, Column]) -> DataFrame:
    """Explode each row into one row per line, tagged with its record ``section`` and ``part`` within that section."""
    structs = (
        F.struct(F.lit(s).alias("section"), F.lit(p).alias("part"), text.alias("line"))
        for s, p, text in lines
    )
    return df.select("*", F.inline(F.array(*structs)))


def _split_into_records(changes: DataFrame, max_members: int | None) -> DataFrame:
    """Add ``piece``, the 1-based record number of each change within its phase and DN."""
    if max_members is None:
        return changes.withColumn("piece", F.lit(1))
    is_member = F.col("op").isin(ops.ADD_VALUE, ops.DELETE_VALUE)
    members = add_row_number_by_key(
        changes.where(is_member), ["phase", "dn"], ["op", "attr", "val"], "piece"
    )
    batched = members.withColumn(
        "piece", F.ceil(F.col("piece") / max_members).cast("int")
    )
    return union_all(batched, changes.where(~is_member).withColumn("piece", F.lit(1)))


def change_lines(changes: DataFrame, max_members: int | None = None) -> DataFrame:
    """Render change records as rows of ``phase``, ``dn``, ``piece``, ``line_no`` and ``line``.

    There is one record per phase and DN. A record that would add or remove more than ``max_members``
    members is split into several self-contained records. Each record ends with an empty line. Lines
    are kept as separate rows, so a record of any length can be built in parallel across tasks.
    """
    op = F.col("op")
    record_key = ["phase", "dn", "piece"]
    changes = _split_into_records(changes, max_members)
    change_type = (
        F.when(op == ops.ADD_ENTRY, "add")
        .when(op == ops.DELETE_ENTRY, "delete")
        .otherwise("modify")
    )
    keyword = F.coalesce(
        *(
            F.when(op == op_name, ldif_op)
            for op_name, ldif_op in _MODIFY_KEYWORDS.items()
        )
    )

    records = changes.select(*record_key, change_type.alias("change_type")).distinct()
    modify_blocks = (
        changes.where(op.isin(*_MODIFY_KEYWORDS))
        .select(*record_key, "op", "attr")
        .distinct()
    )
    header, body, footer = range(3)
    lines = union_all(
        _explode_lines(
            records,
            (header, 0, format_line(F.lit("dn"), F.col("dn"))),
            (header, 1, F.concat(F.lit("changetype: "), "change_type")),
            (footer, 0, F.lit("")),
        ),
        _explode_lines(
            modify_blocks,
            (body, 0, F.concat(keyword, F.lit(": "), "attr")),
            (body, 2, F.lit("-")),
        ),
        _explode_lines(
            changes.where(F.col("val").isNotNull()),
            (body, 1, format_line(F.col("attr"), F.col("val"))),
        ),
    )
    numbered = add_row_number_by_key(
        lines, record_key, ["section", "op", "attr", "part", "val"], "line_no"
    )
    return numbered.select(*record_key, "line_no", "line")
