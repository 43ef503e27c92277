"""Read directory dumps and write change records in LDIF (RFC 2849).

Dumps are read line by line, so an input split can start anywhere, even mid-record, regardless of
each file's line endings. Records contained in a single Arrow batch are parsed without a shuffle.
Only records that cross a batch boundary are shuffled, as individual lines, so no row ever holds
a large group's full member list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostersync.functions import attributes
from rostersync.functions.ldif import parse_line
from rostersync.operators.joins import skew_join, union_all
from rostersync.operators.numbering import add_row_number_by_key
from rostersync.sources.workspace import materialize

_BLOCK_KEYS = ["file", "block"]
_RECORD_KEYS = ["file", "record"]
_COUNT_COLUMNS = ["place", "blanks", "opening"]
_CHUNK_SCHEMA = """
    file string, block bigint, place bigint, blanks bigint, opening bigint, whole boolean,
    lines array<struct<line_no: bigint, line: string>>
"""
# Active Directory returns a large group's members in ranges, such as ``member;range=1500-2999``.
_MEMBER_PATTERN = r"^member(?:;range=([0-9]{1,9})-[0-9*]+)?$"


class Dump(NamedTuple):
    """The parsed contents of an LDIF dump.

    Attributes:
        entries: ``dn`` and ``attrs`` of valid records, excluding members.
        members: ``group_dn``, 1-based ``pos`` and ``member_dn``. An empty group has one row with a null member.
        faulty: ``problem``, ``file`` and ``first_line`` of each invalid record.
        faulty_lines: Unfolded lines of invalid records: ``file``, record ``first_line``, ``line_no`` and ``line``.
    """

    entries: DataFrame
    members: DataFrame
    faulty: DataFrame
    faulty_lines: DataFrame


def read_dump(spark: SparkSession, path: str) -> Dump:
    """Read LDIF content records, ignoring the ``changetype: add`` line that ``ldifde`` adds to every record."""
    chunks = materialize(_parse_complete_records(_pieces(read_file_lines(spark, path))))
    fragments = chunks.where(~F.col("whole")).select(
        *_BLOCK_KEYS, *_COUNT_COLUMNS, "part"
    )
    complete = chunks.where("is_record")
    offsets = materialize(_compute_block_offsets(fragments))
    content = _unfold_lines(fragments, offsets).where(_is_content(F.col("line")))
    lines = materialize(
        content.select("*", F.inline(F.array(parse_line(F.col("line")))))
    )
    assembled = materialize(_assemble_records(lines))

    indexed = skew_join(
        complete.where(F.array_size("lines") > 0), offsets, _BLOCK_KEYS
    ).withColumns(
        {
            "record": F.col("blanks_before") + F.col("blanks"),
            "first_line": F.col("lines_before") + F.col("first_line"),
        }
    )
    indexed_lines = indexed.select("*", F.inline("lines")).withColumn(
        "line_no", F.col("lines_before") + F.col("line_no")
    )
    is_valid = F.isnull("problem")
    valid_records = union_all(assembled, complete).where(is_valid)
    numbered = union_all(assembled, indexed)
    members = _extract_members(
        union_all(lines, indexed_lines.select("*", "parsed.*")),
        numbered.where(is_valid),
    )
    empty_groups = valid_records.where(
        F.isnull("first_member") & attributes.has_value("objectClass", "group")
    )
    invalid_lines = union_all(
        skew_join(lines, assembled.where(~is_valid), _RECORD_KEYS),
        indexed_lines.where(~is_valid),
    )
    return Dump(
        valid_records.select("dn", "attrs"),
        union_all(members, empty_groups.select(F.col("dn").alias("group_dn"))),
        numbered.where(~is_valid).select("problem", "file", "first_line"),
        invalid_lines.select("file", "first_line", "line_no", "line"),
    )


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines in order as ``text``, with their source ``file`` and input split offset (``block``)."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.rtrim("value", F.lit("\r")).alias("text"),
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Group the output of ``read_file_lines`` into chunks without a shuffle.

    Lines between two blank lines in one Arrow batch become a single row of unfolded ``lines``, flagged ``whole``.
    Every other line, including the last of each block, gets its own row, with any leading continuation
    space removed. ``place`` and ``blanks`` count the block's lines and blank lines up to the row's first
    line, and ``opening`` is the position of the last non-continuation line up to that point.
    """

    # Nested functions are serialized by value, so executors do not need this package installed.
    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file, block = batch["file"], batch["block"]
            block_changed = pc.or_(
                pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1])
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(block_changed) + 1), len(batch)]
            ):
                yield batch.slice(start, end - start)

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_counters = {}
        for batch in split_by_block(batches):
            block = (batch["file"][0].as_py(), batch["block"][0].as_py())
            text = batch["text"].cast(pa.binary())
            is_blank = np.asarray(pc.binary_length(text)) == 0
            is_continuation = np.asarray(pc.starts_with(text, " "))
            prev_line_no, prev_blank_count, prev_start_line = block_counters.get(
                block, (0, 0, 0)
            )
            line_no = prev_line_no + 1 + np.arange(len(batch))
            blank_count = prev_blank_count + is_blank.cumsum()
            start_line = np.maximum.accumulate(
                np.where(is_continuation, prev_start_line, line_no)
            )
            block_counters = {block: (line_no[-1], blank_count[-1], start_line[-1])}

            is_complete = (blank_count > prev_blank_count) & (
                blank_count < blank_count[-1]
            )
            line_starts = np.flatnonzero(~is_continuation | ~is_complete)
            chunk_starts = np.flatnonzero(is_blank | ~is_complete)
            parts = pc.if_else(
                is_continuation, pc.binary_replace_slice(text, 0, 1, ""), text
            )
            unfolded = pc.binary_join(
                pa.ListArray.from_arrays(np.append(line_starts, len(batch)), parts), b""
            )
            numbered = pa.StructArray.from_arrays(
                [line_no[line_starts], unfolded.view(pa.string())], ["line_no", "line"]
            )
            chunk_offsets = np.append(
                np.searchsorted(line_starts, chunk_starts), len(line_starts)
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "file": batch["file"].take(chunk_starts),
                    "block": batch["block"].take(chunk_starts),
                    "place": line_no[chunk_starts],
                    "blanks": blank_count[chunk_starts],
                    "opening": pa.array(
                        start_line[chunk_starts], mask=start_line[chunk_starts] == 0
                    ),
                    "whole": is_complete[chunk_starts],
                    "lines": pa.ListArray.from_arrays(chunk_offsets, numbered),
                }
            )

    return lines.mapInArrow(build_chunks, _CHUNK_SCHEMA)


def _is_content(line: Column) -> Column:
    return ~line.isin("", "changetype: add") & ~line.startswith("#")


def _parse_complete_records(chunks: DataFrame) -> DataFrame:
    """Parse complete chunks into records, and put the text of each remaining fragment in ``part``.

    Invalid records retain all their ``lines``; valid records retain only member lines.
    """

    def add_parsed_field(line: Column) -> Column:
        return line.withField("parsed", parse_line(line["line"]))

    def is_member(line: Column) -> Column:
        return line["parsed"]["attr"].rlike(_MEMBER_PATTERN)

    def to_attribute(line: Column) -> Column:
        return line["parsed"].withField("line_no", line["line_no"])

    is_complete = F.col("whole")
    lines = F.col("lines")
    content = F.transform(
        F.filter(lines, lambda line: _is_content(line["line"])), add_parsed_field
    )
    parsed = chunks.withColumns(
        {
            "part": F.when(~is_complete, lines[0]["line"]),
            "lines": F.when(is_complete, content),
        }
    )
    records = parsed.withColumn("members", F.filter(lines, is_member)).withColumns(
        {
            "own": F.transform(
                F.filter(lines, lambda line: ~is_member(line)), to_attribute
            ),
            "first_line": F.array_min("lines.line_no"),
            "first_member": F.array_min("members.line_no"),
            "malformed": F.exists(lines, lambda line: line["parsed"]["val"].isNull()),
        }
    )
    retained_lines = F.when(F.isnull("problem"), F.col("members")).otherwise(lines)
    return (
        _parse_record_lines(records).withColumn("lines", retained_lines).drop("members")
    )


def _compute_block_offsets(fragments: DataFrame) -> DataFrame:
    """Return one row per block with cumulative offsets from the preceding blocks in its file."""
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.groupBy(*_BLOCK_KEYS)
        .agg(*(F.max(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("lines_before", F.zeroifnull(F.sum("place").over(preceding_blocks)))
        .withColumn(
            "blanks_before", F.zeroifnull(F.sum("blanks").over(preceding_blocks))
        )
        .withColumn(
            "opening_before",
            F.max(F.col("lines_before") + F.col("opening")).over(preceding_blocks),
        )
        .drop(*_COUNT_COLUMNS)
    )


def _unfold_lines(fragments: DataFrame, offsets: DataFrame) -> DataFrame:
    """Concatenate each line with its continuations, returning ``file``, ``record``, ``line_no`` and ``line``.

    The record number is the count of preceding blank lines.
    """
    line_no = F.coalesce(
        F.col("lines_before") + F.col("opening"), "opening_before", F.lit(1)
    )
    parts = F.sort_array(F.collect_list(F.struct("block", "place", "part")))
    return (
        skew_join(fragments, offsets, _BLOCK_KEYS)
        .groupBy(
            "file",
            (F.col("blanks_before") + F.col("blanks")).alias("record"),
            line_no.alias("line_no"),
        )
        .agg(F.array_join(parts["part"], "").alias("line"))
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one row per record, with its ``problem`` if any. Member lines are not collected."""
    is_member = F.col("attr").rlike(_MEMBER_PATTERN)
    records = lines.groupBy(*_RECORD_KEYS).agg(
        F.sort_array(
            F.collect_list(F.when(~is_member, F.struct("line_no", "attr", "val")))
        ).alias("own"),
        F.min("line_no").alias("first_line"),
        F.min(F.when(is_member, F.col("line_no"))).alias("first_member"),
        F.bool_or(F.isnull("val")).alias("malformed"),
    )
    return _parse_record_lines(records).where("is_record")


def _parse_record_lines(records: DataFrame) -> DataFrame:
    """Validate each record and replace its non-member lines (``own``) with ``problem``, ``dn`` and ``attrs``."""
    attr_lines = F.col("own")
    content = records.withColumn(
        "own",
        F.filter(attr_lines, lambda line, i: (i > 0) | (line["attr"] != "version")),
    )
    head = F.get(attr_lines, 0)
    body = F.slice(attr_lines, 2, F.array_size(attr_lines))
    problem = (
        F.when(F.col("malformed"), "malformed_line")
        .when(
            head.isNull()
            | (head["attr"] != "dn")
            | (F.col("first_member") < head["line_no"]),
            "no_dn",
        )
        .when(F.array_contains(body["attr"], "dn"), "several_dns")
        .when(F.array_contains(body["attr"], "changetype"), "change_record")
    )
    parsed_columns = {
        "problem": problem,
        "dn": head["val"],
        "attrs": attributes.from_pairs(body),
    }
    is_record = head.isNotNull() | F.isnotnull("first_member")
    return content.withColumns(parsed_columns | {"is_record": is_record}).drop(
        "own", "malformed"
    )


def _extract_members(lines: DataFrame, records: DataFrame) -> DataFrame:
    groups = records.where(F.isnotnull("first_member")).select(
        *_RECORD_KEYS, F.col("dn").alias("group_dn")
    )
    member_lines = lines.where(F.col("attr").rlike(_MEMBER_PATTERN)).select(
        *_RECORD_KEYS, "line_no", "attr", "val"
    )
    numbered = add_row_number_by_key(
        member_lines, [*_RECORD_KEYS, "attr"], ["line_no"], "place"
    )
    range_start = F.zeroifnull(
        F.regexp_extract("attr", _MEMBER_PATTERN, 1).try_cast("int")
    )
    return skew_join(numbered, groups, _RECORD_KEYS).select(
        "group_dn",
        (range_start + F.col("place")).cast("int").alias("pos"),
        F.col("val").alias("member_dn"),
    )


def write_records(lines: DataFrame, folder: str) -> None:
    """Write each ``line`` under ``<folder>/phase=<n>``, sorted by ``phase``, ``dn``, ``piece`` and ``line_no``.

    Files are split on record boundaries, so each can be applied independently.
    """
    (
        lines.repartitionByRange("phase", "dn", "piece")
        .sortWithinPartitions("phase", "dn", "piece", "line_no")
        .select("phase", "line")
        .write.partitionBy("phase")
        .text(folder)
    )
