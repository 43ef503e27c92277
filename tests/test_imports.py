"""Tests for ingesting HR tables, LDIF dumps and JSON Lines. All data, including malformed records, is synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rostersync.plans import imports, snapshots, sql
from rostersync.settings import EXAMPLE
from rostersync.sources import ldif
from rostersync.sources.schemas import SchemaError
from rostersync.sources.tables import Tables
from tests.awkward import generate_edge_case_site
from tests.clinic import CLINIC_SITE
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    override_spark_conf,
    write_inputs,
    capture_writes,
)

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "4001"}
LDIF_DUMP = """\
version: 1
# a comment that is
 folded
dn: cn=Ann,DC=example,DC=org
mail: first
objectClass: user
MAIL:second
description: one long
  line
sn:: 0IHQ
 tg==


dn:: Y2490IEsREM9ZXhhbXBsZSxEQz1vcmc=
objectClass: group
member: cn=Ann,DC=example,DC=org
member: cn=Bo

dn: cn=empty
objectClass: Group

dn: cn=empty
changetype: add
objectClass: Group

dn: cn=broken
sn:: not base64!

dn: cn=fetched
photo:< file:///photo.jpg

sn: no dn

dn: cn=one
dn: cn=two

dn: cn=change
changetype: delete
"""


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_ldif_import_writes_entries_members_and_quarantine(
    spark, tmp_path, output_dir, newline
):
    dump_path = tmp_path / "dump.ldif"
    dump_path.write_bytes(LDIF_DUMP.replace("\n", newline).encode())
    values = imports.import_ldif(spark, str(dump_path), EXAMPLE, output_dir)

    ann_dn = "cn=Ann,DC=example,DC=org"
    group_dn = "cn=Ё,DC=example,DC=org"
    expected = [
        (ann_dn, "mail", 1, "first"),
        (ann_dn, "mail", 2, "second"),
        (ann_dn, "objectclass", 1, "user"),
        (ann_dn, "description", 1, "one long line"),
        (ann_dn, "sn", 1, "Ёж"),
        (group_dn, "objectclass", 1, "group"),
        (group_dn, "member", 1, ann_dn),
        (group_dn, "member", 2, "cn=Bo"),
        ("cn=empty", "objectclass", 1, "Group"),
    ]
    assert_same_rows(values, expected)
    members = Tables.at(spark, output_dir).group_members
    assert_same_rows(
        members, [(group_dn, ann_dn), (group_dn, "cn=Bo"), ("cn=empty", None)]
    )
    problems = sorted(
        row.problem for row in spark.read.parquet(f"{output_dir}/quarantine").collect()
    )
    assert problems == [
        "change_record",
        "malformed_line",
        "malformed_line",
        "no_dn",
        "several_dns",
    ]
    quarantined_lines = (
        spark.read.parquet(f"{output_dir}/quarantined_lines")
        .orderBy("line_no")
        .collect()
    )
    assert [row.line for row in quarantined_lines] == [
        line
        for line in LDIF_DUMP[LDIF_DUMP.index("dn: cn=broken") :].split("\n")
        if line
    ]


def test_large_lf_and_crlf_dumps_in_one_directory_are_each_read_in_parallel(
    spark, tmp_path
):
    line_endings = {"lf": "\n", "crlf": "\r\n"}
    for name, newline in line_endings.items():
        text = "".join(
            f"dn: cn={name}{n}\ndescription: {'x' * (n % 50)}\n {n}\n\n"
            for n in range(2000)
        )
        (tmp_path / f"{name}.ldif").write_bytes(text.replace("\n", newline).encode())
    with override_spark_conf(spark, SMALL_PARTITIONS_CONF):
        file_partitions = (
            ldif.read_file_lines(spark, str(tmp_path))
            .select("file", F.spark_partition_id())
            .distinct()
        )
        assert [
            row["count"] > 10
            for row in file_partitions.groupBy("file").count().collect()
        ] == [True, True]
        entries = ldif.read_dump(spark, str(tmp_path)).entries
    expected = [
        (f"cn={name}{n}", [f"{'x' * (n % 50)}{n}"])
        for name in line_endings
        for n in range(2000)
    ]
    assert_same_rows(entries.select("dn", entries.attrs["description"]), expected)


def test_ranged_members_are_imported_without_collecting_into_one_row(
    spark, tmp_path, output_dir
):
    members = [f"cn=user{n}" for n in range(3000)]
    lines = [
        f"member;range={'0-1499' if n < 1500 else '1500-*'}: {member}"
        for n, member in enumerate(members)
    ]
    folded_line = "info: " + "\n ".join("y" * 3000)
    dump_path = tmp_path / "dump.ldif"
    dump_path.write_text(
        "\n".join(["dn: cn=all", *lines, folded_line, "objectClass: group"])
    )
    with override_spark_conf(
        spark, SMALL_PARTITIONS_CONF
    ), capture_writes() as written_tables:
        values = imports.import_ldif(spark, str(dump_path), EXAMPLE, output_dir)

    member_values = [
        ("member", pos, member) for pos, member in enumerate(members, start=1)
    ]
    assert_same_rows(
        values.drop("dn"),
        [*member_values, ("info", 1, "y" * 3000), ("objectclass", 1, "group")],
    )
    assert_same_rows(
        Tables.at(spark, output_dir).group_members,
        [("cn=all", member) for member in members],
    )
    for table in written_tables:
        row_json = F.to_json(F.struct("*"))
        assert (
            spark.read.parquet(table.path)
            .where(F.regexp_count(row_json, F.lit("cn=user")) > 2)
            .isEmpty()
        )


def test_json_lines_import_produces_usable_directory_export(
    spark, awkward_dir, tmp_path, output_dir
):
    entries = generate_edge_case_site(seed=1)["dir_entries"]
    malformed_lines = [
        '{"dn": "cn=cut off',
        '{"dn": "cn=x", "attrs": 5}',
        '{"dn": "cn=y", "attrs": {"cn": [], "CN": []}}',
    ]
    export_path = tmp_path / "export.jsonl"
    export_path.write_text(
        "\n".join(
            [
                *malformed_lines,
                "",
                *(json.dumps({"dn": dn, "attrs": attrs}) for dn, attrs in entries),
            ]
        )
    )

    summaries = imports.import_json_lines(spark, str(export_path), EXAMPLE, output_dir)
    assert_matches_sql(summaries, awkward_dir, sql.load_statement("entry_summaries"))
    assert_matches_sql(
        snapshots.user_snapshot(spark, output_dir),
        awkward_dir,
        sql.load_statement("user_snapshot"),
    )
    problems = spark.read.parquet(f"{output_dir}/quarantine").groupBy("problem").count()
    assert_same_rows(
        problems,
        [
            ("unreadable", 2),
            ("repeated_attribute", 1),
            ("no_dn", entries.count((None, None))),
        ],
    )


def test_invalid_hr_rows_are_reported_and_still_loaded(spark, tmp_path, output_dir):
    persons = [*CLINIC_SITE["persons"], ("009", " Padded")]
    imports.hr_import(
        spark, write_inputs(tmp_path, CLINIC_SITE | {"persons": persons}), output_dir
    )
    assert_same_rows(Tables.at(spark, output_dir).persons, persons)
    expected = [
        ("persons", '{"id":"009","description":" Padded"}', ["padded_name"], 1),
        ("departments", '{"id":"C","description":" Library "}', ["padded_name"], 1),
        ("posts", '{"id":"Y","description":" Porter "}', ["padded_name"], 1),
    ]
    assert_same_rows(spark.read.parquet(f"{output_dir}/faulty_rows"), expected)


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"id": ["1"]}, "description should be string but is missing"),
        ({"id": [1], "description": ["a"]}, "is bigint"),
    ],
)
def test_schema_mismatch_fails_import_before_writing(
    spark, tmp_path, output_dir, columns, message
):
    input_dir = write_inputs(tmp_path, CLINIC_SITE)
    pq.write_table(pa.table(columns), tmp_path / "posts.parquet")
    with pytest.raises(SchemaError, match=message):
        imports.hr_import(spark, input_dir, output_dir)
    assert not Path(output_dir).exists()
