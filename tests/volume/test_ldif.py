"""Tests for reading LDIF dumps. All data, including malformed records, is synthetic."""

from __future__ import annotations

import pytest

from rostersync.sources import ldif
from tests.support import assert_same_rows, override_spark_conf
from tests.volume.shuffles import measure_shuffles


def test_regular_record_lines_are_not_shuffled(spark, tmp_path):
    (tmp_path / "dump.ldif").write_text(
        "".join(f"dn: cn={n}\nsn: a\n b{n}\n\n" for n in range(1000))
    )
    entries, shuffled_rows, _ = measure_shuffles(
        spark, lambda: ldif.read_dump(spark, str(tmp_path)).entries
    )
    assert dict(entries) == {f"cn={n}": {"sn": [f"ab{n}"]} for n in range(1000)}
    assert shuffled_rows < 100


@pytest.mark.parametrize("batch_size", [1, 11, 10_000])
def test_records_and_line_numbers_are_independent_of_batch_and_split_boundaries(
    spark, tmp_path, batch_size
):
    text = "".join(
        f"dn: cn={n}\nmember: a\n b\n# note\n on\nmember: c\n\ndn: x\nbad\n\n"
        for n in range(40)
    )
    (tmp_path / "dump.ldif").write_text(text)
    conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size),
        "spark.sql.files.maxPartitionBytes": "331",
    }
    with override_spark_conf(spark, conf):
        dump = ldif.read_dump(spark, str(tmp_path))
    assert_same_rows(
        dump.members,
        [(f"cn={n}", *member) for n in range(40) for member in [(1, "ab"), (2, "c")]],
    )
    malformed_lines = [
        (start, start + offset, line)
        for start in range(8, 400, 10)
        for offset, line in enumerate(["dn: x", "bad"])
    ]
    assert_same_rows(dump.faulty_lines.drop("file"), malformed_lines)
