"""Tests for comparing two large exports."""

from __future__ import annotations

from rostersync.operators import delivery
from tests.support import assert_same_rows, create_input_tables
from tests.volume.shuffles import measure_shuffles


def test_only_changed_entries_are_compared_value_by_value(spark):
    entries = [
        (f"cn=user{n}", {"info": [f"note{k}" for k in range(50)]}) for n in range(200)
    ]
    earlier_export = create_input_tables(
        spark, dir_entries=[*entries, ("cn=bare", None)]
    )
    later_export = create_input_tables(
        spark,
        dir_entries=[
            *entries,
            ("CN=USER0", {"INFO": ["more"]}),
            ("cn=bare", {"sn": ["a"]}),
        ],
    )
    diff, shuffled_rows, _ = measure_shuffles(
        spark, lambda: delivery.diff_exports(earlier_export, later_export)
    )
    assert_same_rows(
        diff,
        [
            ("add_value", "cn=user0", "info", "more"),
            ("add_value", "cn=bare", "sn", "a"),
        ],
    )
    assert shuffled_rows < 10 * len(entries)
