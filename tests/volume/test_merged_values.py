"""Tests for flattening a merged directory to one row per attribute value."""

from __future__ import annotations

from rostersync.plans import sql, sync
from tests.clinic import CLINIC_SITE
from tests.support import assert_same_rows, run_sql, write_inputs
from tests.volume.shuffles import measure_shuffles


def test_values_of_unique_entries_are_not_shuffled(spark, tmp_path):
    rooms = [
        (f"cn=room{n},ou=rooms", {"info": [f"note{k}" for k in range(50)]})
        for n in range(200)
    ]
    duplicates = [
        ("CN=ROOM0,OU=ROOMS", rooms[0][1]),
        ("cn=hall,ou=rooms", {"info": ["a"], "INFO": ["a"]}),
    ]
    input_dir = write_inputs(
        tmp_path,
        CLINIC_SITE | {"dir_entries": CLINIC_SITE["dir_entries"] + rooms + duplicates},
    )
    merged_df = sync.merge_changes(spark, input_dir)
    values, shuffled_rows, _ = measure_shuffles(spark, lambda: merged_df)
    assert_same_rows(
        values, run_sql(input_dir, sql.load_statement("merge_changes")).fetchall()
    )
    assert shuffled_rows < len(values) / 5
