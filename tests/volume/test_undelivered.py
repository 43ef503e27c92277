"""Tests for reconciling a run's changes against a large subsequent export."""

from __future__ import annotations

from rostersync.operators import delivery
from rostersync.sources import schemas
from tests.support import assert_same_rows, create_df, create_input_tables
from tests.volume.shuffles import measure_shuffles


def test_unaffected_values_and_members_are_not_shuffled(spark):
    notes = [f"note{k}" for k in range(50)]
    groups = [f"cn=unit{n},ou=units" for n in range(400)]
    later_export = create_input_tables(
        spark,
        dir_entries=[
            (group, {"info": notes, "displayName": ["new"]}) for group in groups[1:]
        ],
        group_members=[("cn=all,ou=access", f"cn=user{n}") for n in range(10_000)],
    )
    renames = [(2, "replace_attr", group, "displayname", "new") for group in groups]
    addition = (4, "add_value", groups[1], "member", "cn=user1")
    changes_df = create_df(spark, [*renames, addition], schemas.CHANGES)
    unapplied, shuffled_rows, _ = measure_shuffles(
        spark, lambda: delivery.find_unapplied_changes(changes_df, later_export)
    )
    assert_same_rows(
        unapplied, [(*renames[0], "value_missing"), (*addition, "value_missing")]
    )
    assert shuffled_rows < 5000
