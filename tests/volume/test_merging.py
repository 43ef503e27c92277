"""Tests for merging a change set that is too large to broadcast."""

from __future__ import annotations

from rostersync.operators import merge
from rostersync.sources import schemas
from tests.support import assert_same_rows, create_df
from tests.volume.shuffles import measure_shuffles


def test_members_of_groups_in_other_containers_are_not_shuffled(spark):
    memberships = [(f"cn=share{n % 5},ou=access", f"cn=user{n}") for n in range(5000)]
    new_memberships = [("cn=sales,ou=units", f"cn=user{n}") for n in range(300)]
    changes_df = create_df(
        spark,
        [
            (4, "add_value", group, "member", member)
            for group, member in new_memberships
        ],
        schemas.CHANGES,
    )
    merged, shuffled_rows, _ = measure_shuffles(
        spark,
        lambda: merge.merge_members(
            create_df(spark, memberships, schemas.GROUP_MEMBERS), changes_df
        ),
    )
    assert_same_rows(merged, memberships + new_memberships)
    assert shuffled_rows < len(memberships) / 2


def test_attributes_of_entries_in_other_containers_are_not_shuffled(spark):
    users = {f"cn=user{n},ou=people": {"info": ["x" * 1000]} for n in range(1000)}
    groups = [f"cn=unit{n},ou=units" for n in range(200)]
    export_df = create_df(
        spark,
        (users | dict.fromkeys(groups, {"info": ["old"]})).items(),
        schemas.DIR_ENTRIES,
    )
    changes_df = create_df(
        spark,
        [(2, "replace_attr", group.upper(), "info", "new") for group in groups],
        schemas.CHANGES,
    )
    merged, _, shuffled_bytes = measure_shuffles(
        spark, lambda: merge.merge_entries(export_df, changes_df)
    )
    assert dict(merged) == users | dict.fromkeys(groups, {"info": ["new"]})
    assert shuffled_bytes < 500 * len(users)
