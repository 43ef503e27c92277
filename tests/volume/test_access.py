"""Shuffle volume tests for propagating membership changes through nested groups."""

from __future__ import annotations

from rostersync.operators import nesting
from rostersync.sources import schemas
from tests.support import assert_same_rows, create_df
from tests.volume.shuffles import measure_shuffles


def test_traversal_does_not_shuffle_dns_in_every_iteration(spark):
    users = [f"cn=user{n},ou={'x' * 5000}" for n in range(100)]
    pairs = [
        ("cn=wiki", "cn=unit"),
        *((f"cn=share{k}", user) for user in users for k in range(5)),
    ]
    members_df = create_df(spark, pairs, schemas.GROUP_MEMBERS)
    changes_df = create_df(
        spark,
        [("cn=unit", user, "add_value") for user in users],
        schemas.columns("group_dn member_dn op"),
    )
    result_rows, _, shuffle_bytes = measure_shuffles(
        spark, lambda: nesting.compute_access_changes(members_df, changes_df)
    )
    depths = {"cn=unit": 1, "cn=wiki": 2}
    assert_same_rows(
        result_rows,
        [
            (group, user, "gained", depth)
            for user in users
            for group, depth in depths.items()
        ],
    )
    assert shuffle_bytes < 20 * sum(map(len, users))
