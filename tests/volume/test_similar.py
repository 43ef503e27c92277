"""Tests for finding groups with nearly identical membership."""

from __future__ import annotations

from rostersync.operators import overlap
from rostersync.sources import schemas
from tests.support import assert_same_rows, create_df
from tests.volume.shuffles import measure_shuffles


def test_similarity_search_does_not_shuffle_dns_at_every_step(spark):
    users = [f"cn=user{n},ou={'x' * 2000}" for n in range(200)]
    memberships = [
        *(("cn=b", user) for user in users),
        *(("cn=a", user) for user in users[20:]),
    ]
    similar_groups, _, shuffled_bytes = measure_shuffles(
        spark,
        lambda: overlap.similar_groups(
            create_df(spark, memberships, schemas.GROUP_MEMBERS)
        ),
    )
    assert_same_rows(similar_groups, [("cn=a", "cn=b", 180, 0.9)])
    assert shuffled_bytes < 5 * sum(map(len, users))
