"""Tests for numeric surrogate keys for DNs."""

from __future__ import annotations

from rostersync.operators import short_keys
from tests.support import assert_same_rows, create_df


def test_names_and_nulls_round_trip_after_hash_collision_on_first_seed(
    spark, monkeypatch
):
    original_key_fn = short_keys._key
    monkeypatch.setattr(
        short_keys,
        "_key",
        lambda name, seed: original_key_fn(name, seed) * min(seed, 1),
    )
    df = create_df(spark, [("a", "b"), ("b", None), ("a", "b")], "x string, y string")
    keys = short_keys.HashKeys.covering(df, "x", "y")
    assert keys.seed == 1
    assert_same_rows(keys.restore(keys.shorten(df, "x", "y"), "x", "y"), df)
