"""Tests for matching accounts to their owners. All personal data is synthetic."""

from __future__ import annotations

import itertools

from rostersync.plans import learning
from tests.support import write_inputs, capture_writes


def test_does_not_materialize_one_row_per_name_character(spark, tmp_path):
    syllables = ["ukh", "ar", "elm", "its", "yan"]
    names = [
        f"Pet{''.join(parts)}ov Konstantin Aleksandrovich"
        for parts in itertools.product(syllables, repeat=3)
    ]
    inputs = {
        "persons": [(f"{n}", name) for n, name in enumerate(names)],
        "person_san": [(f"{n}", f"{n}") for n in range(len(names))],
        "ad_users": [
            ("", f"{n}", "", "", name, "", "", "", f"{n}")
            for n, name in enumerate(names)
        ],
    }
    with capture_writes() as written_tables:
        matches_df = learning.account_owner_matching(
            spark, write_inputs(tmp_path, inputs)
        )
    assert matches_df.where("dn = person_id").count() == len(names) // 5
    assert max(
        spark.read.parquet(table.path).count() for table in written_tables
    ) < 10 * len(names)
