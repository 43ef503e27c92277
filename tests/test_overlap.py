"""Tests for group comparisons, using adversarial memberships that target their optimizations."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rostersync.operators import membership, nesting, overlap, peers
from rostersync.plans import sql
from rostersync.settings import EXAMPLE
from rostersync.sources import schemas
from rostersync.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    run_sql,
    write_inputs,
)


def test_finds_all_similar_pairs_across_group_sizes(spark, tmp_path):
    rng, pairs = random.Random(3), []
    for cluster in range(60):
        members = [
            f"user{n}"
            for n in rng.sample(range(400), rng.choice([3, 6, 8, 16, 40, 90]))
        ]
        for variant in range(6):
            sampled = rng.sample(members, round(len(members) * rng.uniform(0.8, 1)))
            extra = [f"user{rng.randrange(400)}"] * rng.randrange(2)
            pairs += [
                (f"list{cluster}.{variant}", member)
                for member in [*sampled, *extra, "backup", "monitor"]
            ]
    result_df = overlap.similar_groups(create_df(spark, pairs, schemas.GROUP_MEMBERS))
    assert_matches_sql(
        result_df,
        write_inputs(tmp_path, {"group_members": pairs}),
        sql.load_statement("similar_groups"),
    )


def test_accounts_in_every_group_generate_no_candidate_pairs(spark):
    service_accounts = [f"service{n}" for n in range(8)]
    pairs = [
        (f"group{n}", member)
        for n in range(300)
        for member in [*service_accounts, f"head{n}", f"deputy{n}"]
    ]
    pairs = create_df(spark, pairs, schemas.GROUP_MEMBERS)
    group_sizes_df = pairs.groupBy("group_dn").agg(F.count("*").alias("set_size"))
    assert overlap._generate_candidate_pairs(
        pairs, group_sizes_df, Fraction(4, 5)
    ).isEmpty()


@pytest.mark.parametrize("hub_degree", [0, 3])
def test_outliers_are_independent_of_hub_degree(spark, tmp_path, hub_degree):
    rng = random.Random(4)
    units = [f"cn=dept{n},{EXAMPLE.department_ou}" for n in range(8)]
    grants = [f"cn=share{n}" for n in range(90)]
    pairs = []
    for n in range(400):
        degree = 6 if n < 5 else rng.choice([1, 1, 2])
        pairs += [
            (group, f"user{n}")
            for group in rng.sample(units, degree) + rng.sample(grants, degree**2)
        ]
    input_dir = write_inputs(tmp_path, {"group_members": pairs})
    assert (
        run_sql(input_dir, sql.load_statement("peer_outliers"))
        .filter("best_share > 0")
        .fetchall()
    )
    result_df = peers.peer_outliers(
        Tables.at(spark, input_dir).group_members, EXAMPLE, hub_degree=hub_degree
    )
    assert_matches_sql(result_df, input_dir, sql.load_statement("peer_outliers"))


def test_removing_all_redundant_memberships_preserves_effective_access(
    spark, awkward_dir, tmp_path
):
    group_members_df = Tables.at(spark, awkward_dir).group_members
    redundant_df = nesting.find_redundant_members(group_members_df, EXAMPLE).drop(
        "through_group"
    )
    assert not redundant_df.isEmpty()
    remaining_pairs = (
        membership.member_pairs(group_members_df).subtract(redundant_df).collect()
    )
    all_groups = [(row.group_dn, None) for row in group_members_df.collect()]

    access_sql = (
        f"SELECT group_dn, member_dn FROM ({sql.load_statement('effective_members')})"
    )
    pruned_dir = write_inputs(tmp_path, {"group_members": remaining_pairs + all_groups})
    assert_same_rows(
        run_sql(pruned_dir, access_sql).fetchall(),
        run_sql(awkward_dir, access_sql).fetchall(),
    )
