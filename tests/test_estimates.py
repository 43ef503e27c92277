"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from rostersync.operators import group_reports as sketches
from rostersync.operators import name_reports
from rostersync.plans import account_reports, group_reports, sql, staff_reports
from tests.support import get_dataset_dir, run_sql

EXACT_REACH_SQL = r"""
WITH pairs AS (
    SELECT lower(group_dn) AS dn, regexp_extract(dn, '(?s)^(?:[^,\\]|\\.)*,(.*)', 1) AS ou, lower(member_dn) AS member
    FROM group_members WHERE member_dn IS NOT NULL
)
SELECT CASE WHEN dn IS NOT NULL THEN 'group' WHEN ou IS NOT NULL THEN 'ou' ELSE 'all' END, coalesce(dn, ou, ''),
       count(*), count(DISTINCT member)
FROM pairs GROUP BY GROUPING SETS (dn, ou, ())
"""

SORTED_TENURES_SQL = """
SELECT current_post_id, list_sort(list(leave_date - recept_date + 1))
FROM employees WHERE current_post_id IS NOT NULL AND leave_date >= recept_date AND leave_date < DATE '2020-06-15'
GROUP BY ROLLUP (current_post_id)
"""


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_dataset_dir("sf0.1")


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {name for name, count in exact_counts.items() if count >= 0.002 * total} <= {
        row.surname for row in estimates
    }
    for surname, estimate, total_persons in estimates:
        assert (
            exact_counts[surname]
            >= 0.001 * total
            >= abs(estimate - exact_counts[surname])
        )
        assert total_persons == total


def test_approx_group_reach_is_within_five_percent(spark, folder):
    exact = {
        tuple(scope): member_count
        for *scope, member_count in run_sql(folder, EXACT_REACH_SQL).fetchall()
    }
    estimates = {
        tuple(scope): member_count
        for *scope, member_count in group_reports.approx_group_reach(
            spark, folder
        ).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05)


def test_sketches_from_separate_exports_are_mergeable(spark):
    def build_sketch(group, start_id):
        members = spark.range(start_id, start_id + 30_000).select(
            F.lit(f"cn={group},ou=x"), F.col("id").cast("string")
        )
        return sketches.build_member_sketches(members.toDF("group_dn", "member_dn"))

    estimates = sketches.estimate_distinct_members(
        build_sketch("a", 0).union(build_sketch("b", 10_000))
    )
    assert estimates.where("grain = 'all'").first().approx_members == pytest.approx(
        40_000, rel=0.05
    )


def test_tenure_quantiles_are_observed_values_within_rank_error(spark, folder):
    tenures_by_post = dict(run_sql(folder, SORTED_TENURES_SQL).fetchall())
    actual = staff_reports.approx_tenure_quantiles(spark, folder).collect()
    assert {row.post_id: row.employments for row in actual} == {
        post: len(days) for post, days in tenures_by_post.items()
    }
    for post, count, *estimates in actual:
        for quantile, days in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(tenures_by_post[post], days) + 1,
                bisect_right(tenures_by_post[post], days) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_frequent_surnames(spark, folder):
    exact_sql = f"SELECT lower(sn), count(*) FROM ({sql.load_statement('name_parts')}) WHERE sn <> '' GROUP BY 1"
    assert_frequency_estimates(
        account_reports.frequent_surnames(spark, folder).collect(),
        dict(run_sql(folder, exact_sql).fetchall()),
    )


def test_frequent_surnames_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    surname = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 333 < 20, -(row_id % 333))
        .otherwise(row_id)
    )
    persons = spark.range(300_000, numPartitions=6).select(
        F.concat(surname, F.lit(" Ann")).alias("description")
    )
    counts = persons.groupBy(F.substring_index("description", " ", 1)).count()
    assert_frequency_estimates(
        name_reports.find_frequent_surnames(persons).collect(), dict(counts.collect())
    )
