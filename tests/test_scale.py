"""Tests for physical plans on large tables: scans, shuffles and correctness under data skew."""

from __future__ import annotations

import re

import pytest

from rostersync.plans import accounts, group_reports, groups, snapshots, sql, sync
from tests.clinic import CLINIC_SITE, group_dn, user_dn
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    override_spark_conf,
    get_physical_plan,
    write_inputs,
    capture_writes,
)


def test_new_accounts_prunes_columns_pushes_down_filters_and_forces_no_broadcast(
    spark, clinic_dir
):
    with override_spark_conf(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_physical_plan(accounts.new_accounts(spark, clinic_dir))
    columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*?)>", plan)))
    )
    assert columns == {
        "id",
        "description",
        "person_id",
        "current_post_id",
        "recept_date",
        "leave_date",
        "uname",
        "san",
    }
    assert "PushedFilters: [Or(IsNull(leave_date)" in plan
    assert "Broadcast" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    ("job", "column", "exchanges"),
    [
        (accounts.provision_users, "attrs", 24),
        (groups.sync_groups, "attrs", 42),
        (snapshots.group_snapshot, "attrs", 1),
        (groups.sync_memberships, "attrs", 17),
        (groups.department_membership, "leave_date", 16),
    ],
)
def test_source_table_is_scanned_once_and_shuffle_count_is_bounded(
    spark, clinic_dir, job, column, exchanges
):
    with override_spark_conf(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ), capture_writes() as written_tables:
        plans = "\n".join(
            [
                get_physical_plan(job(spark, clinic_dir)),
                *(table.plan for table in written_tables),
            ]
        )
    assert len(re.findall(rf"ReadSchema: .*\b{column}:", plans)) == 1
    assert plans.count("Exchange ") <= exchanges


def test_review_sample_applies_partial_window_group_limit_before_shuffle(
    spark, clinic_dir
):
    plan = get_physical_plan(group_reports.access_review_sample(spark, clinic_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_full_sync_matches_sql_with_skewed_name_department_and_entry(spark, tmp_path):
    same_name_ids = [f"n{number}" for number in range(3000)]
    site = CLINIC_SITE | {
        "persons": CLINIC_SITE["persons"]
        + [(person, "Ivanov Ivan Petrovich") for person in same_name_ids],
        "employees": CLINIC_SITE["employees"]
        + [(person, "A", "X", None, None) for person in same_name_ids + ["1"] * 3000],
        "dir_entries": CLINIC_SITE["dir_entries"]
        + CLINIC_SITE["dir_entries"][-1:] * 3000,
        "group_members": CLINIC_SITE["group_members"]
        + [(group_dn("deptA"), user_dn(person)) for person in same_name_ids],
    }
    input_dir = write_inputs(tmp_path, site)
    with override_spark_conf(spark, LARGE_DATA_CONF):
        assert_matches_sql(
            sync.full_sync_one_pass(spark, input_dir),
            input_dir,
            sql.load_statement("full_sync_one_pass"),
        )
