"""Tests for reports on the clinic dataset, checked against manually computed rows."""

from __future__ import annotations

from datetime import date

import pytest

from rostersync.plans import (
    account_reports,
    group_reports,
    groups,
    staff_reports,
    steps,
)
from tests.clinic import CLINIC_SITE, SETTINGS, group_dn, make_user_entry, user_dn
from tests.support import assert_same_rows, write_inputs

IVAN, ANNA, PLATO = map(
    user_dn, ("Ivanov Ivan Petrovich", "Orlova Anna Olegovna", "Plato")
)


@pytest.fixture
def clinic_with(tmp_path):
    """Return a factory that writes the clinic dataset with extra rows and returns its directory."""
    return lambda **extra_rows: write_inputs(
        tmp_path,
        CLINIC_SITE
        | {name: CLINIC_SITE[name] + rows for name, rows in extra_rows.items()},
    )


def test_staff_lists_exclude_unknown_units_and_include_group_name(spark, clinic_with):
    input_dir = clinic_with(
        employees=[("1", "gone", "gone", None, None), ("5", "C", None, None, None)]
    )
    assert_same_rows(
        steps.department_staff(spark, input_dir, SETTINGS),
        [("A", "deptA", IVAN), ("C", None, ANNA)],
    )
    assert_same_rows(
        steps.post_staff(spark, input_dir, SETTINGS),
        [("X", "postX", IVAN), ("Y", None, IVAN)],
    )


def test_memberships_are_sorted_by_group_then_member(spark, awkward_dir):
    pairs = [
        (row.group_dn, row.member_dn or "")
        for row in steps.memberships_in_order(spark, awkward_dir).collect()
    ]
    assert len(pairs) > 100 and pairs == sorted(set(pairs))


def test_each_removal_reports_first_matching_reason(spark, clinic_with):
    input_dir = clinic_with(
        group_members=[
            (group_dn("deptB"), member) for member in (IVAN, PLATO, "cn=guest")
        ]
    )
    expected = [
        ("manual", PLATO, "group_unmapped"),
        ("deptB", "cn=guest", "not_in_snapshot"),
        ("deptB", PLATO, "account_unmapped"),
        ("deptB", ANNA, "left"),
        ("postX", ANNA, "left"),
        ("deptB", IVAN, "works_elsewhere"),
    ]
    result_df = groups.removal_reasons(spark, input_dir, SETTINGS).drop("kind")
    assert_same_rows(
        result_df,
        [
            (group_dn(login).lower(), member.lower(), reason)
            for login, member, reason in expected
        ],
    )


def test_groups_are_stale_without_mapping_unit_or_staff(spark, clinic_with):
    input_dir = clinic_with(
        ad_groups=[("Gone", "postG", group_dn("postG"), "postG")],
        post_san=[("postG", "G")],
    )
    expected = [
        ("department", group_dn("manual"), "manual", "unmapped", None),
        ("post", group_dn("postG"), "Gone", "unit_gone", None),
        ("department", group_dn("deptB"), "Accounts", "unstaffed", date(2020, 6, 14)),
    ]
    assert_same_rows(group_reports.stale_groups(spark, input_dir, SETTINGS), expected)


def test_forecast_merges_contiguous_employment_periods(spark, clinic_with):
    periods = [
        (date(2020, 7, 1), date(2020, 7, 10)),
        (date(2020, 7, 11), date(2020, 7, 20)),
        (date(2020, 9, 13),) * 2,
    ]
    input_dir = clinic_with(employees=[("5", "B", None, *period) for period in periods])
    expected = [
        (date(2020, 7, 1), "add_value"),
        (date(2020, 7, 21), "delete_value"),
        (date(2020, 9, 13), "add_value"),
    ]
    result_df = staff_reports.membership_forecast(spark, input_dir, SETTINGS)
    assert_same_rows(
        result_df,
        [(change_date, group_dn("deptB"), ANNA, op) for change_date, op in expected],
    )


def test_transfer_starts_within_a_month_of_leaving(spark, clinic_with):
    start_dates = {
        "5": date(2020, 7, 15),
        "6": date(2020, 7, 17),
        "2": date(2020, 12, 1),
    }
    input_dir = clinic_with(
        employees=[
            (person, "C", "X", start_date, None)
            for person, start_date in start_dates.items()
        ]
    )
    expected = [("5", date(2020, 6, 14), date(2020, 7, 15), "B", "C")]
    assert_same_rows(staff_reports.staff_transfers(spark, input_dir), expected)


def test_provisioning_delay_is_measured_from_first_eligible_hire_to_first_account(
    spark, clinic_with
):
    accounts = [
        ("3", "early", "20190108"),
        ("3", "second", "20190601"),
        ("6", "late", "20190131"),
        ("8", "odd", "20190231"),
    ]
    input_dir = clinic_with(
        person_san=[(login.upper(), person) for person, login, _ in accounts],
        dir_entries=[
            make_user_entry(login, login, whenCreated=[f"{created_date}090000.0Z"])
            for _, login, created_date in accounts
        ],
    )
    assert_same_rows(
        account_reports.provisioning_delay(spark, input_dir), [(2019, 2, 1, 7, 30, 30)]
    )


def test_coverage_counts_distinct_persons_at_every_grain(spark, clinic_dir):
    expected = [
        *[("both", "A", "X", 5, 1), ("both", "A", "Y", 2, 1), ("both", "C", "X", 1, 0)],
        *[("department", "A", None, 6, 1), ("department", "C", None, 1, 0)],
        *[("post", None, "X", 6, 1), ("post", None, "Y", 2, 1)],
        ("all", None, None, 7, 1),
    ]
    result_df = account_reports.account_coverage(spark, clinic_dir, SETTINGS)
    assert_same_rows(result_df, [(*row, row[-1] / row[-2]) for row in expected])


def test_access_changes_follow_nesting_and_exclude_access_retained_via_another_path(
    spark, clinic_with
):
    dept_a, dept_b, manual_group, post_x = (
        group_dn(login).lower() for login in ("deptA", "deptB", "manual", "postX")
    )
    nested_pairs = [
        ("cn=wiki", dept_a),
        ("cn=wiki", dept_b),
        ("cn=wiki", ANNA),
        ("cn=all", "cn=wiki"),
    ]
    nested_pairs += [(dept_b, "cn=temps"), ("cn=temps", "cn=tom")]
    expected = [
        *(
            (group, IVAN.lower(), "gained", depth)
            for group, depth in [(dept_a, 1), ("cn=wiki", 2), ("cn=all", 3)]
        ),
        *(
            (group, "cn=tom", "lost", depth)
            for group, depth in [(dept_b, 2), ("cn=wiki", 3), ("cn=all", 4)]
        ),
        *((group, ANNA.lower(), "lost", 1) for group in (dept_b, post_x)),
        (manual_group, PLATO.lower(), "lost", 1),
    ]
    assert_same_rows(
        group_reports.effective_access_changes(
            spark, clinic_with(group_members=nested_pairs), SETTINGS
        ),
        expected,
    )
