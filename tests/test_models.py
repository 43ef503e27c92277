"""Tests for the ML jobs, evaluated on held-out records."""

from __future__ import annotations

import hashlib
import itertools
from datetime import date

import pandas as pd
import pytest

from rostersync.models import eligibility, roles, suggestions
from rostersync.models.classifier import TokenClassifier
from rostersync.plans import learning, sql
from rostersync.settings import EXAMPLE
from rostersync.sources.tables import Tables
from tests.awkward import generate_edge_case_site
from tests.support import (
    assert_same_rows,
    get_dataset_dir,
    create_df,
    run_sql,
    create_input_tables,
    write_inputs,
)

(ARCHIVE,) = EXAMPLE.archive_departments
UNIT_OUS = tuple("," + ou.lower() for ou in (EXAMPLE.department_ou, EXAMPLE.post_ou))


def to_pandas(df):
    return df.toArrow().to_pandas(date_as_object=False)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def is_manually_managed(group_dn):
    return not group_dn.replace("\\,", "").endswith(UNIT_OUS)


def split_memberships(rows):
    """Split memberships deterministically into training and held-out sets."""
    pairs = {
        (group.lower(), member.lower()) for group, member in rows if member is not None
    }
    sampled = {
        pair
        for pair in pairs
        if hashlib.sha256("|".join(pair).encode()).hexdigest().startswith("0")
    }
    held_out = {pair for pair in sampled if is_manually_managed(pair[0])}
    return pairs - held_out, held_out


def test_titles_predict_eligibility_and_saved_model_scores_new_posts(spark, output_dir):
    posts = to_pandas(
        learning.post_eligibility_model(spark, get_dataset_dir("sf0.1"), output_dir)
    )
    held_out = posts[posts.held_out]
    assert compute_roc_auc(held_out.listed, held_out.score) >= 0.85

    titles_df = create_df(
        spark,
        [("Инженер",), ("  ИНЖЕНЕР ",), (None,), ("Сторож",)],
        "description string",
    )
    scored_df = eligibility.score(
        TokenClassifier.load(f"{output_dir}/eligibility_model"), titles_df
    )
    engineer, engineer_uppercase, null_title, watchman = (
        row.score for row in scored_df.collect()
    )
    assert 1 > engineer == engineer_uppercase > null_title > watchman > 0


def test_eligibility_training_ignores_held_out_labels(spark, tmp_path):
    titles = [
        "Senior nurse",
        " PORTER ",
        "nurse, ward 2",
        "Senior porter",
        None,
        "",
        "Nurse\n",
    ]
    posts = [(f"{n:03d}", titles[n % 7]) for n in range(140)]
    nurse_posts = {post for post, title in posts if "nurse" in (title or "").lower()}

    def train_and_score(name, eligible_posts):
        site = {
            "posts": posts,
            "eligible_posts": [
                (post,) for post in [*eligible_posts, *eligible_posts, "unknown"]
            ],
        }
        return learning.post_eligibility_model(
            spark, write_inputs(tmp_path / name, site)
        ).select("id", "score")

    result_df = train_and_score("true", nurse_posts)
    assert {row.id for row in result_df.where("score > 0.5").collect()} == nurse_posts
    assert_same_rows(
        train_and_score("flipped", nurse_posts ^ {post for post, _ in posts[::5]}),
        result_df,
    )


def test_early_leaver_model_predicts_short_employments(spark):
    hires = to_pandas(learning.early_leaver_model(spark, get_dataset_dir("sf0.01")))
    labeled_hires = hires[hires.recept_date < "2019-06-15"]
    left_early = (labeled_hires.leave_date - labeled_hires.recept_date).dt.days < 365
    assert compute_roc_auc(left_early, labeled_hires.score) >= 0.75
    assert labeled_hires.score.mean() == pytest.approx(left_early.mean(), abs=0.05)


def test_early_leaver_model_uses_post_without_leakage_from_leave_date_or_archive(
    spark, tmp_path
):
    site = generate_edge_case_site(seed=1)
    past_hire_date = date(2010, 1, 1)
    recent_hire_date = date(2018, 1, 1)
    past_hires = [
        (f"{n}", ARCHIVE, "summer", past_hire_date, date(2010, 3, 1))
        for n in range(100)
    ]
    past_hires += [(f"{n}", None, "tenured", past_hire_date, None) for n in range(100)]
    recent_hires = itertools.product(
        ["new"],
        [None, ARCHIVE],
        ["summer", "tenured"],
        [recent_hire_date],
        [None, recent_hire_date],
    )
    site["employees"] += [*past_hires, *recent_hires]
    site["posts"] += [("summer", "Summer help"), ("tenured", "Tenured professor")]

    hires = to_pandas(learning.early_leaver_model(spark, write_inputs(tmp_path, site)))
    assert hires.score.between(0, 1).all() and not hires.duplicated().any()
    (summer_score,), (tenured_score,) = (
        hires[hires.person_id == "new"].groupby("current_post_id").score.unique()
    )
    assert summer_score > 0.8 and tenured_score < 0.2


def test_owner_matching_handles_alternate_spellings(spark):
    input_dir = get_dataset_dir("sf0.01")
    ground_truth_sql = """
        SELECT distinguished_name AS dn, san LIKE '%$' AS computer, list(id) AS owners,
               coalesce(bool_or(display_name = trim(description, ' ')), false) AS same_name
        FROM ad_users LEFT JOIN person_san USING (san) LEFT JOIN persons ON id = person_id GROUP BY ALL
    """
    accounts = to_pandas(learning.account_owner_matching(spark, input_dir)).merge(
        run_sql(input_dir, ground_truth_sql).df()
    )
    accounts["right"] = [
        row.person_id in list(row.owners) for row in accounts.itertuples()
    ]
    held_out = accounts[accounts.held_out]
    assert len(held_out) >= 300 and held_out.right.mean() >= 0.9
    assert held_out[~held_out.same_name].right.mean() >= 0.5
    assert accounts[accounts.computer].person_id.isna().all()


def test_owner_matching_handles_reordered_abbreviated_misspelled_and_transliterated_names(
    spark, tmp_path
):
    # Synthetic people. Each account spells its owner's name in one of six ways.
    syllables = {
        "бо": "bo",
        "жи": "zhi",
        "ку": "ku",
        "ля": "lya",
        "ще": "shche",
        "ха": "kha",
        "ту": "tu",
    }
    persons = [("null", None)]
    display_names = {"ws1$": "Бобобов Иван Ильич", "desk": "Front desk", "blank": ""}
    for n, parts in enumerate(itertools.product(syllables, repeat=3)):
        surname = "".join(parts).title() + "в"
        latin_surname = "".join(map(syllables.get, parts)).title() + "v"
        persons.append((f"{n}", f" {surname} Иван Ильич"))
        name_formats = [
            "{0} Иван Ильич",
            "Иван {0}",
            "{0} И.И.",
            "{0} Ивн Ильич",
            "{1} Ivan Ilich",
            "{1}, Ivan",
        ]
        display_names[f"{n}"] = name_formats[n % 6].format(surname, latin_surname)
    site = {
        "persons": persons,
        "person_san": [(person, person) for person, _ in persons * 2],
        "ad_users": [
            (name, login, "", name, name, "", "", "", f"cn={login}")
            for login, name in display_names.items()
        ],
    }
    result_df = learning.account_owner_matching(
        spark, write_inputs(tmp_path, site)
    ).select("dn", "held_out", "person_id")
    held_out = [(f"cn={person}", True, person) for person, _ in persons[1::5]]
    assert_same_rows(
        result_df,
        held_out
        + [(f"cn={login}", False, None) for login in ("ws1$", "desk", "blank")],
    )


def test_owner_matching_resolves_typos_among_similar_names_regardless_of_id(
    spark, tmp_path
):
    # Synthetic people who differ only by surname. Each account has a typo in the last letter of the surname.
    surnames = [
        "Pet" + "".join(parts) + "ov"
        for parts in itertools.product(["ukh", "ar", "elm", "its", "yan"], repeat=3)
    ]
    surnames.insert(60, "Petrov")
    site = {
        "persons": [
            (f"{n:03d}", f"{surname} Ivan Ilich") for n, surname in enumerate(surnames)
        ],
        "person_san": [(f"{n}", f"{n:03d}") for n in range(len(surnames))],
        "ad_users": [
            ("", f"{n}", "", "", f"{name[:-1]}f Ivan Ilich", "", "", "", name)
            for n, name in enumerate(surnames)
        ],
    }
    result_df = learning.account_owner_matching(
        spark, write_inputs(tmp_path, site)
    ).select("dn", "person_id")
    assert_same_rows(
        result_df,
        [(surname, f"{n:03d}") for n, surname in enumerate(surnames) if n % 5 == 0],
    )


def test_each_unmapped_or_held_out_edge_case_account_gets_one_proposal(
    spark, awkward_dir
):
    proposals = to_pandas(learning.account_owner_matching(spark, awkward_dir))
    unmapped_sql = """
        SELECT distinguished_name FROM ad_users
        WHERE san NOT IN (SELECT san FROM person_san WHERE right(person_id, 1) NOT IN ('0', '5'))
    """
    assert_same_rows(zip(proposals.dn), run_sql(awkward_dir, unmapped_sql).fetchall())
    assert proposals.score.isna().equals(proposals.person_id.isna())


def test_suggestions_recover_held_out_memberships(spark):
    input_dir = get_dataset_dir("sf0.01")
    _, held_out = split_memberships(run_sql(input_dir, "FROM group_members").fetchall())
    suggested = {
        (row.group_dn, row.member_dn)
        for row in learning.group_suggestions(spark, input_dir).collect()
    }
    assert len(held_out & suggested) >= 0.5 * len(held_out) >= 250


def test_suggestions_include_groups_of_department_peers(spark, tmp_path):
    rows = [("cn=empty", None)]
    for unit, n in itertools.product(range(20), range(12)):
        groups = [
            f"CN=dept{unit},{EXAMPLE.department_ou}",
            *(f"cn=share{unit}.{k}" for k in range(3)),
        ]
        rows += [
            (group, member)
            for group in groups
            for member in (f"cn=u{unit}.{n}", f"CN=U{unit}.{n}")
        ]
    result_df = learning.group_suggestions(
        spark, write_inputs(tmp_path, {"group_members": rows})
    )
    _, held_out = split_memberships(rows)
    assert held_out and held_out <= {
        (row.group_dn, row.member_dn) for row in result_df.where("pick <= 3").collect()
    }


def test_suggestions_use_second_department_and_larger_manually_managed_groups(spark):
    def make_memberships(groups, prefix, size, *extra_members):
        return list(
            itertools.product(
                groups, [*(f"{prefix}{n}" for n in range(size)), *extra_members]
            )
        )

    small_dept, large_dept = (
        f"cn={name},{EXAMPLE.department_ou}".lower() for name in ("small", "large")
    )
    pairs = [
        *make_memberships([f"popular{n}" for n in range(6)], "x", 100),
        *make_memberships([small_dept], "s", 9, "ann"),
        *make_memberships([large_dept], "l", 12, "ann"),
        *make_memberships(["ledger"], "l", 12),
        *make_memberships(["choir"], "c", 9, "bob"),
        *make_memberships(["lab", "freezer", "scope"], "r", 12, "bob"),
        *make_memberships(["notebook"], "r", 12),
    ]
    result_df = suggestions.suggest_groups(
        create_df(spark, pairs, "group_dn string, member_dn string"), EXAMPLE, count=1
    )
    top_suggestions_df = result_df.where("member_dn IN ('ann', 'bob')").select(
        "member_dn", "group_dn"
    )
    assert_same_rows(top_suggestions_df, [("ann", "ledger"), ("bob", "notebook")])


def test_suggests_up_to_five_new_manually_managed_groups_and_ignores_held_out_pairs(
    spark, tmp_path
):
    rows = generate_edge_case_site(seed=1)["group_members"]
    manual_groups = sorted(
        {group for group, _ in split_memberships(rows)[0] if is_manually_managed(group)}
    )
    train_pairs, held_out = split_memberships(
        rows + [(group, "cn=in nearly all") for group in manual_groups[2:]]
    )
    result_df, train_only_df = (
        learning.group_suggestions(
            spark, write_inputs(tmp_path / name, {"group_members": pairs})
        )
        for name, pairs in (("all", train_pairs | held_out), ("visible", train_pairs))
    )
    assert_same_rows(result_df, train_only_df)

    by_member = to_pandas(result_df).sort_values("pick").groupby("member_dn")
    assert set(by_member.groups) == {member for _, member in train_pairs}
    for member, member_suggestions in by_member:
        candidates = {
            group for group in manual_groups if (group, member) not in train_pairs
        }
        assert member_suggestions.pick.tolist() == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert (
            member_suggestions.group_dn.is_unique
            and set(member_suggestions.group_dn) <= candidates
        )
        assert member_suggestions.score.is_monotonic_decreasing


def test_mined_roles_generalize_to_held_out_staff(spark):
    input_dir = get_dataset_dir("sf0.01")
    held_out_filter = "right(person_id, 1) IN ('0', '5')"
    tables = Tables.at(spark, input_dir)
    mined_roles = to_pandas(
        roles.mine_roles(
            tables.replacing(
                employees=tables.employees.where(f"NOT {held_out_filter}")
            ),
            EXAMPLE,
        )
    )

    held_out_staff_sql = f"""
        WITH employees AS (FROM main.employees WHERE {held_out_filter})
        SELECT kind, id AS unit_id, lower(member_dn) AS member_dn FROM ({sql.load_statement("staff_accounts")})
    """
    predictions = mined_roles.merge(run_sql(input_dir, held_out_staff_sql).df())
    predicted_pairs = set(zip(predictions.group_dn, predictions.member_dn, strict=True))
    actual_pairs = set(
        run_sql(input_dir, sql.load_statement("member_pairs")).fetchall()
    )
    assert len(predicted_pairs & actual_pairs) >= 0.7 * len(predicted_pairs) >= 300


def test_role_mining_recovers_synthetic_roles(spark):
    groups_by_unit = {
        "lab1": {"scope", "freezer"},
        "lab2": {"scope", "freezer"},
        "office": {"ledger"},
    }
    staff = [(f"{unit}.{n}", unit, n) for unit in groups_by_unit for n in range(30)]
    grants = [
        (group, person)
        for person, unit, n in staff
        if n > 0
        for group in groups_by_unit[unit]
    ]
    grants += [("wifi", person) for person, _, _ in staff]
    noise = [(f"private{n % 7}", person.upper()) for person, _, n in staff] + [
        ("empty", None)
    ]
    tables = create_input_tables(
        spark,
        employees=[(person, unit, None, None, None) for person, unit, _ in staff]
        + [(None,) * 5],
        person_san=[(person, person) for person, _, _ in staff],
        ad_users=[("", person, *[""] * 6, person) for person, _, _ in staff],
        group_members=grants + grants[:9] + noise,
    )
    expected = [
        *(
            (1, unit, group, 30, 29)
            for unit in ("lab1", "lab2")
            for group in groups_by_unit[unit]
        ),
        (2, None, "wifi", 90, 90),
        (3, "office", "ledger", 30, 29),
    ]
    assert_same_rows(
        roles.mine_roles(tables, EXAMPLE).select(
            "role_id", "unit_id", "group_dn", "staff", "holders"
        ),
        expected,
    )


@pytest.mark.parametrize("hub_degree", [0, 32, 100])
def test_mined_roles_are_independent_of_hub_degree(spark, hub_degree):
    hubs, units, role_groups = (
        [f"{name}{n}" for n in range(size)]
        for name, size in [("hub", 30), ("unit", 33), ("group", 33)]
    )
    staff = [
        *itertools.product(hubs, units),
        ("ordinary", "unit0"),
        ("hub0", "small"),
        ("a", "small"),
        ("b", "small"),
    ]
    persons = {person for person, _ in staff}
    tables = create_input_tables(
        spark,
        employees=[(person, unit, None, None, None) for person, unit in staff],
        person_san=[(person, person) for person in persons],
        ad_users=[("", person, *[""] * 6, person) for person in persons],
        group_members=[
            *itertools.product(role_groups, hubs),
            ("group0", "ordinary"),
            ("group1", "a"),
            ("group1", "b"),
        ],
    )
    expected = dict.fromkeys(itertools.product(units, role_groups), 30) | {
        ("unit0", "group0"): 31,
        ("small", "group1"): 3,
    }
    result_df = roles.mine_roles(
        tables, EXAMPLE, base_confidence=1.0, min_grants=3, hub_degree=hub_degree
    )
    assert_same_rows(
        result_df.select("unit_id", "group_dn", "holders"),
        [(*key, count) for key, count in expected.items()],
    )
