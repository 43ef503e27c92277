"""Tests for account and mailbox name generation. All people are fictional."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from rostersync.functions import digits
from rostersync.operators import mailboxes, name_reports, naming
from rostersync.plans import account_reports, sql
from rostersync.sources import schemas
from tests.clinic import CLINIC_SITE, SETTINGS, make_user_entry, user_dn
from tests.support import assert_matches_sql, assert_same_rows, create_df, write_inputs

PEOPLE = [
    ("1", "Aa Ann Mei"),
    ("2", "Bb Ann Mei"),
    ("3", "Cc Ann Mei"),
    ("4", "Dd Ann Mei"),
    ("5", "Plato"),
]
DUPLICATE_NAME_PERSON = ("6", "aa ann mei")
EXISTING_ACCOUNTS = [
    ("Bb Ann Mei", "bbam"),
    ("CcAnn Mei", "CcAM"),
    ("", "CcAM2"),
    ("", "DdAM7"),
    *[("Plato", "")] * 9,
]


def apply_naming_rule(spark, rule):
    persons_df = naming.name_parts(
        create_df(spark, [*PEOPLE, DUPLICATE_NAME_PERSON], schemas.INPUTS["persons"])
    )
    return rule(
        persons_df, create_df(spark, EXISTING_ACCOUNTS, "uname string, san string")
    ).select("id", "cn", "san")


def test_counting_rule_misses_suffixed_logins_and_multiword_names(spark):
    expected = [
        ("1", "Aa Ann Mei", "AaAM"),
        ("2", "Bb Ann Mei", "BbAM2"),
        ("3", "Cc Ann Mei2", "CcAM2"),
        ("4", "Dd Ann Mei", "DdAM"),
        ("5", "Plato#", "Plato"),
        ("6", "aa ann mei", "aaam"),
    ]
    assert_same_rows(apply_naming_rule(spark, naming.with_counted_names), expected)


def test_unique_rule_increments_highest_suffix(spark):
    expected = [
        ("1", "Aa Ann Mei", "AaAM"),
        ("2", "Bb Ann Mei2", "BbAM2"),
        ("3", "Cc Ann Mei", "CcAM3"),
        ("4", "Dd Ann Mei", "DdAM8"),
        ("5", "Plato2", "Plato"),
        ("6", "aa ann mei2", "aaam2"),
    ]
    assert_same_rows(apply_naming_rule(spark, naming.with_unique_names), expected)


def test_unique_rule_increments_suffixes_of_any_length(spark):
    suffixes = [
        0,
        9,
        10**18 - 2,
        10**18 - 1,
        2 * 10**18 - 1,
        10**37 - 1,
        10**37 + 5,
        129 * 10**60 - 1,
    ]
    existing_accounts = [
        (f"{stem}00{suffix}",) * 2
        for stem, max_suffix in zip("abcdefgh", suffixes)
        for suffix in (max_suffix, max_suffix // 9)
    ]
    persons_df = create_df(
        spark,
        [(f"{stem}{n}", stem) for stem in "abcdefgh" for n in (1, 2)],
        schemas.INPUTS["persons"],
    )
    result_df = naming.with_unique_names(
        naming.name_parts(persons_df),
        create_df(spark, existing_accounts, "uname string, san string"),
    )
    expected = {
        f"{stem}{n}": f"{stem}{max_suffix + n}"
        for stem, max_suffix in zip("abcdefgh", suffixes)
        for n in (1, 2)
    }
    assert_same_rows(result_df.select("id", "san"), (expected | {"a1": "a"}).items())


def test_bigint_overflow_raises_instead_of_returning_null(spark):
    with pytest.raises(Exception, match="too great for a bigint"):
        spark.range(1).select(digits.to_bigint(F.lit(str(2**63)))).collect()


def test_detects_typos_at_any_position_in_short_and_long_names(spark, tmp_path):
    long_name = "".join(chr(0x430 + n * n % 31) for n in range(130))
    names = {
        "".join(letters)
        for n in range(1, 6)
        for letters in itertools.product("a𠀋", repeat=n)
    }
    for position in (0, 1, 62, 63, 64, 65, 127, 128, 129, 130):
        prefix = long_name[:position]
        suffix = long_name[position:]
        names |= {
            long_name,
            prefix,
            prefix + suffix[1:],
            prefix + "x" + suffix,
            prefix + "x" + suffix[1:],
        }
    persons = [(f"{n:03d}", name) for n, name in enumerate(sorted(names))]
    result_df = name_reports.find_near_duplicates(
        create_df(spark, persons, schemas.INPUTS["persons"])
    )
    assert_matches_sql(
        result_df,
        write_inputs(tmp_path, {"persons": persons}),
        sql.load_statement("near_duplicate_persons"),
    )


def test_mailbox_addresses_are_transliterated_and_avoid_collisions(
    spark, tmp_path, output_dir
):
    names_by_id = {
        "1": "Щукина Юлия Олеговна",
        "2": "Shchukina Yana",
        "3": "李 明",
        "4": "Plato",
        "5": "Has Left",
    }
    site = CLINIC_SITE | {
        "persons": names_by_id.items(),
        "person_san": [(f"u{person}", person) for person in [*names_by_id, "6"]],
        "dir_entries": [
            *(
                make_user_entry(person, f"u{person}", mail=[""])
                for person in names_by_id
            ),
            make_user_entry(
                "6", "u6", mail=["plato@elsewhere.org", "Y.Shchukina4@EXAMPLE.org"]
            ),
        ],
    }
    result_df = account_reports.mailbox_addresses(
        spark, write_inputs(tmp_path, site), SETTINGS, output_dir
    )

    local_parts = {"1": "y.shchukina5", "2": "y.shchukina6", "3": "user", "4": "plato"}
    expected = [
        (user_dn(person), person, f"{local_part}@example.org")
        for person, local_part in local_parts.items()
    ]
    assert_same_rows(result_df, expected)
    changes_df = spark.read.parquet(f"{output_dir}/proposed_changes")
    assert_same_rows(
        changes_df, [(1, "replace_attr", dn, "mail", mail) for dn, _, mail in expected]
    )


def test_address_base_folds_accents_and_transliterates_cyrillic(spark):
    expected = {
        "Müller Émile": "e.muller",
        "Mu\u0308ller E\u0301mile": "e.muller",
        "Іваненко Євген": "y.ivanenko",
        "Łęcka-Groß Øya": "o.leckagross",
        "Ђорђевић Љиља": "l.djordjevic",
        "Nguyễn Đức": "d.nguyen",
    }
    names_df = create_df(spark, zip(expected), "name string")
    assert_same_rows(
        names_df.withColumn("base", mailboxes.build_address_base("name")),
        expected.items(),
    )
