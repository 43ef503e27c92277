"""Tests for column expressions, using handwritten cases and all short strings over the relevant characters."""

from __future__ import annotations

import itertools
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from rostersync.functions import attributes, dn, flags, ldif, names, spelling, text
from rostersync.functions.employment import is_active
from rostersync.sources import schemas
from tests.support import create_df


def evaluate(spark, values, *expressions):
    """Evaluate the expressions on a string column ``value`` and return the results keyed by input value."""
    rows = (
        create_df(spark, [(value,) for value in values], "value string")
        .select("value", *expressions)
        .collect()
    )
    return {row[0]: row[1] if len(expressions) == 1 else tuple(row[1:]) for row in rows}


def enumerate_strings(alphabet, max_length):
    return [
        "".join(letters)
        for n in range(max_length + 1)
        for letters in itertools.product(alphabet, repeat=n)
    ]


def test_name_parts(spark):
    expected = {
        "Ivanov Ivan Petrovich": ("Ivanov", "Ivan Petrovich", "IvanovIP"),
        "Иванов Иван Петрович": ("Иванов", "Иван Петрович", "ИвановИП"),
        "  Lee   Ann  Mei ": ("Lee", "Ann  Mei", "LeeAM"),
        "Aliev Ali Vali ogly": ("Aliev", "Ali Vali ogly", "AlievAV"),
        "Smith John": ("Smith", "John", "SmithJn"),
        "Smith J": ("Smith", "J", "SmithJ"),
        "Lee 𠀋𠂉": ("Lee", "𠀋𠂉", "Lee𠀋𠂉"),
        "Lee Ann\tMei": ("Lee Ann\tMei",) * 3,
        "Plato": ("Plato", "Plato", "Plato"),
        "  ": ("", "", ""),
        None: (None, None, None),
    }
    parts = (
        names.surname("value"),
        names.given_name("value"),
        names.login_base("value"),
    )
    assert evaluate(spark, expected, *parts) == expected


def test_login_base_matches_reference_for_all_short_names(spark):
    def compute_expected_login(name):
        match [word for word in name.split(" ") if word]:
            case [first, second, third, *_]:
                return first + second[0] + third[0]
            case [first, second]:
                return first + second[0] + second[1:][-1:]
            case words:
                return "".join(words)

    expected = {
        name: compute_expected_login(name) for name in enumerate_strings("a𠀋\n ", 7)
    }
    assert evaluate(spark, expected, names.login_base("value")) == expected


def test_count_suffix_overflows_after_nine(spark):
    expected = {None: "", "0": "", "1": "2", "8": "9", "9": "#", "500": "#"}
    assert (
        evaluate(spark, expected, names.count_suffix(F.col("value").cast("bigint")))
        == expected
    )


def test_names_differ_ignores_only_case_and_spaces(spark):
    expected = {
        "бюро труда": False,
        " БЮРОТРУДА ": False,
        "Бюро\tтруда": True,
        "": True,
        None: None,
    }
    assert (
        evaluate(spark, expected, text.names_differ("value", F.lit("Бюро труда")))
        == expected
    )


def test_dns_split_on_unescaped_commas_only(spark):
    def parse_dn(value):
        parts = re.findall(r",((?:[^,\\]|\\.?)*)", "," + value)
        lowercase_parts = [part.lower() for part in parts]
        leaf = (
            re.sub(r"\\(.)", r"\1", parts[0].partition("=")[2])
            if "=" in parts[0]
            else None
        )
        parent = ",".join(parts[1:]) if len(parts) > 1 else None
        return (
            len(parts),
            parent,
            leaf,
            lowercase_parts[1:][-1:] == ["a"],
            lowercase_parts[1:] == ["a"],
        )

    expected = {value: parse_dn(value) for value in enumerate_strings("A,\\=", 7)}
    is_child = dn.is_child("value", "a").eqNullSafe(True)
    expressions = (
        dn.depth("value"),
        dn.parent("value"),
        dn.leaf_name("value"),
        dn.is_under("value", "a"),
        is_child,
    )
    assert evaluate(spark, expected, *expressions) == expected


def test_common_name_round_trips_through_dn_escaping(spark):
    child = dn.child_dn("value", F.lit("OU=People"))
    expected = {
        name: (name, "OU=People") for name in enumerate_strings('a#,+"\\<;=', 3)
    }
    assert evaluate(spark, expected, dn.leaf_name(child), dn.parent(child)) == expected
    assert evaluate(spark, ["#a#,"], child) == {"#a#,": "cn=\\#a#\\,,OU=People"}


def test_parse_flags_requires_one_to_eighteen_digits(spark):
    parsed = flags.parse_flags(F.col("value"))
    expected = {"514": (514, True, 0), "0516": (516, False, 4)}
    expected |= dict.fromkeys(
        [None, "", "-2", "512\n", " 2", "２", "1" * 19], (None, None, None)
    )
    is_disabled = flags.has_flag(parsed, flags.AccountFlag.DISABLED)
    assert (
        evaluate(spark, expected, parsed, is_disabled, flags.unknown_bits(parsed))
        == expected
    )


def test_open_ended_employment_is_active_even_before_hire_date(spark):
    today = date(2020, 6, 15)
    cases = [
        (date(2030, 1, 1), None, True),
        (None, None, True),
        (today, today, True),
        (date(2010, 1, 1), date(2020, 6, 14), False),
        (date(2020, 6, 16), date(2021, 1, 1), False),
        (None, date(2021, 1, 1), False),
    ]
    df = create_df(spark, cases, "recept_date date, leave_date date, expected boolean")
    assert [
        tuple(row) for row in df.withColumn("expected", is_active(today)).collect()
    ] == cases


def test_attribute_names_and_classes_ignore_case(spark):
    entries = [
        (
            "a",
            {
                "MAIL": ["first", "second"],
                "objectclass": ["top", "USER"],
                "objectCategory": ["CN=Group,CN=x"],
            },
        ),
        (
            "b",
            {"mail": [], "objectClass": [None], "objectCategory": ["CN=Groups,CN=x"]},
        ),
        ("c", None),
    ]
    actual = create_df(spark, entries, schemas.DIR_ENTRIES).select(
        attributes.first_value("mail"),
        attributes.has_value("objectClass", "user"),
        attributes.has_category("group"),
    )
    assert list(map(tuple, actual.collect())) == [
        ("first", True, True),
        (None, False, False),
        (None, False, False),
    ]


def test_expression_injection_in_attribute_name_is_rejected():
    with pytest.raises(ValueError, match="no attribute name"):
        attributes.values("mail') + ('1")


def test_ldif_lines_encode_only_unsafe_values_and_round_trip(spark):
    line = ldif.format_line(F.lit("cn"), F.col("value"))
    expected = {"a: b": "cn: a: b", "": "cn: "}
    expected |= {
        " a": "cn:: IGE=",
        "a ": "cn:: YSA=",
        "<": "cn:: PA==",
        "ё": "cn:: 0ZE=",
    }
    assert evaluate(spark, expected, line) == expected
    values = [*enumerate_strings("a :<\nё", 4), "ё" * 500]
    assert evaluate(spark, values, ldif.parse_line(line)["val"]) == {
        value: value for value in values
    }


def test_cyrillic_and_latin_spellings_normalize_to_same_words(spark):
    expected = dict.fromkeys(
        ["Щукина-Ёж, Юлия И.", "SHCHUKINA'EZH Yuliya i"],
        ["shchukinaezh", "yuliya", "i"],
    )
    assert evaluate(spark, expected, spelling.name_words("value")) == expected
