"""Tests for license detection, using license texts and notices embedded in synthetic documents."""

from __future__ import annotations

import random
import textwrap
from itertools import pairwise

import pytest

from rostersync.llm.license_templates import LicenseTemplate, default_templates
from rostersync.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_detects_every_template_in_wrapped_comment(spark):
    def format_as_comment(text):
        variant = text.upper().replace('"', "”").replace("LICENSE", "LICENCE")
        return textwrap.indent(
            textwrap.fill(variant, 40, break_long_words=False), " * "
        )

    templates = default_templates()
    texts = [
        f"{generate_random_text(n, 30)}\n{format_as_comment(template.text)}\n{generate_random_text(-n, 30)}"
        for n, template in enumerate(templates)
    ]
    for row in scan_licenses(create_documents_df(spark, enumerate(texts))).collect():
        name, category, _ = templates[row.doc_id]
        assert row[1:] == (
            [name],
            category,
            [(name, 1.0, 2, texts[row.doc_id].count("\n"))],
        )


def test_classifies_license_notices_and_ignores_mentions(spark):
    mit_text = default_templates()[0].text
    expected = {
        "This work is licensed under the GNU General Public License, version 3.": (
            ["GPL-3.0"],
            "copyleft",
        ),
        "Licensed under CC BY-NC 4.0. Code released under the MIT License.": (
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
        ),
        "All rights reserved. Licensed under the Apache License, Version 2.0.": (
            ["Apache-2.0", "LicenseRef-All-Rights-Reserved"],
            "permissive",
        ),
        "Released under the MIT License.\n" * 500: (["MIT"], "permissive"),
        generate_random_text(0, 50_000)
        + mit_text.replace("THE AUTHORS", "ACME CORP").replace("merge, ", "")
        * 3: (["MIT"], "permissive"),
        **dict.fromkeys(
            [
                *EDGE_CASE_TEXTS,
                "He compared the MIT license with others.",
                "all rights",
                mit_text[:300],
            ],
            ([], None),
        ),
    }
    rows = [*enumerate(expected), (0, next(iter(expected))), (None, None)]
    result_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).drop("matches")
    assert_same_rows(result_df, [(doc_id, *expected[text]) for doc_id, text in rows])


def test_matches_each_occurrence_of_repeated_license(spark):
    mit_text = " ".join(default_templates()[0].text.split())
    cases = [
        (mit_text, 3),
        ("under the terms of the MIT License", 20_000),
        ("SPDX-License-Identifier: MIT", 2),
    ]
    texts = ["\n".join([line] * copies) for line, copies in cases]
    for row in scan_licenses(create_documents_df(spark, enumerate(texts))).collect():
        assert row.matches == [
            ("MIT", 1.0, n + 1, n + 1) for n in range(cases[row.doc_id][1])
        ]


def test_pruned_search_matches_brute_force(spark):
    rng, threshold = random.Random(7), 0.8
    templates = [
        LicenseTemplate(
            f"own-{length}", "permissive", generate_random_text(length, length)
        )
        for length in (4, 12, 40)
    ]
    texts = []
    for template in templates * 40:
        edited_words = template.text.split()
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(edited_words) + 1)
            edited_words[position : position + rng.randrange(3)] = generate_random_text(
                rng.random(), rng.randrange(4)
            ).split()
        texts.append(
            [
                *generate_random_text(rng.random(), 5).split(),
                *edited_words,
                *generate_random_text(rng.random(), 5).split(),
            ]
        )

    def compute_max_dice(words, template):
        template_bigrams = set(pairwise(template.text.split()))
        spans = (
            set(pairwise(words[start:stop]))
            for stop in range(len(words) + 1)
            for start in range(stop)
        )
        return max(
            2 * len(span & template_bigrams) / (len(span) + len(template_bigrams))
            for span in spans
        )

    for row in scan_licenses(
        create_documents_df(spark, enumerate(map(" ".join, texts))),
        templates,
        threshold,
    ).collect():
        max_dice = compute_max_dice(texts[row.doc_id], templates[row.doc_id % 3])
        assert [match.similarity for match in row.matches] == pytest.approx(
            [max_dice] * (max_dice >= threshold), abs=0.02
        )


def test_empty_input_or_template_list_returns_no_licenses(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    assert_same_rows(
        scan_licenses(create_documents_df(spark, [(1, "all rights reserved")]), []),
        [(1, [], None, [])],
    )
