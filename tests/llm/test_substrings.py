"""Tests comparing substring deduplication with a brute-force sliding window on synthetic documents."""

from __future__ import annotations

import random
from itertools import product

import pytest

from rostersync.llm.expressions import normalise_whitespace
from rostersync.llm.substrings import DifferenceCover, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    deduplicate_texts_by_id,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(texts, width):
    seen = set()
    for doc_id, text in texts.items():
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed_positions.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


@pytest.mark.parametrize(
    ("width", "cover"), [(20, DifferenceCover()), (7, DifferenceCover(7, (0, 1, 3)))]
)
def test_detects_duplicate_substrings_at_every_offset_pair(spark, width, cover):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 100,
        generate_random_text(1, 50_000) + "\n" + generate_random_text(1, 30),
    ]
    for *offsets, length in product(
        range(cover.period), range(cover.period), (width - 1, width)
    ):
        substring = generate_random_text(rng.random(), length)
        texts += [
            f"{generate_random_text(rng.random(), offset)} {substring}\t{generate_random_text(rng.random(), offset % 2)}"
            for offset in offsets
        ]
    texts += (
        [generate_random_text(2, 60)] * 300
        + [generate_random_text(2, 60).upper()]
        + [" ".join(rng.choices("aaaaab", k=200)) for _ in range(20)]
    )
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), texts, strict=True))
    rows += [
        rows[7],
        (rows[8][0], generate_random_text(2, 25)),
        (None, generate_random_text(2, 60)),
    ]
    result_df = remove_repeats(
        with_conflicting_columns(create_documents_df(spark, rows)), width, cover
    )
    normalised_df = result_df.select(
        "doc_id", "n_words", "n_removed", normalise_whitespace(result_df.text)
    )
    assert_same_rows(
        normalised_df, brute_force_substring_dedup(deduplicate_texts_by_id(rows), width)
    )


def test_removes_only_duplicate_substrings_and_preserves_surrounding_whitespace(spark):
    first = generate_random_text(1, 20)
    second = generate_random_text(2, 25)
    texts = [
        f" {first}\n\n{second}\n",
        f"é\n{second}\n\tb  {first}",
        f"{second} {first} c",
    ]
    expected = [
        (0, 45, 0, [], texts[0]),
        (1, 47, 45, [(1, 26), (27, 47)], "é\n\n\tb  "),
        (2, 46, 45, [(0, 45)], " c"),
    ]
    assert_same_rows(
        remove_repeats(create_documents_df(spark, enumerate(texts))), expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_remove_repeats_handles_empty_input(spark, texts):
    result_df = remove_repeats(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(result_df, [(n, 0, 0, [], text) for n, text in enumerate(texts)])


def test_rejects_difference_cover_that_could_miss_duplicates(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(13, (0, 1, 3))
    with pytest.raises(ValueError, match="period of at most 12"):
        remove_repeats(create_documents_df(spark, []), window=12)
