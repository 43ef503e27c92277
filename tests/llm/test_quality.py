"""Tests for quality filters and quantile sketches on synthetic data."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from rostersync.llm import quality, sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, capture_writes

BASE = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a " * 6, "a " * 5, "x\nx\n \n \nx \nx\r\n"]
    texts += [
        "a b c d e " * 2 + generate_random_text(0, 40),
        generate_random_text(1, 300_000) + " " + generate_random_text(1, 9),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "b\n", "#<𠀋 ", "\n"], k=n)) for n in range(80)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[9], None, None)]
    with capture_writes() as writes:
        result_df = quality.assess_quality(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
    assert_same_rows(
        result_df.select(BASE),
        [(row[0], *compute_reference_metrics(row[1])) for row in rows],
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()
    plans = get_physical_plan(result_df) + "".join(write.plan for write in writes)
    assert "Python" not in plans and "Arrow" not in plans


def test_thresholds_adapt_to_language_and_source_and_keep_clean_documents(spark):
    def generate_symbol_heavy_text(seed):
        return generate_random_text(seed, 100).replace(" ", " | ", 30)

    clean_rows = [
        (generate_random_text(n, 12 + 5 * n), "en", "news") for n in range(120)
    ]
    clean_rows += [
        (generate_random_text(n, 100, word_length=9), "de", "news") for n in range(35)
    ]
    clean_rows += [(generate_symbol_heavy_text(n), "en", None) for n in range(35)]
    clean_rows += [
        (generate_random_text(1, 100, word_length=9), "de", "tiny"),
        (generate_random_text(2, 100), None, "tiny"),
    ]
    outliers = {
        (generate_random_text(3, 100, word_length=9), "en", "news"): "word_length",
        (generate_random_text(4, 100), "de", "news"): "word_length",
        (generate_random_text(5, 100), "de", "tiny"): "word_length",
        (generate_symbol_heavy_text(6), "en", "news"): "symbols",
        (generate_random_text(7, 100).upper(), None, "tiny"): "capitals",
        (
            generate_random_text(8, 400) + "\nclick here" * 8,
            "en",
            "news",
        ): "duplicate_lines",
    }
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(n, *row) for n, row in enumerate([*outliers, *clean_rows])]
        )
    )
    rejected = {
        row.doc_id: row.outlying
        for row in quality.assess_quality(docs_df).where("NOT kept").collect()
    }
    assert sorted(rejected) == list(range(len(outliers)))
    assert all(signal in rejected[n] for n, signal in enumerate(outliers.values()))
    assert_same_rows(
        quality.keep_good(docs_df), docs_df.where(f"doc_id >= {len(outliers)}")
    )


def test_assess_quality_handles_empty_input(spark):
    assert quality.assess_quality(create_documents_df(spark, [])).isEmpty()


def test_merged_sketch_matches_global_sketch_with_quantile_error_within_two_percent(
    spark,
):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 2000), np.zeros(100))
    rows = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    df = create_df(spark, rows, "whole string, part int, value double")
    merged_df = sketches.merge(
        sketches.build_sketch(df, ["whole", "part"], "value"), ["whole"]
    )
    assert_same_rows(merged_df, sketches.build_sketch(df, ["whole"], "value"))
    probabilities = [0.01, 0.25, 0.5, 0.99]
    (result,) = sketches.quantiles(merged_df, ["whole"], probabilities).collect()
    assert result["count"] == len(values)
    assert result.quantiles == pytest.approx(
        np.quantile(values, probabilities, method="inverted_cdf"), rel=0.02, abs=1e-8
    )
