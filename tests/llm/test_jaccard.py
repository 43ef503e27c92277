"""Test the Jaccard similarity join against a brute-force pairwise comparison of synthetic documents."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from rostersync.llm import jaccard, overlaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    deduplicate_texts_by_id,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, capture_writes


def brute_force_jaccard_clusters(texts, width, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    component_ids, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b], merged_ids = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                (component_ids[a], component_ids[b]),
            )
            component_ids = {
                doc_id: min(merged_ids) if label in merged_ids else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in shingles
    ]


def generate_near_duplicate_texts():
    """Generate texts with exact duplicates, incremental edits, shared edits, boilerplate and small vocabularies."""
    rng = random.Random(3)
    boilerplate = generate_random_text(0, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "A\tB\n",
        "a b c",
        generate_random_text(1, 30_000),
        generate_random_text(1, 29_000),
    ]
    texts += [generate_random_text(2, length) for length in range(16, 30)]
    texts += [
        f"{generate_random_text(n, n % 9)} {boilerplate}" for n in range(100, 130)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(4, 60))) for _ in range(40)]
    for seed, num_variants in enumerate([2, 3, 8, 30, 120], start=10):
        variants = [generate_random_text(seed, 60 + num_variants).split()]
        while len(variants) < num_variants:
            variant = list(rng.choice(variants))
            position = rng.randrange(0, 60, 3)
            variant[position : position + rng.randrange(3)] = rng.choice(
                [[], ["the"], [generate_random_text(rng.random(), 1)]]
            )
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "passes"), [(4, 0.85, 2), (5, 0.8, 1), (2, 1, 1)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, passes
):
    monkeypatch.setattr(overlaps, "BLOCK_MEMBERS", 16)
    rows = [
        (n * 7 - 50, text) for n, text in enumerate(generate_near_duplicate_texts())
    ]
    rows += [rows[0], (rows[1][0], "zzz a b"), (None, "a b"), (2**63 - 1, "a b")]
    result_df = jaccard.similar_documents(
        with_conflicting_columns(create_documents_df(spark, rows)),
        width,
        threshold,
        passes,
    )
    assert_same_rows(
        result_df,
        brute_force_jaccard_clusters(deduplicate_texts_by_id(rows), width, threshold),
    )


def test_clusters_many_near_duplicates_without_materializing_all_pairs(spark):
    base_words = generate_random_text(1, 150).split()
    num_docs = 3000
    texts = [
        " ".join(
            [*base_words[: n % 150], f"edit{n % 1200}", *base_words[n % 150 + 1 :]]
        )
        for n in range(num_docs)
    ]
    with capture_writes() as written_tables:
        result_df = jaccard.similar_documents(
            create_documents_df(spark, enumerate(texts)), 4, 0.85, passes=1
        )
    assert_same_rows(
        result_df.groupBy("component_id", "n_links").count(),
        [(0, num_docs - 1, num_docs)],
    )
    assert (
        max(spark.read.parquet(table.path).count() for table in written_tables[2:])
        <= 2 * num_docs
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard.similar_documents(create_documents_df(spark, [])).isEmpty()
