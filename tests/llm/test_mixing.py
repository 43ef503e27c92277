"""Tests for weighted source mixing on synthetic documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rostersync.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def compute_reference_targets(sizes, weights):
    """Compute per-source targets by iteratively redistributing the excess above the 3x size cap."""
    capped_sources = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        share = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped_sources
        )
        over_cap = {
            source
            for source in sizes.keys() - capped_sources
            if share * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: (
                    3 * sizes[source]
                    if source in capped_sources
                    else share * weights[source]
                )
                for source in sizes
            }
        capped_sources |= over_cap


def test_mix_approximates_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(5)
    counts = {
        "B": 12,
        "a": 900,
        "a2": 300,
        "blank": 0,
        "é": 100,
        "\uffff": 200,
        "𠀋": 150,
        None: 60,
    }
    rows = [
        ("w " * int(rng.lognormvariate(4, 1) + 1), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows += [
        *((text, "a") for text in EDGE_CASE_TEXTS),
        (None, "blank"),
        ("w " * 20_000, "a"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(n, text, None, source) for n, (text, source) in enumerate(rows)]
        )
    )
    plan_df = mixing.plan_mix(docs_df, mixing.cyclic_weights(5, 2, 1))

    plan_rows = sorted(plan_df.collect())
    assert [row.size for row in plan_rows] == [
        len(split_words(text)) for text, _ in rows
    ]
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 * bool(row.size)
        for row in plan_rows
    )
    by_source = {
        source: [row for row in plan_rows if rows[row.doc_id][1] == source]
        for source in counts
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_reference_targets(
        sizes, dict(zip(counts, [5, 2, 1] * 3))
    ).items():
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in by_source[source]
        )
        assert sum(row.taken for row in by_source[source]) == pytest.approx(
            target, rel=0.01
        )

    duplicated_df = docs_df.union(docs_df.where("doc_id < 9")).union(
        docs_df.withColumn("doc_id", F.lit(None).cast("long"))
    )
    assert_same_rows(
        mixing.plan_mix(duplicated_df.repartition(5), mixing.cyclic_weights(5, 2, 1)),
        plan_rows,
    )
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan_rows for _ in range(row.copies)],
    )


def test_weighted_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    sampling_weights = [1.0, 3.0, 6.0, 1000.0, 0.0, None]
    docs_df = create_documents_df(
        spark,
        [
            (n, "five words in every text", "en", "web" if n < 6000 else "unwanted")
            for n in range(6600)
        ],
    )
    weight_col = F.lit(sampling_weights)[
        (F.col("doc_id") % len(sampling_weights)).cast("int")
    ]
    plan_pdf = mixing.plan_mix(
        docs_df, mixing.weights_by_name({"web": 1}), share=8000 / 6600, worth=weight_col
    ).toPandas()

    assert (
        plan_pdf.copies.sum() == 8000
        and not plan_pdf[plan_pdf.doc_id >= 6000].copies.any()
    )
    by_weight = plan_pdf[plan_pdf.doc_id < 6000].groupby(
        plan_pdf.doc_id % len(sampling_weights)
    )
    assert by_weight.inclusion.mean().tolist() == pytest.approx(
        [0.1, 0.3, 0.6, 1, 0, 0], abs=0.002
    )
    assert by_weight.copies.mean().tolist() == pytest.approx(
        [1.1, 1.3, 1.6, 2, 1, 1], abs=0.04
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_plan_mix_handles_empty_input(spark, texts):
    plan_df = mixing.plan_mix(
        create_documents_df(spark, enumerate(texts)), mixing.cyclic_weights(1)
    )
    assert_same_rows(plan_df, [(n, 0, 0, 0.0, 0, 0, 0.0) for n in range(len(texts))])
