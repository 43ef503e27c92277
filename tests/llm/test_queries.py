"""Tests for the queries and the corpus pipeline on sample datasets and edge cases."""

from __future__ import annotations

import duckdb
import pytest

import corpus_pipeline
from rostersync.llm import pieces, queries, statements
from rostersync.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_dataset_dir, get_file_mtimes


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_join, statements.SIMILAR_DOCUMENTS_SQL),
        (queries.substring_dedup, statements.REMOVE_REPEATS_SQL),
    ],
    ids=["jaccard_join", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, query, statement):
    input_dir = get_dataset_dir("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{input_dir}/documents.parquet").create_view("documents")
    result_df = query(spark, input_dir)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "column"), [("packed_tokens", "input_ids"), ("page_text", "text")]
)
def test_cli_writes_query_result(spark, output_dir, query, column):
    main([query, "--input", get_dataset_dir("sf0.001"), "--output", output_dir])
    assert spark.read.parquet(output_dir).first()[column]


def test_pipeline_applies_all_stages_and_skips_writes_on_rerun(
    spark, tmp_path, output_dir
):
    # The email address is synthetic.
    clean_texts = {n: generate_random_text(n, 80) for n in range(40)} | {
        40: generate_random_text(40, 3000),
        41: f"{generate_random_text(41, 80)} ann@mail.example",
    }
    dropped_texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(50, 80).replace(" ", "### "),
        clean_texts[1],
        clean_texts[2] + " and more",
    ]
    rows = [
        (n, text, None, "a" if n % 2 else None)
        for n, text in [*clean_texts.items(), *enumerate(dropped_texts, start=100)]
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, rows[5], (None, generate_random_text(60, 80), None, None)]
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    filtered_df, deduplicated_df, redacted_df, mixed_df = (
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == mixed_df.dtypes
        == docs_df.dtypes
    )
    assert_same_rows(
        filtered_df.select("doc_id"), zip([*clean_texts, 107, 108, 5, None])
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), clean_texts.items())
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        (clean_texts | {41: f"{generate_random_text(41, 80)} [EMAIL]"}).items(),
    )
    total_words = sum(len(text.split()) for text in clean_texts.values())
    assert mixed_df.where("source = 'a'").count() == round(5 / 7 * total_words / 80)
    assert mixed_df.where("source IS NULL").count() < 21
    assert_same_rows(
        pieces.decode(encoded_df, queries.tokenizer_path(queries.PIECE_MODEL)),
        mixed_df.select("doc_id", "text"),
    )

    mtimes_before = get_file_mtimes(output_dir)
    corpus_pipeline.run(spark, str(tmp_path), output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
