"""Queries that run each operator on a full table in ``input_dir`` with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.llm import (
    html_text,
    jaccard,
    licenses,
    mixing,
    neighbours,
    packing,
    pieces,
    pii,
    quality,
    substrings,
)
from rostersync.llm.expressions import normalise_whitespace
from rostersync.llm.tables import read
from rostersync.sources.workspace import resolve_output_folder

SOURCE_WEIGHTS = mixing.cyclic_weights(5, 2, 1)
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    The file is read only on the machine that submits the job.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality.assess_quality(read(spark, input_dir, "documents"))
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "outlying")


def packed_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed sequences of 2048 token ids and return the sequences."""
    vocabulary_path = tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    return packing.write_packed(
        read(spark, input_dir, "documents"),
        vocabulary_path,
        resolve_output_folder(spark, output_dir),
        2048,
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII seed counts by kind, a hash of its seed spans, and all its spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span["kind"] != pii.DISCOVERED_KIND)
    return pii.detect_pii(read(spark, input_dir, "documents")).select(
        "doc_id",
        *map(count_spans, pii.SEED_REGEXES),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's connected component and links at a Jaccard threshold of 0.85 on 4-word shingles."""
    return jaccard.similar_documents(
        read(spark, input_dir, "documents"), shingle_words=4, threshold=0.85
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages, returning each document's word counts and a hash of its remaining text."""
    deduplicated = substrings.remove_repeats(
        read(spark, input_dir, "documents"), window=20
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalise_whitespace(F.col("text")), 256).alias("kept_sha256"),
    )


def page_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return html_text.extract_text(read(spark, input_dir, "pages"))


def piece_encoding(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    return pieces.encode(
        read(spark, input_dir, "documents"),
        tokenizer_path(PIECE_MODEL, tokenizer_dir),
        n_best=4,
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licences declared in each document and their locations."""
    return licenses.scan_licenses(read(spark, input_dir, "documents"))


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read(spark, input_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.where(F.col("vec_id") % 50 == 0),
        k=5,
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a corpus-sized data mix, with at most three copies."""
    return mixing.plan_mix(
        read(spark, input_dir, "documents"), SOURCE_WEIGHTS, share=1.0, max_copies=3
    )
