"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage consumes the full output of the previous one. Results are checkpointed to Parquet, so
no stage is recomputed and losing an executor only affects tasks in the current stage.

Every stage handles texts of any length without truncation and returns empty output for empty input.
A null language or source forms its own group. Extra columns, regardless of name, pass through all
stages except the last. The second stage drops rows with a null id and deduplicates by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersync.llm import jaccard, mixing, pieces, pii, quality
from rostersync.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, tokenizer_path
from rostersync.llm.tables import read
from rostersync.sources.files import publish
from rostersync.sources.workspace import discarding_intermediates, resolve_output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Null and empty texts fail; duplicate rows pass or fail together."""
    return quality.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster.

    Uses a Jaccard threshold of 0.8 on five-word shingles. Texts with no words are all retained.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, returning one row per id.

    ``n_chars`` is updated when the text changes. Null texts stay null.
    """
    return pii.redact(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each document appears zero to three times with its original id. Texts with no words are dropped.
    """
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, SOURCE_WEIGHTS, share=1.0, max_copies=3)
    )


def encode_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the four best subword segmentations of each row, including duplicates.

    A null text yields null token ids; an empty text yields no token ids.
    """
    return pieces.encode(docs, tokenizer_path(PIECE_MODEL), n_best=4)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_pii),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_subwords),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes atomically to ``<output_dir>/<stage name>``. ``output_dir`` defaults to a new
    subfolder of the shared folder. Rerunning with the same folder resumes after the last completed stage.
    """
    folder, docs = resolve_output_folder(spark, output_dir), read(
        spark, sf_dir, "documents"
    )
    for name, stage in STAGES:
        with discarding_intermediates(spark):
            publish(
                spark,
                f"{folder}/{name}",
                lambda path: stage(spark, docs, sf_dir).write.parquet(path),
            )
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
