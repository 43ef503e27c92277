"""Synthetic documents and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.llm.tables import SCHEMAS
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\u00a0b\u2003c \x85 \x00 \x00\x00",
    "𠀋 É é  e\u0301\n\n▁x ",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "bucket carried chance component_id copies count end group ids key kept kind n_words place profile rank row score"
    " size spans start target value worth"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(seed: int, length: int, word_length: int = 4) -> str:
    """Generate ``length`` random words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    word_sizes = (word_length + rng.randrange(-1, 2) for _ in range(length))
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=size)) for size in word_sizes
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (ID, text) tuples with optional language and source."""
    padded_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    complete_rows = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_df(spark, complete_rows, SCHEMAS["documents"]).coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*_CONFLICTING_COLUMNS, "dotted.name"]}
    )


def deduplicate_texts_by_id(rows: Iterable[tuple]) -> dict[int, str | None]:
    """Return the lexicographically greatest text per non-null ID, ordered by ID. Null texts rank lowest."""
    keyed_texts = [(doc_id, text) for doc_id, text, *_ in rows if doc_id is not None]
    return dict(
        sorted(keyed_texts, key=lambda row: (row[0], row[1] is not None, row[1]))
    )
