"""Tests for the helpers shared by all operators."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rostersync.llm import arrays, jaccard, repeats, tables
from rostersync.llm.words import split_before_spaces, find_words, hash_words
from tests.llm.corpus import generate_random_text, split_words
from tests.support import assert_same_rows, create_df, get_physical_plan

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\r\x00\x1c\xa0𠀋", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [split_words(text) for text in texts]
    data, text_offsets = arrays.to_bytes(column)
    (starts, ends, offsets), (hashes, hash_offsets) = find_words(
        data, text_offsets
    ), hash_words(column)
    words = pa.array(
        [data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)],
        pa.string(),
    )
    assert arrays.to_lists(words, offsets).to_pylist() == expected
    assert hash_offsets.tolist() == offsets.tolist()
    assert (
        len(set(zip(words.to_pylist(), hashes, strict=True)))
        == len(set(hashes))
        == len(set(words.to_pylist()))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_before_spaces_is_lossless(texts):
    segments, offsets = split_before_spaces(pa.array(texts, pa.string()), b" ")
    assert list(map("".join, arrays.to_lists(segments, offsets).to_pylist())) == [
        text or "" for text in texts
    ]


def test_chunks_approximate_target_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["aaaa", None, "bbbbbb", "c" * 30, "d"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in arrays.iter_chunks([batch[:0], batch], "text", 10)
    ]
    assert chunks == [["aaaa", None, "bbbbbb"], ["c" * 30], ["d"]]


def test_hot_key_is_sent_to_its_bucket_only_twice_per_task():
    shared_text = "the very same words"
    batches = pa.table(
        {
            "doc_id": range(500),
            "text": [f"{generate_random_text(n, 9)} {shared_text}" for n in range(500)],
        }
    ).to_batches(50)
    bucketed = pa.Table.from_batches(
        repeats._bucket_by_key(
            batches,
            partial(jaccard._extract_shingles, width=4),
            ["key", "doc_id"],
            16,
            0,
            1,
        )
    )
    (hot_key,), _ = jaccard._shingle_sets(pa.array([shared_text]), 4)
    buckets = np.repeat(
        bucketed["bucket"],
        [keys.count(hot_key) for keys in bucketed["key"].to_pylist()],
    )
    assert len(buckets) == 500 and (buckets >= 0).sum() == 2 and len(set(buckets)) > 5


def test_deduplicate_by_id_keeps_max_row_and_avoids_shuffle_for_unique_ids(spark):
    df = create_df(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c"), (3, "d")],
        "doc_id int, text string",
    )
    assert_same_rows(tables.deduplicate_by_id(df), [(1, "b"), (2, None), (3, "d")])
    assert "Exchange" not in get_physical_plan(
        tables.deduplicate_by_id(df.where("doc_id > 1"))
    )
