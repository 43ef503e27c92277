"""Tests for packing synthetic documents into sequences and reading them back from shards."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostersync.llm import byte_bpe, packing
from rostersync.llm.queries import BYTE_VOCABULARY, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def encoding():
    return byte_bpe.load_encoding(tokenizer_path(BYTE_VOCABULARY))


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from([16, 17, 31]))
def test_segment_tree_best_fit_matches_linear_scan(sizes, capacity):
    sequence_lengths, expected_placements = [], []
    for size in sorted(sizes, reverse=True):
        start = max(
            (used for used in sequence_lengths if used + size <= capacity), default=0
        )
        if start:
            sequence_lengths.remove(start)
        sequence_lengths.append(start + size)
        expected_placements.append((size, start))
    sequence_ids, offsets = packing.best_fit_decreasing(np.array(sizes, int), capacity)
    assert sorted(zip(sizes, offsets, strict=True)) == sorted(expected_placements)
    assert sorted(np.bincount(sequence_ids, sizes)) == sorted(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.text("as' 1.\n\t\xa0\x85\u2003яР𠀋", max_size=30), max_size=5
    )
)
def test_deduplicated_word_encoding_matches_full_text_encoding(encoding, texts):
    ids, offsets = byte_bpe.encode_texts(pa.array(texts, pa.string()), encoding)
    expected = [
        [*encoding.encode_ordinary(text or ""), encoding.eot_token] for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_long_character_runs_round_trip(encoding):
    text = "a" * 200_000 + " " * 200_000 + "字" * 20_000
    assert (
        encoding.decode(
            byte_bpe.encode_texts(pa.array([text]), encoding)[0][:-1].tolist()
        )
        == text
    )


def test_shards_contain_each_token_once_and_reset_positions_per_segment(
    spark, tmp_path, encoding
):
    seq_len, eot_token = 64, encoding.eot_token
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " a" * 63,
        " a" * 64,
        generate_random_text(0, 20_000),
        *(generate_random_text(n, n % 30) for n in range(400)),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    packed_df = packing.write_packed(
        docs_df, tokenizer_path(BYTE_VOCABULARY), str(tmp_path / "packed"), seq_len
    )

    segments = Counter()
    for shard in (tmp_path / "packed").glob("part-*"):
        sequences = pq.read_table(shard).to_pylist()
        for ids, positions, boundaries, row in zip(
            *packing.load_shard(str(shard)), sequences, strict=True
        ):
            assert (
                len(ids) == seq_len
                and boundaries[0] == 0
                and boundaries[-1] == row["n_tokens"]
            )
            assert (
                set(ids[boundaries[-1] :]) <= {eot_token}
                and not positions[boundaries[-1] :].any()
            )
            for (start, stop), doc_id, offset in zip(
                pairwise(boundaries), row["doc_ids"], row["doc_offsets"], strict=True
            ):
                assert positions[start:stop].tolist() == list(range(stop - start))
                segments[doc_id, offset, *ids[start:stop].tolist()] += 1
    expected_tokens = [
        (doc_id, [*encoding.encode_ordinary(text or ""), eot_token])
        for doc_id, text in rows
    ]
    assert segments == Counter(
        (doc_id, offset, *ids[offset : offset + seq_len])
        for doc_id, ids in expected_tokens
        for offset in range(0, len(ids), seq_len)
    )
    assert (
        sum(len(ids) for _, ids in expected_tokens) > 0.99 * seq_len * packed_df.count()
    )


def test_packing_avoids_shuffle_and_handles_empty_input(spark):
    assert "Exchange" not in get_physical_plan(
        packing.pack(
            create_documents_df(spark, [(1, "a")]), tokenizer_path(BYTE_VOCABULARY)
        )
    )
    assert packing.pack(
        create_documents_df(spark, []), tokenizer_path(BYTE_VOCABULARY)
    ).isEmpty()
