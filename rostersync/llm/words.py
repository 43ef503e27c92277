"""Vectorized word tokenization and sliding-window fingerprints for a chunk of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from rostersync.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    owners,
    positions_within_items,
    to_bytes,
)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def find_words(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte positions of each word, and the word offsets of each text.

    Words are split on ASCII whitespace, whose bytes never occur inside a multi-byte UTF-8 character.
    """
    padded = np.insert(data, byte_offsets, ord(" "))
    is_whitespace = (padded == ord(" ")) | (
        (padded >= ord("\t")) & (padded <= ord("\r"))
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    word_offsets = (
        np.searchsorted(boundaries, byte_offsets + np.arange(len(byte_offsets))) // 2
    )
    padding_counts = owners(word_offsets)
    return (
        boundaries[::2] - padding_counts,
        boundaries[1::2] - padding_counts,
        word_offsets,
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and each text's word offsets. Hashing is vectorized, eight bytes per step."""
    data, byte_offsets = to_bytes(texts)
    starts, ends, word_offsets = find_words(data, byte_offsets)
    lengths = ends - starts
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = lengths.astype(np.uint64) * _MULTIPLIER
    active = slice(None)
    consumed = 0
    while len(remaining := lengths[active] - consumed):
        blocks = (
            uint64_view[starts[active] + consumed]
            & _BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = _mix_bits(_mix_bits(hashes[active] + blocks))
        active = (
            np.flatnonzero(remaining > 8) if consumed == 0 else active[remaining > 8]
        )
        consumed = consumed + 8
    return hashes, word_offsets


def split_before_spaces(
    texts: pa.Array, unless_after: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts losslessly before each space not preceded by a byte in ``unless_after``.

    Returns the dictionary-encoded segments and each text's segment offsets. Most segments repeat, so
    a tokenizer that never looks across these boundaries only needs to process the dictionary.
    """
    data, byte_offsets = to_bytes(texts)
    before_spaces = np.flatnonzero(data[1:] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        before_spaces[~np.isin(data[before_spaces], list(unless_after))] + 1
    ] = True
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(
        data, boundaries, pa.string()
    ).dictionary_encode(), np.searchsorted(boundaries, byte_offsets)


def sliding_windows(
    word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the start position within that text for every window of ``width`` words."""
    window_offsets = lengths_to_offsets(
        np.maximum(np.diff(word_offsets) - width + 1, 0)
    )
    return owners(window_offsets), positions_within_items(window_offsets)


def fingerprints(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit fingerprint of the ``width`` words at each start. Each seed gives an independent hash."""
    state = np.full(len(starts), xxhash.xxh3_64_intdigest(b"", seed), np.uint64)
    for offset in range(width):
        state += hashes[offset:][starts]
        _mix_bits(state)
    return state.view(np.int64)


def _mix_bits(state: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing step in place."""
    state *= _MULTIPLIER
    state ^= state >> np.uint64(29)
    return state
