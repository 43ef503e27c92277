"""Encode chunks of texts as token ids using a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from rostersync.llm.arrays import to_lists
from rostersync.llm.words import split_before_spaces

# Pre-tokenization pattern that GPT-2 style tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Final UTF-8 bytes of whitespace characters. The pattern starts a token at every space not preceded by whitespace.
_WHITE_SPACE_ENDINGS = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)
# BPE merging is quadratic in the length of a run of letters, digits, symbols or whitespace.
MAX_RUN_LENGTH = 4096


def load_encoding(path: str) -> tiktoken.Encoding:
    """Load a file of base64 tokens and their ranks. The end-of-text token gets the id after the highest rank."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        Path(path).name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_texts(
    texts: pa.Array, encoding: tiktoken.Encoding
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and per-text offsets, with an end-of-text token appended to each text.

    The ids match ``encode_ordinary``, except that a run of more than ``MAX_RUN_LENGTH`` characters
    of the same class is encoded in parts. Each distinct word is encoded only once.
    """
    words, word_offsets = split_before_spaces(texts, unless_after=_WHITE_SPACE_ENDINGS)
    token_ids, token_offsets = array("i"), [0]
    for word in words.dictionary.to_numpy(zero_copy_only=False):
        for part in (word,) if len(word) <= MAX_RUN_LENGTH else _parts(word):
            token_ids.fromlist(encoding.encode_ordinary(part))
        token_offsets.append(len(token_ids))
    encoded_words = to_lists(np.asarray(token_ids), np.array(token_offsets)).take(
        words.indices
    )
    offsets = encoded_words.offsets.to_numpy()[word_offsets]
    return np.insert(
        encoded_words.values.to_numpy(), offsets[1:], encoding.eot_token
    ), offsets + np.arange(len(offsets))


def _parts(word: str) -> list[str]:
    runs = regex.findall(SPLIT_PATTERN, word)
    return [
        run[start : start + MAX_RUN_LENGTH]
        for run in runs
        for start in range(0, len(run), MAX_RUN_LENGTH)
    ]
