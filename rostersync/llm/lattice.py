"""Word segmentation lattices for SentencePiece models, with Viterbi and n-best decoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rostersync.llm.arrays import (
    lengths_to_offsets,
    positions_within_items,
    to_bytes,
    to_lists,
)

_NONE = -1
# Word separator. This byte never occurs in UTF-8, so no piece can match across it.
_WORD_END = 0xFF
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """The UTF-8 bytes, length and score of each piece id, the 256 byte-fallback ids, and a trie of the pieces.

    Trie level n holds the prefixes of n + 1 bytes, each encoded as ``256 * parent + last byte``, and
    the piece id for each prefix (``_NONE`` if it is not a complete piece).
    """

    spellings: pa.Array
    lengths: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: list[tuple[pa.Array, np.ndarray]]


def load_model(path: str) -> PieceModel:
    """Load a SentencePiece model. It must have byte fallback and no pieces that cross word boundaries."""
    processor = SentencePieceProcessor(model_file=path)
    ids = range(processor.vocab_size())
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    piece_bytes = [
        (
            b""
            if processor.is_control(i)
            else processor.id_to_piece(i).replace("▁", " ").encode()
        )
        for i in ids
    ]
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    pieces = {
        piece_bytes[i]: i for i in ids if not any(check(i) for check in special_checks)
    }
    if not all(processor.is_byte(byte_ids)) or any(
        b" " in piece.lstrip(b" ") for piece in pieces
    ):
        raise ValueError(f"{path} lacks byte fallback or has pieces of several words")
    scores = np.array(processor.get_score(list(ids)))
    unknown_score = scores[list(pieces.values())].min() - _UNKNOWN_PENALTY
    for byte, i in enumerate(byte_ids):
        piece_bytes[i], scores[i] = bytes([byte]), (
            0.0 if 0x80 <= byte < 0xC0 else unknown_score
        )
    lengths = np.array(list(map(len, piece_bytes)), np.int32)
    return PieceModel(
        pa.array(piece_bytes),
        lengths,
        scores,
        np.array(byte_ids, np.int32),
        _build_trie(pieces),
    )


def _build_trie(pieces: dict[bytes, int]) -> list[tuple[pa.Array, np.ndarray]]:
    levels, parents = [], {b"": 0}
    for length in range(1, max(map(len, pieces)) + 1):
        prefixes = sorted({piece[:length] for piece in pieces if len(piece) >= length})
        transitions = pa.array(
            [256 * parents[prefix[:-1]] + prefix[-1] for prefix in prefixes], pa.int32()
        )
        levels.append(
            (
                transitions,
                np.array([pieces.get(prefix, _NONE) for prefix in prefixes], np.int32),
            )
        )
        parents = {prefix: i for i, prefix in enumerate(prefixes)}
    return levels


class Lattice:
    """Segmentation lattices for a batch of words, with a node per byte boundary and an edge per matching piece.

    ``forward[node]`` is the Viterbi score: the score of the best path from the start of the word to the
    node. An edge's *loss* is its target's Viterbi score minus the score of the best path ending in that edge.
    """

    def __init__(self, words: pa.Array, model: PieceModel) -> None:
        data, offsets = to_bytes(words)
        data = np.insert(data, offsets[1:], _WORD_END)
        offsets = offsets + np.arange(len(offsets))
        self._starts = offsets[:-1]
        self._ends = offsets[1:] - 1
        levels = _build_edges(data, model)
        targets, self._pieces = map(np.concatenate, zip(*levels, strict=True))
        self._sources, scores = (
            targets - model.lengths[self._pieces],
            model.scores[self._pieces],
        )

        self.forward = np.full(len(data), -np.inf)
        self.forward[self._starts] = 0.0
        depths = positions_within_items(offsets).astype(
            np.min_scalar_type(np.diff(offsets).max(initial=0))
        )[targets]
        for edges in np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        ):
            np.maximum.at(
                self.forward,
                targets[edges],
                self.forward[self._sources[edges]] + scores[edges],
            )
        self._losses = self.forward[targets] - (self.forward[self._sources] + scores)

        # For each node, store a linked list of incoming edges (longest first), the best edge and the second-best loss.
        self._longest, self._best = np.full((2, len(data)), _NONE, np.int32)
        self._shorter = np.empty(len(targets), np.int32)
        self._leads = np.full(len(data), np.inf)
        for start, stop in pairwise(
            lengths_to_offsets([len(nodes) for nodes, _ in levels])
        ):
            nodes, best_edges = targets[start:stop], start + np.flatnonzero(
                self._losses[start:stop] == 0
            )
            self._shorter[start:stop], self._longest[nodes] = self._longest[
                nodes
            ], np.arange(start, stop)
            self._best[targets[best_edges]] = best_edges
        is_best = self._best[targets] == np.arange(len(targets))
        np.minimum.at(self._leads, targets, np.where(is_best, np.inf, self._losses))

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the piece ids and score of each word's best path, and its margin over the second-best path."""
        on_path = np.zeros(len(self.forward), bool)
        nodes = self._ends
        while len(nodes := nodes[self._best[nodes] != _NONE]):
            on_path[nodes] = True
            nodes = self._sources[self._best[nodes]]
        nodes = np.flatnonzero(on_path)
        path_starts = np.searchsorted(nodes, self._starts)
        ids = to_lists(
            self._pieces[self._best[nodes]], np.append(path_starts, len(nodes))
        )
        return (
            ids,
            self.forward[self._ends],
            np.minimum.reduceat(self._leads[nodes], path_starts),
        )

    def n_best(
        self, word_indices: Sequence[int], n: int
    ) -> list[tuple[float, list[list[int]]]]:
        """Return the ``n`` best paths through a word sequence as (loss relative to the best path, piece ids per word).

        Runs a backward A* search. The forward score is an exact heuristic for the remaining path, so
        complete paths are found best first and only the top ``n`` partial paths need to be kept.
        """
        starts = self._starts[word_indices].tolist()
        ends = self._ends[word_indices].tolist()
        results = []
        frontier = [(0.0, len(word_indices) - 1, ends[-1], None)]
        while frontier:
            loss, word_pos, node, path = frontier.pop(0)
            if node == starts[word_pos] and word_pos == 0:
                results.append((loss, _backtrack(path, len(word_indices))))
                continue
            if node == starts[word_pos]:
                word_pos, node = word_pos - 1, ends[word_pos - 1]
            successors, edge = [], self._longest.item(node)
            while edge != _NONE:
                new_path = word_pos, self._pieces.item(edge), path
                successors.append(
                    (
                        loss + self._losses.item(edge),
                        word_pos,
                        self._sources.item(edge),
                        new_path,
                    )
                )
                edge = self._shorter.item(edge)
            frontier = sorted(successors + frontier, key=itemgetter(0))[
                : n - len(results)
            ]
        return results


def _build_edges(
    data: np.ndarray, model: PieceModel
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the target nodes and piece ids of all edges, grouped by increasing piece length.

    Traverses the trie from all character positions at once. The first group holds the byte-fallback
    edges for characters that have no single-character piece.
    """
    char_starts = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
    char_lengths = np.zeros(len(data), np.int8)
    char_lengths[char_starts] = np.diff(char_starts, append=len(data))
    is_piece = data == _WORD_END
    nodes = char_starts
    states = np.zeros(len(char_starts), np.int32)
    levels = []
    for length, (transitions, piece_ids) in enumerate(model.trie, start=1):
        matches = pc.index_in(256 * states + data[nodes], transitions)
        nodes = pc.filter(nodes, matches.is_valid()).to_numpy() + 1
        states = matches.drop_null().to_numpy()
        terminal_indices = np.flatnonzero(piece_ids[states] != _NONE)
        levels.append((nodes[terminal_indices], piece_ids[states[terminal_indices]]))
        starts = nodes[terminal_indices] - length
        is_piece[starts[char_lengths[starts] == length]] = True
    fallback_positions = np.flatnonzero(
        np.repeat(~is_piece[char_starts], char_lengths[char_starts])
    ).astype(np.int32)
    return [(fallback_positions + 1, model.byte_ids[data[fallback_positions]]), *levels]


def _backtrack(path: tuple | None, n_words: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(n_words)]
    while path:
        word_pos, piece_id, path = path
        ids[word_pos].append(piece_id)
    return ids
