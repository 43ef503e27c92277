"""Detect licence texts and notices anywhere in a document using the Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case words without punctuation, so line wrapping and
comment markers do not affect matching. A span with a high density of a template's bigrams is a
candidate passage. A coefficient of ``t`` requires the passage to be between ``t / (2 - t)`` and
``(2 - t) / t`` times the template's size. This length filter prunes nearly all candidates before
any sets are compared.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.arrays import (
    flatten,
    from_bytes,
    map_chunks,
    run_offsets,
    to_bytes,
    to_lists,
)
from rostersync.llm.license_templates import (
    CATEGORIES,
    LicenseTemplate,
    default_templates,
)
from rostersync.llm.words import fingerprints, hash_words, sliding_windows

_SCAN_SCHEMA = """
    doc_id long, licenses array<string>, category string,
    matches array<struct<license string, similarity double, first_line int, last_line int>>
"""

# Byte lookup table: lower-cases letters, keeps digits, line feeds and non-ASCII bytes, and maps the rest to spaces.
_NORMALISATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z0-9\n\x80-\xFF]", b" ", bytes(range(256)).lower()), np.uint8
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Find passages that match a licence template with a Dice coefficient of at least ``threshold``.

    Returns ``doc_id``, the sorted ``licenses``, their most restrictive ``category``, and the
    ``matches`` in text order, each with its ``similarity`` and 1-based line range. When passages
    overlap, the one with the most shared bigrams above the threshold is kept, so a full licence text
    takes precedence over a notice within it. Ties are broken by template order. Each occurrence of a
    licence is a separate match.

    Null or empty texts have no licences and a null category. Long texts are not truncated. Rows are
    scanned independently, so ids may be null or duplicated. Empty input produces an empty result.
    Extra columns are ignored regardless of their names.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    matcher = _TemplateMatcher(
        default_templates() if templates is None else templates, threshold
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_chunks(texts, "text", matcher.scan, _SCAN_SCHEMA)


def _normalise(texts: pa.Array) -> pa.Array:
    data, offsets = to_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN]", " ")
    )
    return pc.replace_substring(
        from_bytes(_NORMALISATION_TABLE[data], offsets, pa.string()), "licenc", "licens"
    )


def _extract_bigrams(normalised: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bigram's fingerprint, row index and position within its text."""
    hashes, offsets = hash_words(normalised)
    rows, positions = sliding_windows(offsets, 2)
    return fingerprints(hashes, offsets[rows] + positions, 2), rows, positions


class _Passage(NamedTuple):
    """A match spanning bigrams ``first`` to ``last``. ``evidence`` is the shared bigram count above the threshold."""

    first: int
    last: int
    template: int
    similarity: float
    evidence: float


class _TemplateMatcher:
    """Matches texts against template bigram sets using an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        keys, rows, _ = _extract_bigrams(
            _normalise(pa.array([template.text for template in templates], pa.string()))
        )
        self._templates = list(templates)
        self._threshold = threshold
        self._ranks = [CATEGORIES.index(template.category) for template in templates]
        self._sets = [
            set(keys[rows == template_id].tolist())
            for template_id in range(len(templates))
        ]
        max_ratio = (2 - threshold) / threshold + 1e-9
        lengths = np.bincount(rows, minlength=len(templates))
        self._shortest = np.array([len(bigrams) for bigrams in self._sets]) / max_ratio
        self._longest = lengths * max_ratio
        self._widest_gap = self._longest - lengths
        keys, template_ids = np.unique(np.stack([keys, rows]), axis=1)
        offsets = run_offsets(keys)
        self._keys = pa.array(keys[offsets[:-1]])
        self._holders = to_lists(template_ids, offsets)

    def scan(self, chunk: pa.RecordBatch) -> dict[str, Any]:
        normalised = _normalise(chunk["text"])
        keys, rows, positions = _extract_bigrams(normalised)
        by_row = defaultdict(list)
        for passage in self._passages(keys, rows):
            by_row[rows[passage.first]].append(
                passage._replace(
                    first=positions[passage.first], last=positions[passage.last]
                )
            )
        reports = [([], None, [])] * len(chunk)
        for row, passages in by_row.items():
            reports[row] = self._report(
                _drop_overlapping_passages(passages), normalised[row].as_py()
            )
        licenses, categories, matches = zip(*reports, strict=True)
        return {
            "doc_id": chunk["doc_id"],
            "licenses": licenses,
            "category": categories,
            "matches": matches,
        }

    def _passages(self, keys: np.ndarray, rows: np.ndarray) -> Iterator[_Passage]:
        entries = pc.index_in(keys, self._keys)
        postings = self._holders.take(entries.drop_null())
        hits = (
            pc.indices_nonzero(entries.is_valid())
            .take(pc.list_parent_indices(postings))
            .to_numpy()
            .astype(np.int64)
        )
        order = np.argsort(flatten(postings), kind="stable")
        template_ids = flatten(postings)[order]
        hits = hits[order]
        exceeds_max_gap = np.diff(hits) - 1 > self._widest_gap[template_ids[1:]]
        is_boundary = (
            exceeds_max_gap | (np.diff(template_ids) != 0) | (np.diff(rows[hits]) != 0)
        )
        offsets = run_offsets(np.cumsum(np.append(0, is_boundary))[: len(hits)])
        for run in np.flatnonzero(
            np.diff(offsets) >= self._shortest[template_ids[offsets[:-1]]]
        ):
            start, stop = offsets[run : run + 2]
            yield from self._copies(
                keys, hits[start:stop].tolist(), template_ids[start]
            )

    def _copies(
        self, keys: np.ndarray, hits: list[int], template_id: int
    ) -> Iterator[_Passage]:
        """Yield the matching passages in a run of ``hits``, which may contain consecutive copies of the template.

        A dense span may overlap the previous copy, so its start is chosen to maximise the Dice coefficient.
        """
        template_bigrams = self._sets[template_id]
        visited = set()
        for earliest, last in self._dense_spans(hits, template_id):
            if last in visited:
                continue
            bigrams = set()
            overlap = 0
            best = _Passage(last, last, template_id, 0.0, 0.0)
            for first in takewhile(
                lambda position: position not in visited, range(last, earliest - 1, -1)
            ):
                key = keys.item(first)
                overlap += key in template_bigrams and key not in bigrams
                bigrams.add(key)
                mean_size = (len(bigrams) + len(template_bigrams)) / 2
                if overlap / mean_size >= best.similarity:
                    best = _Passage(
                        first,
                        last,
                        template_id,
                        overlap / mean_size,
                        overlap - self._threshold * mean_size,
                    )
            visited.update(range(best.first, last + 1))
            if best.similarity >= self._threshold:
                yield best

    def _dense_spans(self, hits: list[int], template_id: int) -> list[tuple[int, int]]:
        """Return the best span within the length bounds ending at each hit.

        Spans are sorted by ``2 * hits - threshold * length`` in descending order.
        """
        min_length = self._shortest.item(template_id)
        max_length = self._longest.item(template_id)
        spans, start_candidates = [], deque()
        for hit_index, hit in enumerate(hits):
            prefix_score = 2 * hit_index - self._threshold * (hit - hits[0])
            while start_candidates and start_candidates[-1][0] > prefix_score:
                start_candidates.pop()
            start_candidates.append((prefix_score, hit_index))
            while hit - hits[start_candidates[0][1]] + 1 > max_length:
                start_candidates.popleft()
            start_score, start_index = start_candidates[0]
            if hit_index - start_index + 1 >= min_length:
                spans.append(
                    (round(prefix_score - start_score, 6), hit, hits[start_index])
                )
        return [(first, last) for _, last, first in sorted(spans, reverse=True)]

    def _report(
        self, passages: list[_Passage], text: str
    ) -> tuple[list[str], str, list[tuple]]:
        cumulative_word_counts = np.cumsum(
            [len(line.split()) for line in text.split("\n")]
        )
        matches = []
        for passage in passages:
            lines = (
                np.searchsorted(
                    cumulative_word_counts,
                    [passage.first, passage.last + 1],
                    side="right",
                )
                + 1
            )
            matches.append(
                (
                    self._templates[passage.template].license,
                    passage.similarity,
                    *lines.tolist(),
                )
            )
        category = CATEGORIES[
            max(self._ranks[passage.template] for passage in passages)
        ]
        return sorted({match[0] for match in matches}), category, matches


def _drop_overlapping_passages(passages: list[_Passage]) -> list[_Passage]:
    selected, covered = [], set()
    for passage in sorted(
        passages, key=lambda p: (-p.evidence, p.first - p.last, p.template)
    ):
        span = range(passage.first, passage.last + 1)
        if covered.isdisjoint(span):
            covered.update(span)
            selected.append(passage)
    return sorted(selected)
