"""Exact Jaccard self-join of documents on word shingles, with set-relation skipping.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017):

1. A shingle that occurs only once affects only the set size. Documents with the same size and the same
   remaining shingles have identical results, so they are collapsed into one *set* with a copy count.
2. Shingles are sorted by ascending frequency, and similar sets must share one of their first few,
   the *prefix*. Sets with matching prefix endings form a *family*, represented by its most typical member.
3. An inverted index maps prefix shingles to families, with postings grouped into blocks by size and
   position. A probe skips any block whose bounds show that too few shingles remain for a match.
4. Only family representatives are intersected. ``overlaps`` derives the results for all members from them.

Links (similar document pairs) are counted and merged into connected components without materializing
every pair.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.llm.arrays import (
    lengths_to_offsets,
    map_chunks,
    owners,
    positions_within_items,
)
from rostersync.llm.overlaps import derive_links
from rostersync.llm.repeats import find_duplicate_keys
from rostersync.llm.tables import texts_by_id, deduplicate_by_id, store
from rostersync.llm.words import fingerprints, hash_words
from rostersync.operators.graph import connected_components
from rostersync.operators.joins import skew_join

_BLOCK_ENTRIES = 256
_POSITION_STEPS = 32


def similar_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, passes: int = 2
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the document's connected
    component) and ``n_links`` (the number of other documents it matches). Shingles are n-grams of
    ``shingle_words`` ASCII-lowercased words, compared by 64-bit fingerprint. They are counted in ``passes``
    passes; more passes use less scratch disk at the cost of extra scans and do not change the result.

    The threshold is inclusive. A text with fewer than ``shingle_words`` words is a single shingle; null,
    empty or blank texts have no shingles or links; long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Empty input yields an empty
    result. Extra columns are ignored regardless of name.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = texts_by_id(docs)
    sizes = store(
        map_chunks(
            texts,
            "text",
            partial(_count_shingles, width=shingle_words),
            "doc_id long, size long",
        )
    )
    total_shingles = sizes.agg(F.sum("size")).first()[0] or 0
    shared_shingles = find_duplicate_keys(
        texts,
        partial(_extract_shingles, width=shingle_words),
        "key",
        total_shingles,
        passes,
    ).toDF("doc_id", "shingles")
    profile = F.struct(
        "size",
        F.xxhash64("shingles").alias("key"),
        F.xxhash64("size", "shingles").alias("check"),
    )
    candidates = store(
        shared_shingles.join(sizes, "doc_id")
        .where(_meets_min_overlap("shingles", ratio))
        .withColumn("profile", profile)
    )
    sets = store(
        candidates.groupBy("profile", "size").agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
    )
    members = store(_assign_families(sets, ratio))
    links = store(derive_links(members, _candidate_families(members, ratio), ratio))
    linked_docs = skew_join(
        candidates.select("doc_id", "profile"),
        _assign_components(sets, links, ratio),
        "profile",
    )
    return sizes.join(linked_docs, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each ``similar_documents`` component, preserving all columns.

    Texts with no words never match and are all kept. For duplicate ids, the maximum row is used.
    """
    docs = deduplicate_by_id(docs)
    components = similar_documents(docs, shingle_words, threshold)
    duplicate_ids = store(
        components.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle fingerprints of each text and a parallel array of row indices."""
    hashes, word_offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    offsets = lengths_to_offsets(np.maximum(n_words - width + 1, n_words > 0))
    row_indices = owners(offsets)
    starts = word_offsets[row_indices] + positions_within_items(offsets)
    keys = fingerprints(np.pad(hashes, (0, width)), starts, width)
    for short_width in range(1, width):
        short_indices = offsets[:-1][n_words == short_width]
        keys[short_indices] = fingerprints(hashes, starts[short_indices], short_width)
    for start, stop in pairwise(offsets.tolist()):
        keys[start:stop].sort()
    is_first = np.ones(len(keys), bool)
    is_first[1:] = (keys[1:] != keys[:-1]) | (row_indices[1:] != row_indices[:-1])
    return keys[is_first], row_indices[is_first]


def _count_shingles(
    chunk: pa.RecordBatch, width: int
) -> dict[str, pa.Array | np.ndarray]:
    _, row_indices = _shingle_sets(chunk["text"], width)
    return {
        "doc_id": chunk["doc_id"],
        "size": np.bincount(row_indices, minlength=len(chunk)),
    }


def _extract_shingles(chunk: pa.RecordBatch, width: int) -> dict[str, np.ndarray]:
    keys, row_indices = _shingle_sets(chunk["text"], width)
    return {"key": keys, "doc_id": chunk["doc_id"].to_numpy()[row_indices]}


def _min_overlap(ratio: Fraction) -> Column:
    return F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _meets_min_overlap(shingles_col: str, ratio: Fraction) -> Column:
    return F.size(shingles_col) >= _min_overlap(ratio)


def _size_band(ratio: Fraction) -> Column:
    """Bucket set sizes on a log scale so that similar sets fall in the same or adjacent bands."""
    return F.floor(F.log("size") / math.log(1.01 / ratio))


def _assign_families(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the sets that could match another set, with their shared ``shingles``, ``prefix`` and ``family``.

    The family key hashes the size band and the first shingle in the prefix's last frequency tier.
    Near-duplicates share that shingle because their edits are rarer and boilerplate is more frequent.
    The choice of grouping affects only performance, not the result.
    """
    occurrences = sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = (
        occurrences.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    entry = F.struct(F.floor(F.log2("holders")).alias("tier"), "shingle", "holders")
    ranked = (
        skew_join(occurrences, frequencies, "shingle")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("ranked"),
            F.sum("holders").alias("support"),
        )
        .join(sets.select("set_id", "size", "copies"), "set_id")
        .where(_meets_min_overlap("ranked", ratio))
        .withColumn(
            "prefix",
            F.slice(
                "ranked", 1, (F.size("ranked") - _min_overlap(ratio) + 1).cast("int")
            ),
        )
    )
    last_tier = F.filter(
        "prefix", lambda x: x["tier"] == F.element_at("prefix", -1)["tier"]
    )
    return ranked.select(
        "set_id",
        "size",
        "copies",
        "prefix",
        F.col("ranked.shingle").alias("shingles"),
        F.xxhash64(last_tier[0]["shingle"], _size_band(ratio)).alias("family"),
        (F.col("support") / F.col("size")).alias("typicality"),
    )


def _candidate_families(members: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the distinct family pairs (``family_a < family_b``) that could contain a match.

    Uses positional filtering: the overlap of two sets is bounded by the number of shingles from their
    first shared one onward. This gives each posting a ``reach``, the maximum set size it can still match.
    """
    prefixes = members.select(
        "family", "size", F.posexplode("prefix").alias("place", "entry"), "shingles"
    )
    suffix_length = F.size("shingles") - F.col("place")
    max_match_size = F.expr(
        f"rest * {ratio.numerator + ratio.denominator} div {ratio.numerator} - size"
    )
    postings = store(
        prefixes.select(
            "family",
            "size",
            "entry.*",
            suffix_length.cast("long").alias("rest"),
            _size_band(ratio).alias("band"),
        )
        .groupBy("shingle", "holders", "band", "family")
        .agg(
            F.min("size").alias("size"),
            F.max(max_match_size).alias("reach"),
            F.max("rest").alias("rest"),
        )
    )
    position_bucket = F.floor(_POSITION_STEPS * F.col("rest") / F.col("size"))
    shard = F.pmod("family", F.ceil(F.col("holders") / _BLOCK_ENTRIES))
    blocks = (
        postings.where(F.col("reach") >= F.col("size"))
        .groupBy("shingle", "band", position_bucket, shard)
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("greatest_reach"),
            F.collect_list(F.struct("family", "size", "reach")).alias("entries"),
        )
    )
    # The larger set in each pair is the probe side, so search its own size band and the one below.
    probes = postings.withColumn("band", F.explode(F.array("band", F.col("band") - 1)))

    def within_size_bounds(size_col: str, max_size_col: str) -> Column:
        return (F.col(size_col) <= F.col("reach")) & (
            F.col("size") <= F.col(max_size_col)
        )

    return (
        skew_join(probes, blocks, ["shingle", "band"])
        .where(within_size_bounds("least_size", "greatest_reach"))
        .select("family", "size", "reach", F.explode("entries").alias("other"))
        .where(
            within_size_bounds("other.size", "other.reach")
            & (F.col("family") != F.col("other.family"))
        )
        .select(F.least("family", "other.family"), F.greatest("family", "other.family"))
        .toDF("family_a", "family_b")
        .distinct()
    )


def _assign_components(sets: DataFrame, links: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the ``component`` and per-document ``n_links`` for each ``profile`` with at least one link.

    Documents collapsed into one set can differ in their unique shingles, so they do not always match each other.
    """
    components = connected_components(
        links.select(F.col("set_id").alias("src"), F.col("tied_to").alias("dst"))
    )
    cross_set_counts = links.groupBy("set_id").agg(F.sum("links").alias("outward"))
    overlap = F.size("shingles").cast("long")
    copies_match = (
        overlap * ratio.denominator >= (2 * F.col("size") - overlap) * ratio.numerator
    )
    return (
        sets.select(
            "profile",
            "set_id",
            F.when(copies_match, F.col("copies") - 1).otherwise(0).alias("inward"),
        )
        .join(cross_set_counts, "set_id", "left")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(
            "profile",
            F.coalesce("component", "set_id").alias("component"),
            (F.col("inward") + F.zeroifnull("outward")).alias("n_links"),
        )
        .where(F.col("n_links") > 0)
    )
