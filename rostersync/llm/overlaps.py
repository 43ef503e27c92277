"""Derive similarity links for families (clusters) of similar sets from the overlaps of their leaders.

Each member is delta-encoded as shingles added to and removed from its leader, the family's
representative set. With ``a`` and ``b`` the leaders' indicator vectors, and ``d`` and ``e`` the
signed deltas, the overlap of two members is

    (a + d)(b + e) = ab + db + ae + de,

and they are linked if ``(p + q) * overlap >= p * (size + other size)`` for a Jaccard threshold of ``p / q``.

Each family is partitioned into two *cells*: a core of members close enough to the leader that every
pair is guaranteed to link, and the remaining members. The delta sizes bound the last three terms, which
is often enough to accept or prune a whole pair of cells regardless of their size. The remaining cell
pairs are compared in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.arrays import flatten
from rostersync.llm.tables import store
from rostersync.operators.joins import skew_join, union_all

# Limits on the average members and changes per block (one side of a tile), and on changes per matrix product.
BLOCK_MEMBERS = 512
_BLOCK_CHANGES = 100_000
_CHANGES_PER_PRODUCT = 4096


def derive_links(
    members: DataFrame, candidates: DataFrame, ratio: Fraction
) -> DataFrame:
    """Compute all links between distinct sets within a family or across a pair of families in ``candidates``.

    Each output row holds a partial count of ``links`` for ``set_id``, including duplicates, and a
    ``tied_to`` set in the same connected component. These edges span every component.
    """
    leader_shingles = F.max_by("shingles", F.struct("typicality", "set_id"))
    leaders = store(members.groupBy("family").agg(leader_shingles.alias("leader")))
    changes = store(_changes(skew_join(members, leaders, "family"), ratio))
    required_blocks = F.greatest(
        F.count("*") / BLOCK_MEMBERS,
        F.sum(F.size("added") + F.size("removed")) / _BLOCK_CHANGES,
    )
    cells = store(
        changes.groupBy("cell").agg(
            F.max("enough").alias("enough"),
            F.min("needed").alias("needed"),
            F.sum("copies").alias("documents"),
            F.min("set_id").alias("first_set"),
            F.ceil(required_blocks).alias("blocks"),
        )
    )
    pairs = store(_candidate_cell_pairs(leaders, cells, candidates, ratio))
    tiles = _build_tiles(pairs.where(~F.col("all_link")), changes, cells, leaders)
    verified_links = tiles.mapInArrow(
        partial(_compare_tiles, ratio=ratio), "set_id long, tied_to long, links long"
    )
    return union_all(
        _guaranteed_links(pairs.where("all_link"), changes), verified_links
    )


def _changes(members_with_leaders: DataFrame, ratio: Fraction) -> DataFrame:
    """Compute each member's delta from its leader and assign it to a cell.

    ``enough`` and ``needed`` are its contributions to the sufficient and necessary leader overlap for a link.
    """
    scale = ratio.numerator + ratio.denominator
    scaled_size = F.col("size") * ratio.numerator
    deltas = members_with_leaders.withColumns(
        {
            "added": F.array_except("shingles", "leader"),
            "removed": F.array_except("leader", "shingles"),
        }
    )
    added_size, removed_size, leader_size = (
        F.size(name).cast("long") * scale for name in ("added", "removed", "leader")
    )
    return deltas.select(
        F.struct(
            "family", (2 * (scaled_size + removed_size) <= leader_size).alias("core")
        ).alias("cell"),
        *("set_id", "size", "copies", "added", "removed"),
        (scaled_size + removed_size).alias("enough"),
        (scaled_size - added_size).alias("needed"),
    )


def _candidate_cell_pairs(
    leaders: DataFrame, cells: DataFrame, candidates: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) that may have links, with ``all_link`` set if every member pair must link."""
    for side in "ab":
        candidates = skew_join(
            candidates,
            leaders.toDF(f"family_{side}", f"leader_{side}"),
            f"family_{side}",
        )
    intersection = F.array_intersect("leader_a", "leader_b")
    cross_family_pairs = candidates.select(
        "family_a", "family_b", F.size(intersection).alias("overlap")
    )
    pairs = cross_family_pairs.union(
        leaders.select("family", "family", F.size("leader"))
    )
    for side in "ab":
        aliased_cells = cells.select(
            F.col("cell.family").alias(f"family_{side}"), F.struct("*").alias(side)
        )
        pairs = skew_join(pairs, aliased_cells, f"family_{side}")
    overlap = F.col("overlap").cast("long") * (ratio.numerator + ratio.denominator)
    feasible_pairs = pairs.where(
        (F.col("a.cell") <= F.col("b.cell"))
        & (overlap >= F.col("a.needed") + F.col("b.needed"))
    )
    return feasible_pairs.select(
        "a", "b", (overlap >= F.col("a.enough") + F.col("b.enough")).alias("all_link")
    )


def _guaranteed_links(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the links of fully connected cell pairs: one row per member, plus one edge per pair of cells."""
    is_same_cell = F.col("a.cell") == F.col("b.cell")
    symmetric_pairs = pairs.select("a", "b").union(
        pairs.where(~is_same_cell).select("b", "a")
    )
    totals = symmetric_pairs.groupBy(
        "a.cell", F.col("a.first_set").alias("tied_to")
    ).agg(F.sum("b.documents").alias("linked"), F.max(is_same_cell).alias("own"))
    link_count = F.col("linked") - F.when(F.col("own"), F.col("copies")).otherwise(0)
    member_links = skew_join(changes, totals, "cell").select(
        "set_id", "tied_to", link_count.alias("links")
    )
    return member_links.union(
        pairs.where(~is_same_cell).select("a.first_set", "b.first_set", F.lit(0))
    )


def _build_tiles(
    pairs: DataFrame, changes: DataFrame, cells: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Expand each cell pair into one row per block pair (``a``, ``b``), with each block's leader and members."""
    blocks = (
        skew_join(changes, cells.select("cell", "blocks"), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("set_id"), "blocks").alias("block"))
        .agg(
            F.collect_list(
                F.struct("set_id", "size", "copies", "added", "removed")
            ).alias("members")
        )
        .withColumn("family", F.col("cell.family"))
    )
    block_contents = skew_join(blocks, leaders, "family").select(
        "cell", "block", F.struct("leader", "members")
    )
    for side in "ab":
        pairs = pairs.withColumn(
            f"block_{side}",
            F.explode(F.sequence(F.lit(0), F.col(f"{side}.blocks") - 1)),
        )
    tiles = pairs.select(
        F.col("a.cell").alias("cell_a"),
        F.col("b.cell").alias("cell_b"),
        "block_a",
        "block_b",
    )
    tiles = tiles.where(
        (F.col("cell_a") != F.col("cell_b")) | (F.col("block_a") <= F.col("block_b"))
    )
    for side in "ab":
        join_keys = [f"cell_{side}", f"block_{side}"]
        tiles = skew_join(tiles, block_contents.toDF(*join_keys, side), join_keys)
    return tiles.select("a", "b")


class _Block:
    """One side of a tile. Change ``i`` adds or removes ``shingle[i]`` for member ``owner[i]``, per ``sign[i]``."""

    def __init__(self, block: pa.StructScalar) -> None:
        members = block["members"].values
        self.leader = block["leader"].values.to_numpy()
        self.ids, self.sizes, self.copies = (
            members.field(name).to_numpy() for name in ("set_id", "size", "copies")
        )
        deltas = members.field("added"), members.field("removed")
        self.shingle = np.concatenate([flatten(column) for column in deltas])
        self.owner = np.concatenate(
            [pc.list_parent_indices(column).to_numpy() for column in deltas]
        )
        self.sign = np.repeat([1, -1], [len(flatten(column)) for column in deltas])

    def gains(self, leader: np.ndarray) -> np.ndarray:
        """Return the net contribution of each member's delta to its overlap with ``leader``."""
        return np.bincount(
            self.owner, self.sign * np.isin(self.shingle, leader), len(self.ids)
        ).astype(np.int64)

    def signs(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signed delta matrix for the given sorted ``shingles``, with one row per member."""
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        mask = np.isin(self.shingle, shingles)
        matrix[self.owner[mask], np.searchsorted(shingles, self.shingle[mask])] = (
            self.sign[mask]
        )
        return matrix


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _compare_blocks(_Block(a), _Block(b), ratio)
            for a, b in zip(batch["a"], batch["b"], strict=True)
        ]
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), names=["set_id", "tied_to", "links"]
        )


def _compare_blocks(a: _Block, b: _Block, ratio: Fraction) -> np.ndarray:
    """Return a three-row array of ``set_id``, ``tied_to`` and ``links`` for members with a link in the tile."""
    overlap = (
        np.isin(a.leader, b.leader, assume_unique=True).sum()
        + a.gains(b.leader)[:, None]
        + b.gains(a.leader)
    )
    common_shingles = np.intersect1d(a.shingle, b.shingle)
    for start in range(0, len(common_shingles), _CHANGES_PER_PRODUCT):
        shingles = common_shingles[start : start + _CHANGES_PER_PRODUCT]
        overlap += (a.signs(shingles) @ b.signs(shingles).T).astype(np.int64)
    adjacency = (
        overlap * (ratio.numerator + ratio.denominator)
        >= (a.sizes[:, None] + b.sizes) * ratio.numerator
    )
    adjacency &= a.ids[:, None] != b.ids
    labels_a, labels_b = _min_connected_ids(adjacency, a.ids, b.ids)
    result = np.stack([a.ids, labels_a, adjacency @ b.copies])
    if a.ids.min() != b.ids.min():
        result = np.concatenate(
            [result, np.stack([b.ids, labels_b, a.copies @ adjacency])], axis=1
        )
    return result[:, result[2] > 0]


def _min_connected_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the minimum id in its connected component within the tile."""
    while True:
        col_ids = np.minimum(
            col_ids, np.where(adjacency, row_ids[:, None], col_ids).min(axis=0)
        )
        next_row_ids = np.minimum(
            row_ids, np.where(adjacency, col_ids, row_ids[:, None]).min(axis=1)
        )
        if np.array_equal(next_row_ids, row_ids):
            return row_ids, col_ids
        row_ids = next_row_ids
