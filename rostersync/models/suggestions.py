"""Recommend manually managed groups to members based on their peers' memberships.

Each member belongs to several peer groups (the ``circle`` column): a global one, one per department
and post, and one cluster per size bucket of its manually managed groups, chosen by those groups'
votes. A group's score is the highest fraction of holders in any of the member's peer groups. This
uses every membership as evidence without enumerating pairs of a member's manually managed groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions.units import kind_of_group
from rostersync.operators import peers
from rostersync.operators.joins import salted_join, skew_join, union_all
from rostersync.operators.numbering import add_row_number, add_row_number_by_key
from rostersync.settings import SyncSettings
from rostersync.sources.workspace import materialize

# Group ids start at 1, so 0 is free for the peer group that contains all members.
_GLOBAL_PEER_GROUP = 0
# Minimum support: groups with fewer holders in a peer group are treated as individual exceptions.
_MIN_HOLDERS = 2
# Target number of memberships per task when ranking candidates.
_PAIRS_PER_TASK = 200_000


def _bit_length(number: Column | str) -> Column:
    """Return the number of binary digits."""
    return F.length(F.bin(number))


def suggest_groups(
    pairs: DataFrame, settings: SyncSettings, count: int = 5
) -> DataFrame:
    """Recommend the top ``count`` manually managed groups that each member in the distinct ``pairs`` lacks.

    Returns ``member_dn``, ``pick`` (1-based rank), ``group_dn`` and ``score``. Ties go to the larger group.
    """
    # Replace DNs with numeric ids, which makes rows in the two large shuffles a tenth of the size.
    sizes = pairs.groupBy("group_dn").agg(
        F.count("*").alias("size"), kind_of_group("group_dn", settings).alias("kind")
    )
    groups = add_row_number(sizes, [F.desc("size"), "group_dn"], "group")
    degrees = pairs.groupBy("member_dn").agg(F.count("*").alias("degree"))
    members = materialize(degrees.withColumn("member", F.monotonically_increasing_id()))
    indexed_pairs = skew_join(
        salted_join(pairs, groups, "group_dn"), members, "member_dn"
    )
    edges = materialize(indexed_pairs.drop("group_dn", "member_dn"))

    manual_grants = edges.where(F.isnull("kind")).select("member", "group")
    peer_groups = _assign_peer_groups(edges, members)
    num_partitions = max(
        int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        edges.count() // _PAIRS_PER_TASK,
    )
    scored = (
        union_all(
            _candidates(peer_groups, _score_groups(peer_groups, manual_grants), count),
            manual_grants,
        )
        .repartition(num_partitions, "member")
        .groupBy("member", "group")
        .agg(
            F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("is_held")
        )
        .where(~F.col("is_held"))
    )
    rank_window = Window.partitionBy("member").orderBy(F.desc("score"), "group")
    top_groups = scored.withColumn("pick", F.row_number().over(rank_window)).where(
        F.col("pick") <= count
    )
    suggestions = skew_join(skew_join(top_groups, groups, "group"), members, "member")
    return suggestions.select("member_dn", "pick", "group_dn", "score")


def _assign_peer_groups(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per ``member`` and peer group (``circle``), with the member's ``degree``."""
    units = edges.where(F.isnotnull("kind")).withColumnRenamed("group", "circle")
    global_peers = members.withColumn("circle", F.lit(_GLOBAL_PEER_GROUP))
    return materialize(
        union_all(units, _cluster_members(edges), global_peers).select(
            "member", "degree", "circle"
        )
    )


def _cluster_members(edges: DataFrame) -> DataFrame:
    """Cluster members by label propagation over manually managed groups, separately per size bucket.

    Each member is initially labeled with its smallest group, which has the highest id. Each group
    takes the most common label among its members. Each member then adopts the label with the most
    votes from its groups, weighting each vote by the fraction of that group's members with the label.
    """
    shared_edges = edges.where(F.isnull("kind") & (F.col("size") > 1)).withColumn(
        "order", F.floor(_bit_length("size") / 2)
    )
    member_keys = ["member", "degree", "order"]
    labels = shared_edges.groupBy(*member_keys).agg(F.max("group").alias("circle"))
    label_counts = (
        skew_join(shared_edges, labels, member_keys)
        .groupBy("group", "size", "circle")
        .count()
    )
    vote = F.struct(
        (F.col("count") / F.col("size")).cast("decimal(7, 6)").alias("share"), "circle"
    )
    votes = label_counts.groupBy("group").agg(F.max(vote).alias("vote"))
    vote_totals = (
        salted_join(shared_edges, votes, "group")
        .groupBy(*member_keys, "vote.circle")
        .agg(F.sum("vote.share").alias("votes"))
    )
    return vote_totals.groupBy(*member_keys).agg(
        F.max(F.struct("votes", "circle"))["circle"].alias("circle")
    )


def _score_groups(peer_groups: DataFrame, manual_grants: DataFrame) -> DataFrame:
    """Compute each group's ``score`` and rank (``place``) within each peer group.

    Adding one to the denominator smooths overconfident scores in tiny peer groups. The global peer
    group includes all groups, however rare, so that there is always a fallback suggestion.
    """
    sizes = peer_groups.groupBy("circle").agg(F.count("*").alias("size"))
    local_peers = peer_groups.where(F.col("circle") != _GLOBAL_PEER_GROUP).select(
        F.col("circle").alias("unit"), "member"
    )
    local_counts = peers.count_holders(
        local_peers, manual_grants.withColumnRenamed("group", "group_dn"), _MIN_HOLDERS
    )
    holder_counts = (
        manual_grants.groupBy(F.lit(_GLOBAL_PEER_GROUP).alias("circle"), "group")
        .count()
        .union(local_counts)
    )
    score = F.col("count") / (F.col("size") + 1)
    scores = materialize(
        skew_join(holder_counts, sizes, "circle").select(
            "circle", "group", score.alias("score")
        )
    )
    return add_row_number_by_key(
        scores, ["circle"], [F.desc("score"), "group"], "place"
    )


def _candidates(peer_groups: DataFrame, scores: DataFrame, count: int) -> DataFrame:
    """Return the candidates from each member's peer groups that could rank in its top ``count``.

    A member holds at most ``degree`` groups, so ranks beyond ``count`` + ``degree`` can be pruned.
    Joining on the bit length of the rank avoids matching the tail of a long ranking.
    The join is salted so that the largest peer group is not processed by a single task.
    """
    max_rank = F.col("degree") + count
    rank_buckets = peer_groups.withColumn(
        "magnitude", F.explode(F.sequence(F.lit(1), _bit_length(max_rank)))
    )
    candidates = salted_join(
        rank_buckets,
        scores.withColumn("magnitude", _bit_length("place")),
        ["circle", "magnitude"],
    )
    return candidates.where(F.col("place") <= max_rank).select(
        "member", "group", "score"
    )
