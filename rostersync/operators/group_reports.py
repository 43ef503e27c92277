"""Reports on individual groups and their members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions import dn
from rostersync.functions.employment import is_active
from rostersync.operators import hr, membership
from rostersync.operators.joins import anti_join, flag_matching, skew_join, union_all
from rostersync.settings import UNIT_KINDS, SyncSettings
from rostersync.sources.tables import Tables

# 2**14 registers give a standard error of 0.8% and near-exact counts below a few thousand members.
_SKETCH_BITS = 14


def find_stale_groups(tables: Tables, settings: SyncSettings) -> DataFrame:
    """Return target groups that are unmapped, map only to units missing from HR, or have no active staff."""
    past_leave_date = F.when(
        F.col("leave_date") < settings.run_date, F.col("leave_date")
    )
    staffing = (
        hr.unpivot_employments(tables.employees)
        .groupBy("kind", "id")
        .agg(
            F.bool_or(is_active(settings.run_date)).alias("active"),
            F.max(past_leave_date).alias("last_leave_date"),
        )
    )
    units = flag_matching(
        hr.mappings(tables, UNIT_KINDS),
        hr.union_records(tables, UNIT_KINDS),
        ["kind", "id"],
        "known",
    )
    login_stats = (
        skew_join(units, staffing, ["kind", "id"], "left")
        .groupBy("kind", "san")
        .agg(
            F.count_if("known").alias("known_units"),
            F.count_if(F.col("known") & F.col("active")).alias("staffed_units"),
            F.max("last_leave_date").alias("last_leave_date"),
        )
    )
    reason = (
        F.when(F.isnull("known_units"), "unmapped")
        .when(F.col("known_units") == 0, "unit_gone")
        .when(F.col("staffed_units") == 0, "unstaffed")
    )
    return (
        skew_join(
            membership.get_target_groups(tables.ad_groups, settings),
            login_stats,
            ["kind", "san"],
            "left",
        )
        .select(
            "kind",
            F.col("group_dn").alias("dn"),
            "gname",
            reason.alias("reason"),
            "last_leave_date",
        )
        .where(F.col("reason").isNotNull())
    )


def find_unknown_members(
    group_members: DataFrame, dir_entries: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return members with no entry in the directory export, with their group count and first group."""
    known_dns = dir_entries.select(F.lower("dn").alias("member_dn"))
    return (
        anti_join(membership.member_pairs(group_members), known_dns, "member_dn")
        .distinct()
        .groupBy("member_dn")
        .agg(F.count("*").alias("group_count"), F.min("group_dn").alias("first_group"))
        .select(
            "member_dn",
            dn.is_under("member_dn", settings.root).alias("in_domain"),
            "group_count",
            "first_group",
        )
    )


def sample_members(group_members: DataFrame, seed: str, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` members with the lowest hashes per group, weighted to represent the whole group.

    Spark applies the limit on ``pick`` in every task before the shuffle, so a large group sends
    at most ``sample_size`` rows per task into the window.
    """
    pairs = membership.member_pairs(group_members).distinct()
    hashed = pairs.withColumn(
        "ticket", F.sha2(F.concat_ws("|", F.lit(seed), "group_dn", "member_dn"), 256)
    )
    hash_window = Window.partitionBy("group_dn").orderBy("ticket", "member_dn")
    sampled = hashed.withColumn("pick", F.row_number().over(hash_window)).where(
        F.col("pick") <= sample_size
    )
    counts = pairs.groupBy("group_dn").agg(F.count("*").alias("member_count"))
    weight = F.col("member_count") / F.least("member_count", F.lit(sample_size))
    return sampled.drop("ticket").join(counts, "group_dn").withColumn("weight", weight)


def build_member_sketches(group_members: DataFrame) -> DataFrame:
    """Return each group's ``pair_rows`` count and a mergeable HyperLogLog ``sketch`` of its members."""
    sketch = F.hll_sketch_agg(F.xxhash64("member_dn"), _SKETCH_BITS)
    pairs = membership.member_pairs(group_members)
    return pairs.groupBy("group_dn").agg(
        F.count("*").alias("pair_rows"), sketch.alias("sketch")
    )


def estimate_distinct_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per group, per parent OU and overall, using only ``build_member_sketches`` output."""
    merge_aggs = (
        F.sum("pair_rows").alias("pair_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    per_ou = sketches.groupBy(
        F.coalesce(dn.parent("group_dn"), F.lit("")).alias("scope_dn")
    ).agg(*merge_aggs)
    scopes = union_all(
        sketches.withColumns({"grain": F.lit("group"), "scope_dn": F.col("group_dn")}),
        per_ou.withColumn("grain", F.lit("ou")),
        per_ou.agg(*merge_aggs).withColumns(
            {"grain": F.lit("all"), "scope_dn": F.lit("")}
        ),
    )
    estimate = F.hll_sketch_estimate("sketch").alias("approx_members")
    return scopes.select("grain", "scope_dn", "pair_rows", estimate).fillna(0)
