"""Reports that profile the structure and attributes of the directory export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions import attributes, dn
from rostersync.operators.joins import skew_join


def count_ou_subtrees(entries: DataFrame) -> DataFrame:
    """Count each OU's direct ``children`` and the users, computers, groups and OUs at any depth below it.

    Entries are pre-aggregated by parent, so only one row per container is rolled up to its ancestors.
    """
    classes = {
        "users": F.col("is_user") & ~F.col("is_computer"),
        "computers": F.col("is_computer"),
        "group_count": F.col("is_group"),
        "ou_count": F.col("is_ou"),
    }
    deduped = entries.select(
        "dn", *(condition.alias(name) for name, condition in classes.items())
    ).distinct()
    per_parent = deduped.groupBy(F.lower(dn.parent("dn")).alias("parent_dn")).agg(
        F.count("*").alias("children"),
        *(F.count_if(name).alias(name) for name in classes),
    )
    per_subtree = (
        per_parent.withColumn("ou_dn", F.explode(dn.lineage("parent_dn")))
        .groupBy("ou_dn")
        .agg(
            F.sum(
                F.when(F.col("ou_dn") == F.col("parent_dn"), F.col("children"))
            ).alias("children"),
            *(F.sum(name).alias(name) for name in classes),
        )
    )
    ous = entries.where("is_ou").select(F.col("dn_key").alias("ou_dn")).distinct()
    return (
        ous.withColumn("depth", dn.depth("ou_dn"))
        .join(per_subtree, "ou_dn", "left")
        .fillna(0)
    )


def profile_attributes(dir_entries: DataFrame) -> DataFrame:
    """Profile each attribute by entry class: total, populated and multi-valued entries, cardinality and max length."""
    most_specific_class = F.try_element_at(
        F.array_compact(attributes.values("objectClass")), F.lit(-1)
    )
    entry_class = F.coalesce(F.lower(most_specific_class), F.lit("none"))
    entries = dir_entries.where(F.col("dn").isNotNull()).withColumn(
        "entry_class", entry_class
    )
    class_counts = entries.groupBy("entry_class").agg(
        F.count_distinct("dn").alias("class_entries")
    )
    values = (
        entries.select("dn", "entry_class", F.map_entries("attrs").alias("attrs"))
        .distinct()
        .select("entry_class", F.inline("attrs"))
        .withColumn("attr", F.lower("key"))
        .select(
            "entry_class",
            "attr",
            F.posexplode(F.array_compact("value")).alias("place", "val"),
        )
    )
    profile = values.groupBy("entry_class", "attr").agg(
        F.count_if(F.col("place") == 0).alias("with_value"),
        F.count_if(F.col("place") == 1).alias("multi_valued"),
        F.count_distinct("val").alias("distinct_values"),
        F.max(F.length("val")).alias("max_length"),
    )
    return skew_join(profile, class_counts, "entry_class").select(
        "entry_class",
        "attr",
        "class_entries",
        "with_value",
        "multi_valued",
        "distinct_values",
        "max_length",
    )


def entry_summaries(stored_entries: DataFrame) -> DataFrame:
    """Summarize each entry's tree position and attributes. Requires ``dn``, lower-case ``attrs`` and ``top_dn``."""
    populated_attrs = F.map_filter(
        "attrs", lambda _, values: F.exists(values, lambda value: value.isNotNull())
    )
    value_count = F.array_size(
        F.array_compact(F.flatten(F.map_values(populated_attrs)))
    )
    return stored_entries.select(
        "dn",
        dn.leaf_name("dn").alias("leaf_name"),
        F.lower(dn.parent("dn")).alias("parent_dn"),
        "top_dn",
        dn.depth("dn").alias("depth"),
        F.concat_ws(",", F.sort_array(F.map_keys(populated_attrs))).alias("attr_names"),
        F.coalesce(value_count, F.lit(0)).cast("bigint").alias("value_count"),
    )
