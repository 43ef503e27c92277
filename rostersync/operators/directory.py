"""Flatten and search the directory export, and build the user and group snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions import attributes, dn
from rostersync.operators import conflicts
from rostersync.operators.joins import skew_join
from rostersync.settings import SyncSettings

# Maps each user snapshot column to its source attribute. Only the attribute's first value is used.
USER_ATTRIBUTES = {
    "uname": "name",
    "san": "sAMAccountName",
    "mail": "mail",
    "cn": "cn",
    "display_name": "displayName",
    "given_name": "givenName",
    "sn": "sn",
    "upn": "userPrincipalName",
    "distinguished_name": "distinguishedName",
}
_OTHER_ATTRIBUTES = {
    "description": "description",
    "account_control": "userAccountControl",
    "when_created": "whenCreated",
}
_CLASSES = {
    "is_user": "user",
    "is_computer": "computer",
    "is_group": "group",
    "is_ou": "organizationalUnit",
}

# Maps each group snapshot column to its source column in the flattened entries.
_GROUP_COLUMNS = {
    "gname": "display_name",
    "san": "san",
    "dn": "distinguished_name",
    "cn": "cn",
}
# Number of hash bits used to bucket containers, which bounds the size of the broadcast bucket list.
_CONTAINER_BITS = 16


def flatten_entries(dir_entries: DataFrame) -> DataFrame:
    """Flatten export rows into the scalar columns that other operators take as ``entries``.

    The output has ``dn``, the first value of each attribute the jobs use (null if absent), one
    boolean per object class, and ``dn_key`` and ``login_key`` for case-insensitive matching.
    Referrals, which have no DN, are dropped. Duplicates are kept: deduplication is cheaper once
    a consumer has filtered rows and pruned columns.
    """
    attrs_by_column = {**USER_ATTRIBUTES, **_OTHER_ATTRIBUTES}
    return (
        dir_entries.where(F.col("dn").isNotNull())
        .select(
            "dn",
            *(
                attributes.first_value(attribute).alias(name)
                for name, attribute in attrs_by_column.items()
            ),
            *(
                attributes.has_value("objectClass", value).alias(name)
                for name, value in _CLASSES.items()
            ),
            attributes.has_category("group").alias("in_group_category"),
        )
        .withColumns({"dn_key": F.lower("dn"), "login_key": F.lower("san")})
    )


def get_top_level_ous(entries: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return the OUs directly under the root, as distinct lower-case ``top_dn`` values."""
    ous = entries.where(F.col("is_ou") & dn.is_child("dn", settings.root))
    return ous.select(F.col("dn_key").alias("top_dn")).distinct()


def get_users_under_ous(
    entries: DataFrame, top_ous: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return ``dn`` and the snapshot columns for users at or below one of ``top_ous``, without deduplicating."""
    users = entries.where("is_user").select(
        "dn",
        dn.top_container("dn", settings.root).alias("top_dn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in USER_ATTRIBUTES),
    )
    return skew_join(users, top_ous, "top_dn").drop("top_dn")


def user_snapshot(
    entries: DataFrame, top_ous: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return one row per user or computer below one of ``top_ous``, with ``''`` for missing attributes.

    Pass the materialized result of ``get_top_level_ous``, so Spark knows it is small and can avoid shuffling the users.
    """
    return get_users_under_ous(entries, top_ous, settings).distinct().drop("dn")


def get_managed_groups(entries: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return the distinct groups at or below the group OU, with their snapshot attributes."""
    managed = entries.where(
        F.col("in_group_category") & dn.is_within("dn", settings.group_ou)
    )
    return managed.select("dn", *_GROUP_COLUMNS.values()).distinct()


def group_snapshot(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of ``get_managed_groups`` into groups with all four snapshot attributes, and rejects."""
    complete = groups.dropna().select(*_GROUP_COLUMNS.values()).toDF(*_GROUP_COLUMNS)
    incomplete = groups.where(F.concat(*_GROUP_COLUMNS.values()).isNull())
    return complete, conflicts.to_rejects(
        incomplete, "group", conflicts.MISSING_ATTRIBUTE
    )


def deduplicate_entries(dir_entries: DataFrame, settings: SyncSettings) -> DataFrame:
    """Deduplicate export rows and add ``top_dn``, the enclosing container directly under the root."""
    # Spark cannot compare maps, so deduplicate on their sorted entries.
    deduped = dir_entries.select(
        "dn", F.sort_array(F.map_entries("attrs")).alias("attrs")
    ).distinct()
    return deduped.withColumns(
        {
            "attrs": F.map_from_entries("attrs"),
            "top_dn": dn.top_container("dn", settings.root),
        }
    )


def split_by_container(
    df: DataFrame, lookup: DataFrame, dn_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup`` on ``dn_col`` and rows that cannot.

    A run changes entries in only a few containers, so rows in other containers can skip the join with its changes.
    """
    bucket = (
        F.xxhash64(dn.parent(dn_col))
        .bitwiseAND(2**_CONTAINER_BITS - 1)
        .alias("_container")
    )
    lookup_buckets = F.broadcast(
        lookup.select(bucket).distinct().withColumn("_near", F.lit(True))
    )
    flagged = (
        df.select("*", bucket)
        .join(lookup_buckets, "_container", "left")
        .drop("_container")
    )
    return flagged.where(F.isnotnull("_near")).drop("_near"), flagged.where(
        F.isnull("_near")
    ).drop("_near")


def explode_attributes(dir_entries: DataFrame) -> DataFrame:
    """Explode entries into one row per non-null value: ``dn``, lower-case ``attr``, 1-based ``pos`` and ``val``."""
    return (
        dir_entries.where(F.col("dn").isNotNull())
        .select("dn", F.explode("attrs").alias("attr", "vals"))
        .select("dn", F.lower("attr").alias("attr"), "vals")
        .select("dn", "attr", F.posexplode("vals").alias("pos", "val"))
        .where(F.col("val").isNotNull())
        .withColumn("pos", F.col("pos") + 1)
    )


class Scope(Enum):
    """LDAP search scope, relative to the base DN."""

    BASE = "base"
    ONE_LEVEL = "one_level"
    SUBTREE = "subtree"


@dataclass(frozen=True)
class Search:
    """A search for entries in the scope of ``base`` where ``attribute`` has ``value``.

    ``returns`` lists the attributes to return and must not be empty.
    """

    name: str
    base: str
    scope: Scope
    attribute: str
    value: str
    returns: tuple[str, ...]

    def matches(self) -> Column:
        """Return a predicate that is true for export rows matching this search."""
        in_scope = {
            Scope.BASE: dn.is_at,
            Scope.ONE_LEVEL: dn.is_child,
            Scope.SUBTREE: dn.is_within,
        }[self.scope]
        return attributes.has_value(self.attribute, self.value) & in_scope(
            "dn", self.base
        )


def search(dir_entries: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Run several searches in one scan, returning distinct ``search_name``, ``dn``, ``attr`` and ``val`` rows.

    A matching entry with none of the requested attributes produces one row with null ``attr`` and ``val``.
    """

    def build_attr_pairs(name: str) -> Column:
        values = F.coalesce(F.array_compact(attributes.values(name)), F.array())
        return F.transform(
            values,
            lambda value: F.struct(
                F.lit(name.lower()).alias("attr"), value.alias("val")
            ),
        )

    def build_result(request: Search) -> Column:
        pairs = F.concat(*map(build_attr_pairs, request.returns))
        return F.when(
            request.matches(),
            F.struct(F.lit(request.name).alias("search_name"), pairs.alias("found")),
        )

    results = dir_entries.select(
        "dn", F.inline(F.array_compact(F.array(*map(build_result, searches))))
    )
    return results.select("search_name", "dn", F.inline_outer("found")).distinct()
