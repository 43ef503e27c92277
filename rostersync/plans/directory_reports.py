"""Searches and reports over the directory export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rostersync.operators import directory, directory_reports
from rostersync.operators.directory import Scope, Search
from rostersync.settings import EXAMPLE, SyncSettings
from rostersync.sources.tables import Tables


def _build_default_searches(settings: SyncSettings) -> list[Search]:
    branches_ou = f"OU=Branches,{settings.root}"
    return [
        Search(
            "top_ous",
            settings.root,
            Scope.ONE_LEVEL,
            "objectClass",
            "organizationalUnit",
            ("ou",),
        ),
        Search(
            "people_ou",
            settings.user_ou,
            Scope.BASE,
            "objectClass",
            "organizationalUnit",
            ("ou", "objectClass"),
        ),
        Search(
            "groups",
            settings.group_ou,
            Scope.SUBTREE,
            "objectClass",
            "group",
            ("displayName", "description"),
        ),
        Search(
            "branches",
            branches_ou,
            Scope.SUBTREE,
            "objectClass",
            "top",
            ("sAMAccountName", "mail"),
        ),
    ]


def directory_search(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    searches: Sequence[Search] = (),
) -> DataFrame:
    """Search the export by base DN, scope and a single equality filter.

    If ``searches`` is empty, lists the top-level OUs, the user OU, the managed groups and the branches.
    Returns one row per search, entry and requested attribute value.
    """
    return directory.search(
        Tables.at(spark, input_dir).dir_entries,
        searches or _build_default_searches(settings),
    )


def ou_subtree_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the users, computers, groups and OUs in each OU's subtree.

    Shows the scope of a policy or delegation on an OU. Returns one row per lowercase ``ou_dn`` with its
    ``depth`` in the tree and its direct ``children``; the other counts cover the whole subtree.
    """
    return directory_reports.count_ou_subtrees(
        directory.flatten_entries(Tables.at(spark, input_dir).dir_entries)
    )


def attribute_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile attributes by entry class, showing where keeping only the first value loses data.

    An entry's class is its last ``objectClass`` value. Returns one row per class and attribute with the
    counts of populated and multi-valued entries, the distinct value count and the maximum value length.
    """
    return directory_reports.profile_attributes(Tables.at(spark, input_dir).dir_entries)
