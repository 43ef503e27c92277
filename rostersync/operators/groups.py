"""Plan the creation and renaming of department and post groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.functions import dn
from rostersync.functions.text import names_differ, normalise_name
from rostersync.functions.units import select_by_kind
from rostersync.operators import conflicts, hr
from rostersync.operators.joins import anti_join, first_per_key, skew_join
from rostersync.settings import DEPARTMENT, UNIT_KINDS, SyncSettings, UnitKind
from rostersync.sources.tables import Tables

# The object classes of a group entry, most general first.
GROUP_CLASSES = ("top", "group")


def get_eligible_units(
    tables: Tables, settings: SyncSettings, kinds: Sequence[UnitKind] = UNIT_KINDS
) -> DataFrame:
    """Return all units, staffed or not, except archive departments: ``kind``, ``id``, ``description``."""
    is_archive = (F.col("kind") == DEPARTMENT.name) & F.col("id").isin(
        *settings.archive_departments
    )
    return hr.union_records(tables, kinds).where(~is_archive)


def propose_groups(
    tables: Tables, settings: SyncSettings, kinds: Sequence[UnitKind] = UNIT_KINDS
) -> DataFrame:
    """Propose a group for each eligible unmapped unit: ``kind``, ``id``, ``san``, ``display_name``, ``dn``."""
    eligible_units = get_eligible_units(tables, settings, kinds)
    display_name = select_by_kind(
        lambda kind: F.trim("description") if kind.trims_name else F.col("description")
    )
    login = F.concat(select_by_kind(lambda kind: kind.login_prefix), "id")
    return (
        anti_join(eligible_units, hr.mappings(tables, kinds), ["kind", "id"])
        .select("kind", "id", login.alias("san"), display_name.alias("display_name"))
        .withColumn("dn", dn.child_dn("san", select_by_kind(settings.ou_of)))
    )


def compute_group_outcomes(
    tables: Tables, entries: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Check the proposed groups for directory conflicts and return each with its ``outcome``."""
    return conflicts.check_conflicts(propose_groups(tables, settings), entries)


def build_group_attributes() -> list[tuple[str, Column]]:
    """Return the attribute names and value expressions of a new group entry, for ``propose_groups`` rows."""
    return [
        *(("objectclass", F.lit(name)) for name in GROUP_CLASSES),
        *((name, F.col("san")) for name in ("samaccountname", "cn", "name")),
        *((name, F.col("display_name")) for name in ("displayname", "description")),
    ]


def _get_hr_names(tables: Tables, kinds: Sequence[UnitKind]) -> DataFrame:
    return skew_join(
        hr.mappings(tables, kinds), hr.union_records(tables, kinds), ["kind", "id"]
    )


def _find_name_mismatches(hr_names: DataFrame, ad_groups: DataFrame) -> DataFrame:
    return (
        skew_join(hr_names, ad_groups, "san")
        .where(names_differ("description", "gname"))
        .select("dn", "description")
    )


def find_outdated_names(
    tables: Tables, kinds: Sequence[UnitKind] = UNIT_KINDS
) -> DataFrame:
    """Return ``dn`` and HR ``description`` where the snapshot's name differs, ignoring case and spaces.

    There is one row per mapping row, so a group may appear several times.
    """
    return _find_name_mismatches(_get_hr_names(tables, kinds), tables.ad_groups)


def plan_renames(tables: Tables, entries: DataFrame) -> DataFrame:
    """Return one row per outdated group: ``dn``, ``new_val``, ``found`` and the entry's two current names.

    A group mapped to several units takes the maximum name that differs from its own. That is always
    one of the top two for its login, so the rest are filtered out before the join. ``found`` is false
    if the group is in the snapshot but no longer in the directory.
    """
    candidate_names = (
        _get_hr_names(tables, UNIT_KINDS)
        .groupBy("san", normalise_name("description"))
        .agg(F.max("description").alias("description"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("san").orderBy(F.desc("description"))
            ),
        )
        .where(F.col("place") <= 2)
    )
    desired_names = (
        _find_name_mismatches(candidate_names, tables.ad_groups)
        .groupBy("dn")
        .agg(F.max("description").alias("new_val"))
    )
    groups = entries.where("is_group").select(
        "dn_key", F.col("dn").alias("entry_dn"), "display_name", "description"
    )
    current_names = first_per_key(groups, "dn_key", "entry_dn")
    return skew_join(
        desired_names.withColumn("dn_key", F.lower("dn")),
        current_names,
        "dn_key",
        "left",
    ).select(
        "dn",
        "new_val",
        F.col("entry_dn").isNotNull().alias("found"),
        "display_name",
        "description",
    )


def get_attribute_replacements(renames: DataFrame) -> DataFrame:
    """Return the attributes that the planned renames actually change: ``dn``, ``attr``, ``old_val``, ``new_val``."""
    current_values = F.create_map(
        F.lit("displayname"), "display_name", F.lit("description"), "description"
    )
    per_attribute = renames.where("found").select(
        "dn", F.explode(current_values).alias("attr", "old_val"), "new_val"
    )
    return per_attribute.where(~F.col("old_val").eqNullSafe(F.col("new_val")))


def get_rename_rejects(renames: DataFrame) -> DataFrame:
    """Return reject records for planned renames whose group is missing from the directory."""
    return conflicts.to_rejects(
        renames.where(~F.col("found")), "group", conflicts.ENTRY_MISSING
    )
