"""Schemas for the tables that jobs read and write. IDs are strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def columns(names: str, **types: DataType) -> StructType:
    """Build a schema from space-separated column names. Columns are strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


EMPLOYEES = columns(
    "person_id current_department_id current_post_id recept_date leave_date",
    recept_date=DateType(),
    leave_date=DateType(),
)
AD_USERS = columns(
    "uname san mail cn display_name given_name sn upn distinguished_name"
)
AD_GROUPS = columns("gname san dn cn")
DIR_ENTRIES = columns("dn attrs", attrs=MapType(StringType(), ArrayType(StringType())))
GROUP_MEMBERS = columns("group_dn member_dn")

INPUTS = {
    "persons": columns("id description"),
    "employees": EMPLOYEES,
    "departments": columns("id description"),
    "posts": columns("id description"),
    "eligible_posts": columns("id"),
    "person_san": columns("san person_id"),
    "department_san": columns("san department_id"),
    "post_san": columns("san post_id"),
    "ad_users": AD_USERS,
    "ad_groups": AD_GROUPS,
    "dir_entries": DIR_ENTRIES,
    "group_members": GROUP_MEMBERS,
    "dir_entries_later": DIR_ENTRIES,
    "group_members_later": GROUP_MEMBERS,
}
HR_TABLES = ("persons", "employees", "departments", "posts")
MAPPINGS = ("person_san", "department_san", "post_san")
SNAPSHOTS = ("ad_users", "ad_groups")
EXPORT = ("dir_entries", "group_members")
LATER_EXPORT = ("dir_entries_later", "group_members_later")

ACCOUNT_OUTCOMES = columns("kind id display_name sn given_name cn san dn outcome")
GROUP_OUTCOMES = columns("kind id san display_name dn outcome")
CHANGES = columns("phase op dn attr val", phase=IntegerType())
RESERVATIONS = columns("kind id san dn")
WITHDRAWALS = columns("kind id san recorded_by")
REJECTS = columns("kind source_id san dn reason")
USER_HISTORY = columns(
    "login valid_from valid_to display_name mail distinguished_name",
    valid_from=DateType(),
    valid_to=DateType(),
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` unless ``actual_schema`` has every column declared for the table, with the right type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in INPUTS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
