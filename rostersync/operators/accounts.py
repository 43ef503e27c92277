"""Account provisioning: select candidates, generate names and build entry attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions import dn
from rostersync.functions.flags import NEW_ACCOUNT_FLAGS
from rostersync.functions.text import is_blank
from rostersync.operators import conflicts, hr, naming
from rostersync.operators.joins import union_all
from rostersync.settings import PERSON, SyncSettings
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import materialize

# The object classes of a user entry, most general first.
USER_CLASSES = ("top", "person", "organizationalPerson", "user")

ACCOUNT_COLUMNS = ("id", "display_name", "sn", "given_name", "cn", "san")


def candidate_ids(tables: Tables, settings: SyncSettings) -> DataFrame:
    """Return the ``id`` of each person actively employed in an eligible post who was never assigned a login."""
    mapped_ids = tables.person_san.select(F.col("person_id").alias("id")).distinct()
    return hr.get_eligible_person_ids(
        tables.employees, tables.eligible_posts, settings.run_date
    ).join(mapped_ids, "id", "left_anti")


def persons_to_provision(tables: Tables, settings: SyncSettings) -> DataFrame:
    """Return the candidates' ``persons`` rows. All join inputs are unique by id, so they share one partitioning."""
    return tables.persons.join(candidate_ids(tables, settings), "id")


def new_accounts(tables: Tables, settings: SyncSettings) -> DataFrame:
    """Return one row of ``ACCOUNT_COLUMNS`` per person to provision, using the configured naming rule."""
    people = naming.name_parts(persons_to_provision(tables, settings))
    if not settings.unique_names:
        return naming.with_counted_names(people, tables.ad_users).select(
            *ACCOUNT_COLUMNS
        )
    people = materialize(people)
    is_name_blank = is_blank("display_name")
    named_people = naming.with_unique_names(
        people.where(~is_name_blank), tables.ad_users
    )
    return union_all(named_people, people.where(is_name_blank)).select(*ACCOUNT_COLUMNS)


def account_outcomes(
    tables: Tables, entries: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return new accounts with their ``kind``, ``dn`` and the ``outcome`` of the directory conflict check."""
    account_dn = F.when(
        ~is_blank("display_name"), dn.child_dn("cn", F.lit(settings.user_ou))
    )
    candidates = new_accounts(tables, settings).select(
        F.lit(PERSON.name).alias("kind"), "*", account_dn.alias("dn")
    )
    return conflicts.check_conflicts(candidates, entries)


def _principal_name(settings: SyncSettings) -> Column:
    return F.concat("san", F.lit(f"@{settings.realm}"))


def user_attributes(settings: SyncSettings) -> list[tuple[str, Column]]:
    """Return the attribute names of a new user entry, each with a value expression over ``ACCOUNT_COLUMNS``."""
    return [
        ("displayname", F.col("display_name")),
        ("sn", F.col("sn")),
        ("givenname", F.col("given_name")),
        ("cn", F.col("cn")),
        ("samaccountname", F.col("san")),
        *(("objectclass", F.lit(name)) for name in USER_CLASSES),
        ("userprincipalname", _principal_name(settings)),
        ("useraccountcontrol", F.lit(str(NEW_ACCOUNT_FLAGS.value))),
    ]


def audit_records(outcomes: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return the created accounts with all audit log fields."""
    return conflicts.filter_created(outcomes).withColumns(
        {
            "object_class": F.lit(",".join(USER_CLASSES)),
            "upn": _principal_name(settings),
            "account_control": F.lit(str(NEW_ACCOUNT_FLAGS.value)),
        }
    )
