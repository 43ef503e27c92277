"""Column expressions for processing departments and posts in one plan, with ``kind`` as the discriminator column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostersync.functions import dn
from rostersync.functions.text import ColumnOrName
from rostersync.settings import UNIT_KINDS, SyncSettings, UnitKind


def select_by_kind(value_fn: Callable[[UnitKind], object]) -> Column:
    """Return the result of ``value_fn`` for the unit kind in the row's ``kind`` column."""
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, value_fn(kind)) for kind in UNIT_KINDS)
    )


def kind_of_group(group_dn: ColumnOrName, settings: SyncSettings) -> Column:
    """Classify a group as ``department`` or ``post`` by its OU. Returns null for manually managed groups."""
    return F.coalesce(
        *(
            F.when(dn.is_under(group_dn, settings.ou_of(kind)), kind.name)
            for kind in UNIT_KINDS
        )
    )
