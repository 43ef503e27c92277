"""Case-insensitive attribute lookups in the ``attrs`` map of a directory export."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A case-insensitive collation keeps lookups eligible for codegen. Normalising the keys of every map
# with ``transform_keys`` falls back to interpreted evaluation and takes twice as long.
_CASELESS_ARRAY = "array<string collate UTF8_LCASE>"
_ATTRIBUTE_NAME = re.compile(r"[A-Za-z0-9_.;=*-]+")


def values(name: str) -> Column:
    """Return all values of an attribute, or null if the attribute is missing."""
    if not _ATTRIBUTE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is no attribute name")
    position_expr = (
        f"array_position(cast(map_keys(attrs) as {_CASELESS_ARRAY}), '{name}')"
    )
    return F.expr(f"get(map_values(attrs), int({position_expr}) - 1)")


def first_value(name: str) -> Column:
    """Return the first value of an attribute, or null if the attribute is missing, null or an empty array."""
    return F.get(values(name), 0)


def has_value(name: str, value: str) -> Column:
    """Check whether any value of an attribute equals ``value``, ignoring case. Never returns null."""
    return F.array_contains(values(name).cast(_CASELESS_ARRAY), value).eqNullSafe(True)


def has_category(category: str) -> Column:
    """Check whether ``objectCategory`` matches the category, as a plain name or as the leaf RDN of a schema DN."""
    category_lower = category.lower()

    def matches_category(value: Column) -> Column:
        return (F.lower(value) == category_lower) | F.lower(value).startswith(
            f"cn={category_lower},"
        )

    return F.exists(values("objectCategory"), matches_category).eqNullSafe(True)


def from_pairs(pairs: Column) -> Column:
    """Build an ``attrs`` map from an entry's array of ``(attr, val)`` structs, preserving value order."""
    names = F.array_distinct(pairs["attr"])
    value_arrays = F.transform(
        names, lambda name: F.filter(pairs, lambda pair: pair["attr"] == name)["val"]
    )
    return F.map_from_arrays(names, value_arrays)
