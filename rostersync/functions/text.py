"""String helpers shared by all jobs. Only U+0020 counts as a space, and only ASCII digits count as digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_DIGITS = "0123456789"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def normalise_name(text: ColumnOrName) -> Column:
    """Normalise a name for comparison by lowercasing it and removing all spaces."""
    return F.lower(F.replace(text, F.lit(" ")))


def names_differ(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two names differ, ignoring case and spaces. Returns null if either is null."""
    return normalise_name(left) != normalise_name(right)


def stem(name: ColumnOrName) -> Column:
    """Strip trailing digits from the name."""
    return F.rtrim(name, F.lit(_DIGITS))


def trailing_digits(name: ColumnOrName) -> Column:
    """Return the name's trailing digits, or ``''`` if it has none."""
    return F.substr(name, F.length(stem(name)) + 1)
