"""Column expressions for distinguished names (DNs): leaf-first sequences of RDNs separated by unescaped commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostersync.functions.text import ColumnOrName

# Same-length placeholders for escaped backslashes and escaped commas. After masking in this
# order, every remaining comma is a separator and character offsets are unchanged.
_ESCAPE_MASKS = (("\\\\", "\x01\x01"), ("\\,", "\x02\x02"))

# Characters that RFC 4514 requires to be escaped in a value, plus a leading '#'.
_SPECIAL_CHARS_PATTERN = r'[,+"\\<>;]|^#'


def _mask_escapes(dn: ColumnOrName) -> Column:
    for escape, mask in _ESCAPE_MASKS:
        dn = F.replace(dn, F.lit(escape), F.lit(mask))
    return dn


def _mask_escapes_str(dn: str) -> str:
    for escape, mask in _ESCAPE_MASKS:
        dn = dn.replace(escape, mask)
    return dn


def _last_rdns(dn: ColumnOrName, count: Column) -> Column:
    return F.right(
        dn,
        F.length(
            F.call_function("substring_index", _mask_escapes(dn), F.lit(","), -count)
        ),
    )


def child_dn(cn: ColumnOrName, container: Column) -> Column:
    """Build the DN of the entry named ``cn`` in a container, escaping special characters."""
    return F.concat(
        F.lit("cn="),
        F.regexp_replace(cn, _SPECIAL_CHARS_PATTERN, r"\\$0"),
        F.lit(","),
        container,
    )


def is_under(dn: ColumnOrName, base: str) -> Column:
    """Check whether the DN is a descendant of ``base``, ignoring case."""
    suffix = "," + _mask_escapes_str(base.lower())
    # Lowercase only the suffix: lowercasing a non-ASCII leaf RDN would dominate the cost.
    return F.lower(F.substring(_mask_escapes(dn), -len(suffix), len(suffix))).endswith(
        suffix
    )


def is_at(dn: ColumnOrName, base: str) -> Column:
    """Check whether the DN equals ``base``, ignoring case."""
    return (F.length(dn) <= len(base.lower())) & (F.lower(dn) == base.lower())


def is_child(dn: ColumnOrName, base: str) -> Column:
    """Check whether the DN is a direct child of ``base``, ignoring case."""
    return is_at(parent(dn), base)


def is_within(dn: ColumnOrName, base: str) -> Column:
    """Check whether the DN is ``base`` or one of its descendants, ignoring case."""
    return is_under(dn, base) | is_at(dn, base)


def depth(dn: ColumnOrName) -> Column:
    """Return the number of RDNs in the DN."""
    return F.array_size(F.split(_mask_escapes(dn), ","))


def parent(dn: ColumnOrName) -> Column:
    """Return the parent DN, or null if the DN has only one RDN."""
    return F.substr(dn, F.nullif(F.instr(_mask_escapes(dn), ","), F.lit(0)) + 1)


def leaf_name(dn: ColumnOrName) -> Column:
    """Return the unescaped value of the leaf RDN, or null if that RDN has no ``=``."""
    leaf = F.left(dn, F.length(F.substring_index(_mask_escapes(dn), ",", 1)))
    value = F.substr(leaf, F.nullif(F.instr(leaf, "="), F.lit(0)) + 1)
    return F.regexp_replace(value, r"(?s)\\(.)", "$1")


def top_container(dn: ColumnOrName, root: str) -> Column:
    """Return the lowercase DN of the child of ``root`` that equals or contains ``dn``, or null if there is none."""
    root_depth = _mask_escapes_str(root).count(",") + 1
    return F.when(is_under(dn, root), F.lower(_last_rdns(dn, F.lit(root_depth + 1))))


def lineage(dn: ColumnOrName) -> Column:
    """Return an array of the DN and all its ancestors."""
    return F.transform(
        F.sequence(F.lit(1), depth(dn)), lambda count: _last_rdns(dn, count)
    )
