"""Format and parse individual LDIF lines (RFC 2849)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printable ASCII that neither starts with a space, ':' or '<' nor ends with a space.
_SAFE_VALUE_PATTERN = r"^(?![ :<])[ -~]*+(?<! )\z"
# An attribute name followed by a plain or base64 value. URL values (':<') are never fetched.
_VALUE_LINE_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9_.;=*-]*+:(?!<)"


def format_line(name: Column, value: Column) -> Column:
    """Format a line as ``name: value``, or as ``name:: <base64>`` if the value is not safe as plain text."""
    encoded = F.replace(F.base64(F.encode(value, "UTF-8")), F.lit("\r\n"))
    is_safe = value.rlike(_SAFE_VALUE_PATTERN)
    return F.when(is_safe, F.concat(name, F.lit(": "), value)).otherwise(
        F.concat(name, F.lit(":: "), encoded)
    )


def parse_line(line: Column) -> Column:
    """Parse a line into a struct of ``attr`` (lowercased) and ``val`` (null if the line is malformed)."""
    raw_value = F.substr(line, F.instr(line, ":") + 1)
    decoded = F.try_validate_utf8(
        F.try_to_binary(F.substr(raw_value, F.lit(2)), F.lit("base64")).cast("string")
    )
    value = F.when(
        line.rlike(_VALUE_LINE_PATTERN),
        F.when(raw_value.startswith(":"), decoded).otherwise(F.ltrim(raw_value)),
    )
    return F.struct(
        F.lower(F.substring_index(line, ":", 1)).alias("attr"), value.alias("val")
    )
