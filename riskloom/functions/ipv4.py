"""IPv4 address columns as JVM-side expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(0|[1-9][0-9]{0,2})"
DOTTED_QUAD = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip_space(col: Column) -> Column:
    """Trim leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def truncate_to_long(col: Column) -> Column:
    """Double truncated toward zero to a long; null, NaN, infinities and overflow give null."""
    finite = ~F.isnan(col) & (F.abs(col) != float("inf"))
    return F.when(finite, col.try_cast("bigint"))


def _try_long(col: Column) -> Column:
    return col.try_cast("bigint")


def ip_text_to_int(col: Column) -> Column:
    """IPv4 integer from address text.

    The text is trimmed. With exactly three dots it must be a dotted quad of
    decimal parts 0..255 without leading zeros. Any other text that is a finite
    plain decimal number is truncated toward zero, with no range check.
    Everything else (empty, NaN, infinity, junk) gives null.
    """
    text = strip_space(col)
    dots = F.length(text) - F.length(F.regexp_replace(text, r"\.", ""))
    parts = F.split(text, r"\.")
    octets = [parts.getItem(i).try_cast("bigint") for i in range(4)]
    quad_ok = text.rlike(DOTTED_QUAD) & octets[0].between(0, 255) & octets[1].between(0, 255)
    quad_ok = quad_ok & octets[2].between(0, 255) & octets[3].between(0, 255)
    quad_value = (
        F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16) + F.shiftleft(octets[2], 8) + octets[3]
    )
    whole = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    number_value = _try_long(whole)
    return (
        F.when(text.isNull(), F.lit(None).cast("long"))
        .when(dots == 3, F.when(quad_ok, quad_value))
        .when(text.rlike(DECIMAL_NUMBER), number_value)
        .otherwise(F.lit(None).cast("long"))
    )


def ip_to_int(col: Column, data_type: str) -> Column:
    """IPv4 integer from a numeric or text address column."""
    if data_type == "string":
        return ip_text_to_int(col)
    return truncate_to_long(col.cast("double"))
