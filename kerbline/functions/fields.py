"""Validation and normalization of individual event fields: id, string fields and event type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is 32 hex digits with optional hyphens between groups of four and optional enclosing braces.
_UUID_DIGITS = "(?:[0-9a-fA-F]{4}-?){7}[0-9a-fA-F]{4}"
_ANY_UUID = rf"\A(?:{_UUID_DIGITS}|\{{{_UUID_DIGITS}\}})\z"
_CANONICAL_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def normalize_uuid(text: Column) -> Column:
    """Normalize a UUID to lowercase 8-4-4-4-12 format, or return null if it is invalid."""
    hex_digits = F.lower(F.translate(text, "{}-", ""))
    normalized = F.regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return F.when(text.rlike(_CANONICAL_UUID), text).when(
        text.rlike(_ANY_UUID), normalized
    )


def exceeds_length(text: Column, max_length: int) -> Column:
    """Return whether the string exceeds ``max_length`` characters, ignoring trailing spaces."""
    return F.length(F.rtrim(text)) > max_length


def is_entry(event_type: Column | str = "event_type") -> Column:
    """Return the occupied flag: true for exactly ``ENTRY``, otherwise false (including for null)."""
    return F.equal_null(event_type, F.lit("ENTRY"))
