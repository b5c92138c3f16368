"""Lenient and strict parsing of JSON payloads with Spark's built-in JSON parser.

``from_json`` stops after the first complete value and returns partial results on error. Lenient
parsing discards those partial results. Strict parsing must also reject trailing content, so it
parses the input as the first element of an array whose second element is a sentinel. The array has
two elements and an intact sentinel only if the input is exactly one JSON value.

The parser also reformats numbers (``1.50`` as ``1.5``) and fails on very long keys. The few inputs
that may be affected are preprocessed: numbers become sentinel-tagged strings, and long keys are
moved into values.
"""

import secrets
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from kerbline.schemas import STRING, columns

# Randomized per process so that a payload cannot spoof the wrapper.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COL = "_unreadable"
_TEXT_MAP = MapType(STRING, STRING)

_LENIENT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_STRICT_JSON_OPTIONS = _LENIENT_JSON_OPTIONS | {"allowSingleQuotes": "false"}

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"

_QUOTED = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_SHORT_QUOTED = r"""(?:"(?:[^"\\]|\\.){0,999}+"|'(?:[^'\\]|\\.){0,999}+')"""
# Skip invalid numbers and numbers used as keys: quoting them would make malformed JSON valid.
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\d.eE+-]|\s*+:)"
# Both patterns anchor to the end of the previous match, so they never start inside a string.
_NEXT_NUMBER = rf"""\G((?:{_QUOTED}|[^"'\d-]++)*+)({_NUMBER})"""
_NEXT_LONG_KEY = rf"""\G((?:{_SHORT_QUOTED}|{_QUOTED}(?!\s*+:)|[^"']++)*+)({_QUOTED})"""
# Matches a value that is, or may contain, a number other than a plain integer.
_NUMBER_REFORMAT_PATTERN = r":(?<!\d:)\s*+(?:[\[{]|-0|-?\d++[.eE])"
_MAX_KEY_LENGTH = 50_000
_MOVED_KEY = f"{_SENTINEL}_key"
_MOVED_VALUE = f"{_SENTINEL}_value"

# Maps a value's first character to its JSON type. Strings are identified by their tag.
_JSON_TYPES_BY_PREFIX = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def decode_utf8(payload: Column) -> Column:
    """Decode the payload as UTF-8, or return null if it is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_json_lenient(payload: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` from the payload's leading JSON object into a struct of strings.

    Tolerates invalid UTF-8, single quotes and trailing content. Other malformed input returns null.
    """
    text = _preprocess_json(F.make_valid_utf8(payload.cast("string")))
    parsed = F.from_json(
        text,
        _build_string_schema([*fields, _CORRUPT_RECORD_COL]),
        _LENIENT_JSON_OPTIONS,
    )
    return _let(
        parsed,
        lambda record: F.when(
            record[_CORRUPT_RECORD_COL].isNull(), _restore_raw_values(record, fields)
        ),
    )


def parse_json_strict(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of strings; null unless the input is one standard JSON object.

    Duplicate keys resolve to the last value. Non-string values are returned as JSON text.
    """
    sentinel_field = fields[0]
    return _parse_with_sentinel(
        _preprocess_json(text),
        _build_string_schema(fields),
        f'{{"{sentinel_field}":"{_SENTINEL}"}}',
        lambda value, sentinel: F.when(
            sentinel[sentinel_field] == _SENTINEL, _restore_raw_values(value, fields)
        ),
    )


def is_valid_json(text: Column) -> Column:
    """Return whether the input is exactly one standard JSON value of any type."""
    rewritten = _rewrite_long_keys(text)
    is_valid = _parse_with_sentinel(
        rewritten, STRING, f'"{_SENTINEL}"', lambda _, sentinel: sentinel == _SENTINEL
    )
    return F.coalesce(is_valid, F.lit(False))


def has_keys(text: Column, keys: Sequence[str]) -> Column:
    """Return whether a well-formed JSON object contains all ``keys``, even with null values."""
    actual_keys = F.map_keys(
        F.from_json(_rewrite_long_keys(text), _TEXT_MAP, _STRICT_JSON_OPTIONS)
    )
    return F.size(F.array_except(F.lit(list(keys)), actual_keys)) == 0


def parse_json_case_insensitive(text: Column, fields: Sequence[str]) -> Column:
    """Parse like :func:`parse_json_lenient`, ignoring ASCII case in keys and using the last match."""

    def extract_field(entries: Column, name: str) -> Column:
        matches = F.filter(entries, lambda entry: _ascii_lower(entry["key"]) == name)
        return _strip_sentinel(F.try_element_at(matches, F.lit(-1))["value"]).alias(
            name
        )

    entries = F.map_entries(
        F.from_json(_preprocess_json(text), _TEXT_MAP, _LENIENT_JSON_OPTIONS)
    )
    return F.when(
        parse_json_lenient(text, fields).isNotNull(),
        _let(
            entries,
            lambda parsed: F.struct(*[extract_field(parsed, name) for name in fields]),
        ),
    )


def get_json_field_types(text: Column) -> Column:
    """Return a ``(json_key, value_kind)`` array for a well-formed JSON object's top-level fields.

    Duplicate keys appear once, using the last value. String literals are tagged before parsing
    because ``"7"`` and ``7`` would otherwise parse to the same string.
    """
    tagged = F.regexp_replace(
        _rewrite_long_keys(text), _STRING_LITERAL, f'"{_STRING_TAG}$1"'
    )

    def restore_long_keys(entries: Column) -> Column:
        def restore_key(entry: Column, index: Column) -> Column:
            was_moved = entry["key"] == _STRING_TAG + _MOVED_VALUE
            key = F.when(was_moved, F.get(entries, index - 1)["value"]).otherwise(
                entry["key"]
            )
            return entry.withField("key", key)

        return F.filter(
            F.transform(entries, restore_key),
            lambda e: e["key"] != _STRING_TAG + _MOVED_KEY,
        )

    entries = F.map_entries(F.from_json(tagged, _TEXT_MAP, _STRICT_JSON_OPTIONS))
    reversed_entries = F.reverse(_let(entries, restore_long_keys))

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries, lambda entry, index: F.array_position(keys, entry["key"]) > index
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduplicated)

    def infer_field_type(entry: Column) -> Column:
        json_type = F.when(entry["value"].isNull(), "null")
        for prefix, type_name in _JSON_TYPES_BY_PREFIX.items():
            json_type = json_type.when(entry["value"].startswith(prefix), type_name)
        key = F.substr(entry["key"], F.lit(len(_STRING_TAG) + 1))
        return F.struct(
            key.alias("json_key"), json_type.otherwise("number").alias("value_kind")
        )

    return F.transform(_let(reversed_entries, deduplicate_keys), infer_field_type)


def _preprocess_json(text: Column) -> Column:
    """Rewrite long keys, and tag numbers with the sentinel if the parser might reformat any."""

    def tag_numbers(rewritten: Column) -> Column:
        tagged = F.regexp_replace(rewritten, _NEXT_NUMBER, f'$1"{_SENTINEL}#$2"')
        return F.when(rewritten.rlike(_NUMBER_REFORMAT_PATTERN), tagged).otherwise(
            rewritten
        )

    return _let(_let(text, _rewrite_long_keys), tag_numbers)


def _rewrite_long_keys(text: Column) -> Column:
    """Move each long key into the value of a preceding entry, so the parser still validates it."""
    rewritten = F.regexp_replace(
        text, _NEXT_LONG_KEY, f'$1"{_MOVED_KEY}":$2,"{_MOVED_VALUE}"'
    )
    return F.when(F.octet_length(text) > _MAX_KEY_LENGTH, rewritten).otherwise(text)


def _restore_raw_values(record: Column, fields: Sequence[str]) -> Column:
    values = F.struct(*[_strip_sentinel(record[name]).alias(name) for name in fields])
    return F.when(record.isNotNull(), values)


def _strip_sentinel(value: Column) -> Column:
    stripped = F.regexp_replace(value, f'"?{_SENTINEL}#([^"]*)"?', "$1")
    return F.when(value.contains(_SENTINEL), stripped).otherwise(value)


def _parse_with_sentinel(
    text: Column,
    element_type: DataType,
    sentinel_json: str,
    build_result: Callable[[Column, Column], Column],
) -> Column:
    wrapped = F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}"))
    schema = columns(
        **{_SENTINEL: ArrayType(element_type), _CORRUPT_RECORD_COL: STRING}
    )

    def unwrap(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        is_well_formed = parsed[_CORRUPT_RECORD_COL].isNull() & (F.size(elements) == 2)
        return F.when(
            is_well_formed, build_result(F.get(elements, 0), F.get(elements, 1))
        )

    return _let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def _build_string_schema(names: Sequence[str]) -> StructType:
    return columns(**dict.fromkeys(names, STRING))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
