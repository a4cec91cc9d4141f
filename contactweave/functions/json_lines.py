"""Strict parsing of JSON Lines.

Spark's parser is lenient: it ignores content after the first value, returns null for malformed nested values,
reformats numbers and special characters in values read as strings, and makes ``5`` and ``"5"``
indistinguishable once read. These expressions work around all four limitations.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_SENTINEL_KEY = "end_of_line"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_TOKEN = _STRING_TOKEN + r'|[\[\]{},:]|[^\s"\[\]{},:]++'
_STRING_MARKER = "s"
# Matches Spark's formatting of a boolean or number that is read as a string.
_NORMALIZED_SCALAR_PATTERN = r'^(true|false|-?[\d.]+(E-?\d+)?|"-?Infinity")$'
# Patterns matching the compact JSON values of each supported field type.
_TYPE_PATTERNS = {
    "boolean": "^[tf]",
    "double": r"^[-\d]",
    "array<string>": rf"^\[(?:(?:{_STRING_TOKEN}|null),?+)*+\]$",
}


def parse_object(line: Column | str, fields_ddl: str) -> Column:
    """Parse a line into a struct of the given DDL fields; return null unless it is exactly one JSON object."""
    return _parse_with_sentinel(line, f"struct<{fields_ddl}, {_SENTINEL_KEY} string>")


def mark_strings(line: Column | str) -> Column:
    """Prefix every JSON string with a marker so that value types can be inferred from the parsed text."""
    return F.regexp_replace(line, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')


def parse_members(line: Column | str) -> Column:
    """Parse top-level members into a string map, keeping duplicate keys; null unless the line is one JSON object."""
    return _parse_with_sentinel(line, "map<string,string>")


def unmark_key(marked_key: Column | str) -> Column:
    """Strip the marker that ``mark_strings`` added to a key."""
    return F.substr(marked_key, F.lit(len(_STRING_MARKER) + 1))


def infer_member_type(marked_value: Column | str) -> Column:
    """Infer a marked value's type: array, boolean, double, long, object or string. Return null for a JSON null."""
    first_char = F.substring(marked_value, 1, 1)
    return (
        F.when(first_char == _STRING_MARKER, "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .when(F.rlike(marked_value, F.lit(r"^-?\d+$")), "long")
        .when(first_char.isNotNull(), "double")
    )


def parse_raw_members(line: Column | str) -> Column:
    """Extract the top-level keys and raw JSON values of a valid line, for use with ``get_raw_value``.

    Each string token is replaced by its index, so the keys that Spark then extracts give the starting
    token offset of each member.
    """

    def extract_values(tokens: Column) -> Column:
        def replace_string_with_index(token: Column, index: Column) -> Column:
            return F.when(
                token.startswith('"'), F.concat(F.lit('"'), index, F.lit('"'))
            ).otherwise(token)

        def slice_values(starts: Column) -> Column:
            ends = F.transform(
                starts, lambda _, i: F.coalesce(F.get(starts, i + 1), F.size(tokens))
            )
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.array_join(
                    F.slice(tokens, start + 3, end - start - 3), ""
                ),
            )

        return _bind_once(
            F.json_object_keys(
                F.array_join(F.transform(tokens, replace_string_with_index), "")
            ).cast("array<int>"),
            slice_values,
        )

    raw_values = _bind_once(
        F.regexp_extract_all(line, F.lit(_TOKEN), 0), extract_values
    )
    return F.struct(
        F.reverse(F.json_object_keys(line)).alias("keys"),
        F.reverse(raw_values).alias("values"),
    )


def get_raw_value(members: Column, key: str) -> Column:
    """Return the raw JSON value of the key's last occurrence, without whitespace outside strings."""
    return F.get(
        members["values"], (F.array_position(members["keys"], key) - 1).cast("int")
    )


def may_be_reformatted(text: Column, line: Column | str) -> Column:
    """Return whether the text may be a non-string JSON value that Spark reformatted while parsing the line."""
    return text.rlike(_NORMALIZED_SCALAR_PATTERN) | text.substr(1, 1).isin(
        "[", "{"
    ) & ~F.contains(line, text)


def cast_raw_value(raw_value: Column, data_type: str) -> Column:
    """Cast a ``get_raw_value`` result to ``data_type``, or null on a type mismatch. Any value can be cast to string."""

    def parse_value(value: Column) -> Column:
        return F.get(
            F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<{data_type}>"),
            0,
        )

    if data_type == "string":
        return _bind_once(
            raw_value,
            lambda value: F.when(value.rlike('^["n]'), parse_value(value)).otherwise(
                value
            ),
        )
    return _bind_once(
        raw_value,
        lambda value: F.when(
            value.rlike(_TYPE_PATTERNS[data_type]), parse_value(value)
        ),
    )


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a string like ``2026-01-31T23:59:59Z`` as ``timestamp_ntz``; null for other formats or invalid values."""
    timestamp_str = F.regexp_extract(
        text, r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z", 1
    )
    return timestamp_str.try_cast("timestamp_ntz")


def _parse_with_sentinel(line: Column | str, value_type: str) -> Column:
    """Parse ``[line, {sentinel}]``; the sentinel is the second element only if the line is one complete value.

    The sentinel is the line's own hash, so the line cannot contain it. The array is wrapped in an object because
    only then does Spark report skipped malformed values in the corrupt record column.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped_json = F.concat(
        F.lit('{"values":['),
        line,
        F.lit(f',{{"{_SENTINEL_KEY}":"'),
        sentinel,
        F.lit('"}]}'),
    )

    def extract_if_valid(parsed: Column) -> Column:
        first = F.get(parsed["values"], 0)
        second = F.get(parsed["values"], 1)
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (second[_SENTINEL_KEY] == sentinel),
            first,
        )

    return _bind_once(
        F.from_json(
            wrapped_json,
            f"struct<values: array<{value_type}>, {_CORRUPT_RECORD_COLUMN}: string>",
            _STRICT_JSON_OPTIONS,
        ),
        extract_if_valid,
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)
