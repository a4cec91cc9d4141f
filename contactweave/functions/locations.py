"""Expressions for the ``location`` field, which holds plain text or a serialised JSON array."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactweave.functions.text import lower_case

# Schema of a location array; "default" holds the original location text.
ENTRY_ARRAY_SCHEMA = (
    "array<struct<city:string,country:string,state:string,default:string>>"
)

_STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


def looks_like_array(location: Column | str) -> Column:
    """Return whether the first character is ``[``, without trimming or validating the value."""
    return F.startswith(location, F.lit("["))


def parse_entries(location: Column | str) -> Column:
    """Parse a location array into structs; return null unless it is a JSON array of objects or nulls.

    Spark sets malformed fields to null and continues parsing. Checking ``json_array_length`` first catches
    any syntax error, and is cheap because it does not materialise the values.
    """
    is_valid_array = F.json_array_length(location).isNotNull()
    return F.when(
        looks_like_array(location) & is_valid_array,
        F.from_json(location, ENTRY_ARRAY_SCHEMA, _STRICT_JSON_OPTIONS),
    )


def is_plain_text(location: Column | str) -> Column:
    """Return whether the value is free text rather than blank or JSON-like."""
    return ~F.substring(F.ltrim(location), 1, 1).isin("", "[", "{")


def normalize_location_text(text: Column | str) -> Column:
    """Trim and lowercase location text for matching."""
    return lower_case(F.trim(text))


def any_not_null(fields: Sequence[Column | str]) -> Column:
    """Return whether at least one of an entry's fields is not null."""
    return F.coalesce(*fields).isNotNull()


def classify_location_format(location: Column | str, entries: Column | str) -> Column:
    """Classify the format of a location value, given its ``parse_entries`` result."""
    return (
        F.when(F.isnull(location), "missing")
        .when(F.trim(location) == "", "blank")
        .when(F.array_size(entries) == 0, "empty_array")
        .when(F.isnotnull(entries), "array")
        .when(looks_like_array(location), "bad_array")
        .when(is_plain_text(location), "text")
        .otherwise("skipped_json")
    )
