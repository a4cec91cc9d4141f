"""Parse the documents' mixed-format ``location`` field into structured entries.

An entry is one element of a location that is a JSON array of objects or nulls. Any other value
(plain text, truncated JSON, arrays of other types) yields no entries and never fails a job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.locations import (
    ENTRY_ARRAY_SCHEMA,
    any_not_null,
    is_plain_text,
    classify_location_format,
    looks_like_array,
    parse_entries,
)
from contactweave.functions.names import name_key
from contactweave.functions.ordering import descending_sort_key
from contactweave.operators.columns import with_column_no_pushdown
from contactweave.operators.grouping import max_row_per_key, total
from contactweave.schema import LOCATION_FIELDS, NAME_KEY

DOCUMENT_RECENCY_COLUMNS = ("updated_at", "doc_id")
UNPARSEABLE_SHAPES = ("bad_array", "skipped_json")

# Maps each location column to its JSON key.
_JSON_KEYS = {
    "city": "city",
    "country": "country",
    "state": "state",
    "original_location": "default",
}


def with_name_key(df: DataFrame, username_col: str = "username") -> DataFrame:
    """Add a case-insensitive join key derived from the user name."""
    return df.withColumn(NAME_KEY, name_key(username_col))


def located_documents(documents: DataFrame) -> DataFrame:
    """Return documents with a non-null location, flagged by whether it looks like a JSON array."""
    return documents.filter("location is not null").withColumn(
        "location_is_array", looks_like_array("location")
    )


def parsed_documents(documents: DataFrame) -> DataFrame:
    """Return documents whose location parses as an array, with the parsed array and its length."""
    array_docs = documents.filter(looks_like_array("location"))
    return (
        with_column_no_pushdown(
            array_docs, "parsed_location", parse_entries("location")
        )
        .filter("parsed_location is not null")
        .withColumn("entry_count", F.array_size("parsed_location"))
        .drop("location")
    )


def location_entries(documents: DataFrame) -> DataFrame:
    """Return one row per entry with its document's other columns, its index and the four location fields."""
    array_docs = documents.filter(looks_like_array("location"))
    return _explode_entries(array_docs, parse_entries("location"))


def entries_and_texts(documents: DataFrame) -> DataFrame:
    """Like ``location_entries``, but treat a plain-text location as an entry with only ``original_location`` set."""
    text_entry = F.array(
        F.struct(F.lit(None), F.lit(None), F.lit(None), "location")
    ).cast(ENTRY_ARRAY_SCHEMA)
    flagged = documents.withColumn("from_text", is_plain_text("location"))
    return _explode_entries(
        flagged,
        F.when(F.col("from_text"), text_entry).otherwise(parse_entries("location")),
    )


def distinct_locations(documents: DataFrame, *group_cols: Column) -> DataFrame:
    """Count ``documents`` per distinct location value and combination of ``group_cols``.

    Many documents share a value, so callers that need no other columns can parse each value only once.
    """
    return (
        documents.filter("location is not null")
        .groupBy("location", *group_cols)
        .agg(F.count("*").alias("documents"))
    )


def get_first_entries(
    documents: DataFrame, fields: Sequence[str] = LOCATION_FIELDS
) -> DataFrame:
    """Return ``fields`` from each document's first entry in which any is non-null, dropping documents without one."""
    usable = F.filter(
        parse_entries("location"),
        lambda entry: any_not_null([entry[_JSON_KEYS[f]] for f in fields]),
    )
    array_docs = documents.filter(looks_like_array("location"))
    return _explode_entries(array_docs, F.slice(usable, 1, 1), fields).drop(
        "entry_index"
    )


def current_entries(
    documents: DataFrame,
    key: str = "username",
    newest: Sequence[str] = DOCUMENT_RECENCY_COLUMNS,
    fields: Sequence[str] = LOCATION_FIELDS,
) -> DataFrame:
    """Return the entry that an update should use for each key, along with the candidate count.

    Among entries with any of ``fields`` set, select the first one in the latest document, ordered by ``newest``.
    """
    keyed = documents.select(key, *newest, "location").dropna(subset=key)
    candidates = (
        location_entries(keyed)
        .filter(any_not_null(fields))
        .select(key, *newest, "entry_index", *fields)
    )
    order_by = [*newest, descending_sort_key("entry_index")]
    return max_row_per_key(
        candidates, key, order_by, F.count("*").alias("candidate_count")
    )


def newest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document and the document count for each case-insensitive user name."""
    keyed = with_name_key(documents.dropna(subset="username"))
    return max_row_per_key(
        keyed, NAME_KEY, DOCUMENT_RECENCY_COLUMNS, F.count("*").alias("document_count")
    )


def with_location_shape(documents: DataFrame) -> DataFrame:
    """Add each document's location format as ``shape`` and, for a parseable array, its entry count."""
    parsed = with_column_no_pushdown(documents, "entries", parse_entries("location"))
    return parsed.withColumns(
        {
            "shape": classify_location_format("location", "entries"),
            "entry_count": F.array_size("entries"),
        }
    ).drop("entries")


def count_by_shape(classified: DataFrame) -> DataFrame:
    """Return the document count, entry count and document share for each shape from ``with_location_shape``."""
    counts = classified.groupBy("shape").agg(
        F.count("*").alias("document_count"), total("entry_count").alias("entry_count")
    )
    return counts.withColumn(
        "document_share",
        F.col("document_count") / classified.agg(F.count("*")).scalar(),
    )


def _explode_entries(
    documents: DataFrame, entries: Column, fields: Sequence[str] = LOCATION_FIELDS
) -> DataFrame:
    return (
        documents.select("*", F.posexplode(entries).alias("entry_index", "entry"))
        .selectExpr(
            "*", *[f"entry.`{_JSON_KEYS[field]}` as {field}" for field in fields]
        )
        .drop("location", "entry")
    )
