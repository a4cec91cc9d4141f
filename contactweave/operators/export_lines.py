"""Parse a JSON Lines export into documents and report a rejection reason for each invalid line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.json_lines import (
    mark_strings,
    may_be_reformatted,
    infer_member_type,
    unmark_key,
    parse_members,
    parse_object,
    cast_raw_value,
    parse_utc_timestamp,
    parse_raw_members,
    get_raw_value,
)
from contactweave.operators import kernels
from contactweave.operators.columns import with_column_no_pushdown
from contactweave.operators.grouping import max_row_per_key

# Maps each document column to its source field in the document store.
SOURCE_FIELD_MAP = {
    "doc_id": "_id",
    "id": "id",
    "username": "userName",
    "full_name": "fullName",
    "company": "company",
    "job_title": "jobTitle",
    "location": "location",
    "summary": "summary",
    "updated_at": "updatedAt",
}
# Types of the store's other known fields. Unknown fields are read as strings.
FIELD_TYPES = {
    "followers": "string",
    "fetch": "string",
    "skills": "array<string>",
    "verified": "boolean",
    "rating": "double",
}

_LINE_SCHEMA = ", ".join(f"{field} string" for field in SOURCE_FIELD_MAP.values())
_REJECT_REASON_EXPR = r"""case
    when _parsed is null then if(raw_line rlike '\\S', 'not_an_object', 'blank')
    when _parsed._id is null then 'missing_id'
    when _id_as_written is not null then 'id_not_text'
end"""
_MERGED_TYPE_EXPR = "case when kinds = 'double,long' then 'double' when kinds rlike '^[a-z]+$' then kinds else 'string' end"


def validate_lines(lines: DataFrame, other_fields: Sequence[str] = ()) -> DataFrame:
    """Parse each ``raw_line`` into document columns, adding a rejection ``reason`` for invalid lines.

    A valid line is one complete JSON object with a string ``_id``. Non-string values keep their raw JSON
    text, so a location is the same whether it was exported as an array or as a string.
    ``raw_line`` is kept for rejected lines only. ``other_fields`` are returned by position in a struct of that name.
    """
    parsed = F.col("_parsed")
    raw_members = F.col("_written")
    string_values = F.array(
        *[parsed[field] for field in SOURCE_FIELD_MAP.values() if field != "id"]
    )
    needs_raw_parse = F.exists(
        string_values, lambda text: may_be_reformatted(text, "raw_line")
    ) | parsed["_id"].rlike(r"^[\[{]")
    raw_members_expr = F.when(
        parsed.isNotNull() if other_fields else needs_raw_parse,
        parse_raw_members("raw_line"),
    )

    def get_raw_non_string(field: str) -> Column:
        value = get_raw_value(raw_members, field)
        return F.when(~value.substr(1, 1).isin('"', "n"), value)

    columns = {
        column: F.coalesce(get_raw_non_string(field), parsed[field])
        for column, field in SOURCE_FIELD_MAP.items()
    }
    columns["id"] = parsed["id"].try_cast("bigint")
    columns["updated_at"] = parse_utc_timestamp(parsed["updatedAt"])
    if other_fields:
        values = [
            cast_raw_value(
                get_raw_value(raw_members, key), FIELD_TYPES.get(key, "string")
            )
            for key in other_fields
        ]
        columns["other_fields"] = F.struct(*values)
    parsed_lines = with_column_no_pushdown(
        lines, "_parsed", parse_object("raw_line", _LINE_SCHEMA)
    )
    return (
        with_column_no_pushdown(parsed_lines, "_written", raw_members_expr)
        .withColumn("_id_as_written", get_raw_non_string("_id"))
        .withColumns({**columns, "reason": F.expr(_REJECT_REASON_EXPR)})
        .withColumn("raw_line", F.expr("if(reason is null, null, raw_line)"))
        .drop("_parsed", "_written", "_id_as_written")
    )


def get_accepted_documents(validated: DataFrame) -> DataFrame:
    """Return the valid documents from the output of ``validate_lines``."""
    return validated.filter("reason is null").drop("raw_line", "reason")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines and their reasons from the output of ``validate_lines``."""
    return validated.filter("reason is not null").drop(
        *SOURCE_FIELD_MAP, "other_fields"
    )


def count_line_outcomes(validated: DataFrame) -> DataFrame:
    """Count accepted lines, and rejected lines by reason. Each line is counted once."""
    return validated.groupBy(F.expr("nvl(reason, 'accepted') as outcome")).agg(
        F.count("*").alias("line_count")
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten the latest ``line`` per ``doc_id`` into one (``path``, ``kind``, ``value``) row per leaf, at any depth.

    Paths are JSON Pointers. Numbers keep their raw text, and empty arrays and objects are leaves without a value.
    """
    order_by = ["updated_at", "line_id"]
    latest = max_row_per_key(
        documents.select("doc_id", "line", *order_by), "doc_id", order_by
    ).select("doc_id", "line")
    return latest.mapInArrow(
        kernels.json_leaves, "doc_id string, path string, kind string, value string"
    )


def discover_fields(export: DataFrame) -> DataFrame:
    """Return the occurrence counts, observed types and merged type of each top-level field in the export.

    Unlike sample-based schema inference, this scans every line, so it also finds rare fields. If a line
    has duplicate keys, the last value is used.
    """
    marked = export.select(mark_strings("raw_line").alias("line"))
    members = (
        with_column_no_pushdown(marked, "members", parse_members("line"))
        .selectExpr("members", "map_keys(members) as keys")
        .selectExpr("*", "size(array_distinct(keys)) = size(keys) as all_distinct")
        .selectExpr(
            "keys", "all_distinct", "posexplode(members) as (position, key, value)"
        )
    )
    deduplicated = members.filter(
        "all_distinct or not array_contains(slice(keys, position + 2, size(keys)), key)"
    )
    return (
        deduplicated.groupBy(
            unmark_key("key").alias("field_name"),
            infer_member_type("value").alias("kind"),
        )
        .count()
        .groupBy("field_name")
        .agg(
            F.sum("count").alias("present_count"),
            F.expr("sum(if(kind is null, count, 0)) as null_count"),
            F.array_join(F.sort_array(F.collect_set("kind")), ",").alias("kinds"),
        )
        .withColumn("merged_kind", F.expr(_MERGED_TYPE_EXPR))
    )
