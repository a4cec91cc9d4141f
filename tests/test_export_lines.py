"""Tests for parsing JSON Lines exports. The malformed lines are synthetic test data."""

import json
from datetime import datetime

from contactweave.operators.export_lines import (
    get_accepted_documents,
    validate_lines,
    discover_fields,
    get_rejected_lines,
)
from tests.helpers import assert_rows

REJECTION_REASONS_BY_LINE = {
    "": "blank",
    " \t": "blank",
    "null": "not_an_object",
    "cursor lost": "not_an_object",
    '[{"_id":"a"}]': "not_an_object",
    '{"_id":"a"': "not_an_object",
    '{"_id":"a","skills":[1': "not_an_object",
    '{"_id":"a"} trailing': "not_an_object",
    '{"_id":"a"}{"_id":"b"}': "not_an_object",
    '{"_id":"a"},{"_id":"b"}': "not_an_object",
    '{"_id":"a"},{"end_of_line":"0"}]': "not_an_object",
    "{'_id':'a'}": "not_an_object",
    '{"_id":"a","rating":NaN}': "not_an_object",
    '{"_id":"a","location":[nll]}': "not_an_object",
    '{"location":[{}x],"_id":"a"}': "not_an_object",
    '{"_id":"a","fullName":"q\\x}': "not_an_object",
    "{}": "missing_id",
    '{"_id":null}': "missing_id",
    '{"_ID":"a"}': "missing_id",
    '{"_id":5}': "id_not_text",
    '{"_id":true}': "id_not_text",
    '{"_id":1e999}': "id_not_text",
    '{"_id":"a","_id":5}': "id_not_text",
    '{"_id":{"$oid":"a"}}': "id_not_text",
}


def lines(spark, raw_lines):
    return spark.createDataFrame([(line,) for line in raw_lines], "raw_line string")


def test_invalid_lines_are_rejected_with_reason(spark):
    validated_df = validate_lines(lines(spark, REJECTION_REASONS_BY_LINE))
    assert_rows(
        get_rejected_lines(validated_df), list(REJECTION_REASONS_BY_LINE.items())
    )
    assert get_accepted_documents(validated_df).isEmpty()


def test_validation_matches_strict_json_parser_on_mutated_lines(spark):
    valid_line = json.dumps(
        {
            "location": [{"city": "é\n", "zip": [1.5, None]}],
            "_id": "a",
            "more": {"x": True},
            "id": 7,
        }
    )
    edits = ["", *'"\\,:{}[] x1\t']
    raw_lines = {
        valid_line[:i] + edit + valid_line[i + n_deleted :]
        for i in range(len(valid_line))
        for edit in edits
        for n_deleted in (0, 1, 999)
    }

    def is_valid_document(line):
        try:
            value = json.loads(line)
        except ValueError:
            return False
        return isinstance(value, dict) and isinstance(value.get("_id"), str)

    validated_df = validate_lines(
        lines(spark, raw_lines).selectExpr("raw_line", "raw_line as text")
    )
    assert_rows(
        get_accepted_documents(validated_df).select("text"),
        [(line,) for line in raw_lines if is_valid_document(line)],
    )


def test_field_values_are_parsed_as_strings(spark):
    raw_lines = [
        ' {"_id":"5", "location": [ {"z":1, "city":"A"} ]} ',
        '{"_id":"same","location":"[{\\"z\\":1,\\"city\\":\\"A\\"}]"}',
        '{"_id":7,"_id":"last","userName":"x","userName":null,"location":10010}',
        '{"_id":"","UserName":"x","location":{"city":"A"},"end_of_line":[]}',
    ]
    assert_rows(
        get_accepted_documents(validate_lines(lines(spark, raw_lines))).select(
            "doc_id", "username", "location"
        ),
        [
            ("5", None, '[{"z":1,"city":"A"}]'),
            ("same", None, '[{"z":1,"city":"A"}]'),
            ("last", None, "10010"),
            ("", None, '{"city":"A"}'),
        ],
    )


def test_literals_are_preserved_in_native_and_string_encoded_json(spark):
    values = [
        '[{"default":"📍 X"}]',
        '[{"lat":0.0001}]',
        '{"a":[1.50,1e2,-0],"b\\"":{}}',
        "1.50",
        "1E999",
        "true",
    ]
    raw_lines = [
        f'{{"location":1,"_id":"a","location": {encoded} ,"z":[]}}'
        for v in values
        for encoded in (v, json.dumps(v))
    ]
    raw_lines.append('{"_id":{"x":1,"x":2},"_id":"e","location":[ 0.10 , " a " ]}')
    expected = [("a", value) for value in values] * 2 + [("e", '[0.10," a "]')]
    assert_rows(
        get_accepted_documents(validate_lines(lines(spark, raw_lines))).select(
            "doc_id", "location"
        ),
        expected,
    )


def test_only_valid_timestamps_in_expected_format_are_parsed(spark):
    valid_timestamps = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
    }
    invalid_timestamps = [
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T23:59:60Z",
        "2025-1-1T00:00:00Z",
    ]
    invalid_timestamps += [
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:00Z\n",
        "2025-01-01T00:00:00+01:00",
        "0000-01-01T00:00:00Z",
    ]
    raw_lines = [
        json.dumps({"_id": ts, "updatedAt": ts})
        for ts in [*valid_timestamps, *invalid_timestamps]
    ]
    result_df = get_accepted_documents(validate_lines(lines(spark, raw_lines))).select(
        "doc_id", "updated_at"
    )
    assert_rows(
        result_df,
        [*valid_timestamps.items(), *[(ts, None) for ts in invalid_timestamps]],
    )


def test_discover_fields_infers_types(spark):
    raw_lines = [
        '{"n":1,"big":123456789012345678901234567890123456789012,"s":"[1]","twice":1,"twice":"x","nil":null}',
        '{"n":1.0,"s":"true","mixed":[],"a \\"b\\"":{"x":1,"x":2},"":false}',
        '{"n":-2,"e":1e2,"s":null,"mixed":{},"N":"7"}',
        json.dumps({"s": 'long "text" \\' * 20_000}),
        '{"n":"cut',
        '{"n":"x"} trailing',
        '["n"]',
    ]
    assert_rows(
        discover_fields(lines(spark, raw_lines)),
        [
            ("n", 3, 0, "double,long", "double"),
            ("N", 1, 0, "string", "string"),
            ("big", 1, 0, "long", "long"),
            ("e", 1, 0, "double", "double"),
            ("s", 4, 1, "string", "string"),
            ("twice", 1, 0, "string", "string"),
            ("nil", 1, 1, "", "string"),
            ("mixed", 2, 0, "array,object", "string"),
            ('a "b"', 1, 0, "object", "object"),
            ("", 1, 0, "boolean", "boolean"),
        ],
    )
