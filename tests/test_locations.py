"""Tests for parsing the location field. The malformed values are synthetic."""

import json

from contactweave.operators.locations import (
    entries_and_texts,
    location_entries,
    parsed_documents,
    with_location_shape,
)
from contactweave.operators.updates import build_location_updates
from tests.helpers import assert_rows

NULL_LOCATION = (None, None, None, None)


def city(name):
    return (name, None, None, None)


# Each case is (raw location, shape, entries); each entry is (city, country, state, original_location).
LOCATION_CASES = [
    (
        '[{"city":"A","country":"B","state":"C","default":"A, C"}]',
        "array",
        [("A", "B", "C", "A, C")],
    ),
    (
        '[{"city":"A"},{"city":"A"},{"city":"B"}]',
        "array",
        [city("A"), city("A"), city("B")],
    ),
    ("[null]", "array", [NULL_LOCATION]),
    ("[{}]", "array", [NULL_LOCATION]),
    ('[{"City":"A","other":1}]', "array", [NULL_LOCATION]),
    (
        '[{"city":1,"country":true,"state":null,"default":{"x": 1}}]',
        "array",
        [("1", "true", None, '{"x":1}')],
    ),
    ('[{"city":[ "a" ]}]', "array", [city('["a"]')]),
    ('[{"city":"A","city":"Z"}]', "array", [city("Z")]),
    ('[{"city":""},{"city":"\\u00e9\\n\\""}]', "array", [city(""), city('é\n"')]),
    ("[{'city':'single'}]", "array", [city("single")]),
    ('[{"city":"A"}] trailing', "array", [city("A")]),
    ("[]", "empty_array", []),
    ("[", "bad_array", []),
    ("[broken", "bad_array", []),
    ('[{"city":"A"},{"city"', "bad_array", []),
    ('[{"city":"A"},5]', "bad_array", []),
    ('[""]', "bad_array", []),
    ('[{"city":"A","country":"B","state":[flse]}]', "bad_array", []),
    ('[{"city":NaN}]', "bad_array", []),
    ('[{"city":"A","other":-Infinity}]', "bad_array", []),
    ('[{"country":"B","city":"\\x}]', "bad_array", []),
    ('[[{"city":"A"}]]', "bad_array", []),
    (' [{"city":"A"}]', "skipped_json", []),
    ('{"city":"A"}', "skipped_json", []),
    (" New Town ", "text", []),
    ("\t[]", "text", []),
    ("", "blank", []),
    ("   ", "blank", []),
    (None, "missing", []),
]
EXPECTED_ENTRIES = [
    (n, index, *entry)
    for n, (_, _, entries) in enumerate(LOCATION_CASES)
    for index, entry in enumerate(entries)
]


def documents(spark):
    return spark.createDataFrame(
        [(n, case[0]) for n, case in enumerate(LOCATION_CASES)],
        "n int, location string",
    )


def test_extracts_location_entries(spark):
    assert_rows(location_entries(documents(spark)), EXPECTED_ENTRIES)


def test_column_pruning_does_not_change_accepted_arrays(spark):
    assert_rows(
        location_entries(documents(spark)).select("n", "state"),
        [(row[0], row[4]) for row in EXPECTED_ENTRIES],
    )


def test_mutated_array_validation_matches_strict_json_parser(spark):
    valid_json = json.dumps(
        [
            {
                "city": "é\n",
                "state": [1.5, False, {"x": None}],
                "country": "B",
                "other": {},
            },
            None,
        ]
    )
    edits = ["", *'"\\,:{}[] x1\t']
    texts = {
        valid_json[:i] + edit + valid_json[i + gap :]
        for i in range(1, len(valid_json))
        for edit in edits
        for gap in (0, 1, 2)
    }

    def is_valid_array(text):
        try:
            return all(
                value is None or isinstance(value, dict)
                for value in json.JSONDecoder().raw_decode(text)[0]
            )
        except ValueError:
            return False

    mutated_df = spark.createDataFrame(
        [(text, text) for text in texts], "text string, location string"
    )
    assert_rows(
        parsed_documents(mutated_df).select("text"),
        [(text,) for text in texts if is_valid_array(text)],
    )


def test_classifies_location_shapes(spark):
    assert_rows(
        with_location_shape(documents(spark)).select("n", "shape"),
        [(n, case[1]) for n, case in enumerate(LOCATION_CASES)],
    )


def test_empty_array_parses_with_zero_entries(spark):
    expected = [
        (n, len(entries))
        for n, (_, shape, entries) in enumerate(LOCATION_CASES)
        if shape in ("array", "empty_array")
    ]
    assert_rows(parsed_documents(documents(spark)).select("n", "entry_count"), expected)


def test_entries_and_texts_preserves_plain_text(spark):
    expected_texts = [
        (n, 0, None, None, None, text)
        for n, (text, shape, _) in enumerate(LOCATION_CASES)
        if shape == "text"
    ]
    result_df = entries_and_texts(documents(spark))
    assert_rows(result_df.filter("from_text").drop("from_text"), expected_texts)
    assert_rows(result_df.filter("not from_text").drop("from_text"), EXPECTED_ENTRIES)


def test_malformed_array_never_updates_target(spark):
    default_session = spark.newSession()
    malformed_rows = [
        ("ann", str(n), 1, text)
        for n, (text, shape, _) in enumerate(LOCATION_CASES)
        if shape == "bad_array"
    ]
    documents_df = default_session.createDataFrame(
        malformed_rows,
        "username string, doc_id string, updated_at int, location string",
    )
    assert build_location_updates(
        default_session.sql("select 'ann' as social_profile_user_name"), documents_df
    ).isEmpty()
