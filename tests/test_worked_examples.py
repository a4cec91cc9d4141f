"""Test queries on a small synthetic dataset against hand-computed results."""

import json
from datetime import datetime

import pytest

from contactweave.jobs.matching import match_collection
from contactweave.jobs.merging import purge_unused
from contactweave.plans import matches
from contactweave.schema import (
    BRIDGE,
    DOCUMENTS,
    EXPORT,
    MAPPING,
    PROFILES,
    RUN_ID,
    TARGET,
)
from contactweave.sources.catalog import Catalog
from tests.helpers import (
    SCHEMAS,
    assert_rows,
    to_multiset,
    stopped_in_write,
    write_tables,
)

OLD = datetime(2025, 1, 1)
CUT_OFF = datetime(2025, 7, 1)


def make_locations_json(*entries: tuple) -> str:
    return json.dumps(
        [dict(zip(("city", "state", "country"), entry)) for entry in entries]
    )


def rows_to_dicts(table: str, *rows: tuple) -> list[dict]:
    return [dict(zip(SCHEMAS[table], row)) for row in rows]


# Contact 10 links to Ann (twice) and Bob, 20 to a separate "ANN" profile, and 30 to a deleted profile; 40 has no links.
TABLES = {
    MAPPING: rows_to_dicts(
        MAPPING,
        (1, 7, 10),
        (2, 7, 10),
        (3, 7, None),
        (4, None, 20),
        (5, 8, 30),
        (6, 8, 40),
    ),
    BRIDGE: rows_to_dicts(
        BRIDGE,
        (10, 1, OLD),
        (10, 1, OLD),
        (10, 2, OLD),
        (20, 3),
        (30, 99),
        (50, 4, OLD),
        (50, 4, OLD),
    ),
    PROFILES: rows_to_dicts(
        PROFILES,
        (1, "Ann", "Ann Lee", "Acme", None, OLD),
        (2, "bob", "Bob Ray", None, None, CUT_OFF),
        (3, "ANN", "A. Lee", "Other", None, None),
        (4, "cy", None, "Zeta", None, OLD),
    ),
    DOCUMENTS: [
        {
            "doc_id": "a",
            "username": "ann",
            "location": make_locations_json(("X", "N", "A"), ("Y", None, "B")),
            "updated_at": OLD,
        },
        {
            "doc_id": "b",
            "username": "aNN",
            "location": "plain text",
            "updated_at": CUT_OFF,
        },
        {"doc_id": "c", "username": "Bob"},
        {
            "doc_id": "d",
            "username": "cy",
            "location": make_locations_json(("Z", "N", "A")),
            "updated_at": OLD,
        },
        {"doc_id": "e", "username": "DEE", "updated_at": OLD},
        {"doc_id": "f", "id": 3, "updated_at": OLD},
    ],
    TARGET: rows_to_dicts(TARGET, (1, "dee")),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("examples"), TABLES)


def test_match_funnel_counts_per_stage(spark, data_dir):
    assert_rows(
        matches.match_funnel(spark, data_dir),
        [
            (1, "mapped", 6, 6, 4),
            (2, "bridged", 8, 4, 3),
            (3, "profiled", 7, 3, 2),
            (4, "documented", 12, 3, 2),
            (5, "located", 10, 3, 2),
        ],
    )


def test_coverage_per_account(spark, data_dir):
    expected = [
        (7, 3, 2, 2, 2, round(2 / 3, 12), "A"),
        (None, 1, 1, 1, 1, 1, "A"),
        (8, 2, 2, 0, 0, 0, None),
    ]
    assert_rows(matches.account_coverage(spark, data_dir), expected)


def test_contact_counts_roll_up_by_location(spark, data_dir):
    assert_rows(
        matches.contacts_by_place(spark, data_dir),
        [
            ("city", "A", "N", "X", 2),
            ("city", "B", None, "Y", 2),
            ("state", "A", "N", None, 2),
            ("state", "B", None, None, 2),
            ("country", "A", None, None, 2),
            ("country", "B", None, None, 2),
            ("total", None, None, None, 2),
        ],
    )


def test_merges_identities_into_master_records(spark, data_dir):
    expected = [
        (1, 3, 2, "Bob Ray", "Acme", "X", "A", "N"),
        (4, 1, 1, None, "Zeta", "Z", "A", "N"),
    ]
    assert_rows(matches.merged_identities(spark, data_dir), expected)


@pytest.mark.parametrize("write, completed", [(1, True), (4, False), (4, True)])
def test_interrupted_purge_archives_deleted_rows_exactly_once(
    spark, data_dir, tmp_path, write, completed
):
    def run_purge():
        return purge_unused(Catalog(spark, data_dir, str(tmp_path)), str(CUT_OFF))

    with stopped_in_write(write, completed):
        run_purge()
    deleted_rows = [(BRIDGE, 50, 4, None, OLD)] * 2 + [
        (PROFILES, None, 4, None, OLD),
        (DOCUMENTS, None, None, "d", OLD),
    ]
    for _ in range(2):
        assert_rows(run_purge(), deleted_rows)
    purged_catalog = Catalog(spark, data_dir, str(tmp_path))
    for name in (BRIDGE, PROFILES, DOCUMENTS):
        archived_df = purged_catalog.read(f"archived_{name}").drop(RUN_ID)
        assert to_multiset(purged_catalog.read(name)) + to_multiset(
            archived_df
        ) == to_multiset(Catalog(spark, data_dir).read(name))


def test_match_collection_preserves_all_fields(spark, data_dir, tmp_path):
    (tmp_path / "pages.jsonl").write_text(
        """{"_id":"a","userName":"BOB","location":[],"followers":12,"skills":["x",null],"verified":true,"rating":4}
        {"_id":"b","userName":"bob","location":"","followers":"1k","skills":["x",1],"verified":"true","rating":"4"}
        {"_id":"c","userName":"bob","location":7,"skills":[],"Location":"other","a.b":{"c": 0.10}}
        {"_id":"d","userName":"bob","rare":1}
        {"userName":"bob","location":"no id","only_in_a_bad_line":1}"""
    )
    catalog = Catalog(spark, data_dir)
    matched_df = match_collection(catalog, str(tmp_path)).filter("becm_id = 1")
    extra_columns = [
        f"mongo_{name}"
        for name in (
            "Location_",
            "a.b",
            "followers",
            "rare",
            "rating",
            "skills",
            "verified",
        )
    ]
    assert (
        matched_df.columns[-8:] == [*extra_columns, "mongo_location_is_array"]
        and "ecsp_linked_at" in matched_df.columns
    )
    assert_rows(
        matched_df.select(
            "mongo_doc_id", "mongo_location", *[f"`{name}`" for name in extra_columns]
        ),
        [
            ("a", "[]", None, None, "12", None, 4, ("x", None), True),
            ("b", "", None, None, "1k", None, None, None, None),
            ("c", "7", "other", '{"c":0.10}', None, None, None, (), None),
        ],
    )
    assert_rows(catalog.read("rejected_lines").select("reason"), [("missing_id",)])
