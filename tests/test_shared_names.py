"""Tests for username collisions between profiles. All names are synthetic."""

import pytest
from pyspark.sql import functions as F

from contactweave.operators import matching
from contactweave.operators.chain import profile_names
from contactweave.plans.matches import user_name_collisions
from contactweave.schema import BRIDGE, CONTACT_ID, PROFILE_ID, PROFILES
from tests.helpers import assert_rows, write_tables

SHARED_NAME_ROWS = [
    (1, "Ann"),
    (2, "ANN"),
    (2, "ANN"),
    (3, ""),
    (None, ""),
    (4, "cy"),
    (5, "cy"),
]
OTHER_NAME_ROWS = [(1, "bob"), (6, "ann "), (7, "eve-lee"), (8, None), (9, None)]
LINKS = [
    (10, 1),
    (10, 1),
    (10, 2),
    (20, 2),
    (30, 3),
    (40, None),
    (None, 4),
    (50, 6),
    (60, 8),
    (70, 99),
]
EXPECTED_COLLISIONS = [("ann", 3, 2, 1, 2), ("", 2, 1, 3, 1), ("cy", 2, 1, 4, 0)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        PROFILES: [
            {"id": profile_id, "username": name}
            for profile_id, name in SHARED_NAME_ROWS + OTHER_NAME_ROWS
        ],
        BRIDGE: [
            {CONTACT_ID: contact_id, PROFILE_ID: profile_id}
            for contact_id, profile_id in LINKS
        ],
    }
    return write_tables(tmp_path_factory.mktemp("namesakes"), tables)


def test_collisions_with_null_empty_and_duplicate_rows(spark, data_dir, as_if_large):
    assert_rows(user_name_collisions(spark, data_dir), EXPECTED_COLLISIONS)


def test_only_colliding_profiles_are_joined_to_bridge(spark, data_dir, monkeypatch):
    join_inputs = []
    monkeypatch.setattr(
        matching,
        "profile_names",
        lambda df: join_inputs.append(df) or profile_names(df),
    )
    user_name_collisions(spark, data_dir)
    assert_rows(join_inputs[0].select("id", "username"), SHARED_NAME_ROWS)


def test_hash_collisions_are_not_reported_as_username_collisions(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", F.length)
    assert_rows(user_name_collisions(spark, data_dir), EXPECTED_COLLISIONS)
