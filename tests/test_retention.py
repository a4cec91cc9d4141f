"""Tests for which rows a purge removes and how much data it scans. All rows are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from contactweave.jobs.merging import purge_unused
from contactweave.operators import retention
from contactweave.operators.retention import RETAIN_FLAG, flag_retained_rows
from contactweave.plans import load_tables
from contactweave.plans.updates_sql import PURGE_UNUSED_RECORDS
from contactweave.schema import BRIDGE, DOCUMENTS, MAPPING, PROFILES, RUN_ID, TARGET
from contactweave.sources.catalog import Catalog
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    get_executed_plan,
    write_tables,
)

OLD = datetime(2025, 1, 1)
CUT_OFF = datetime(2025, 7, 1)


def rows_to_dicts(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    MAPPING: rows_to_dicts(
        "id enriched_contact_id", [(1, 10), (1, 10), (2, None), (None, None)]
    ),
    BRIDGE: rows_to_dicts(
        "enriched_contact_id social_profile_id linked_at",
        [
            (10, 1, OLD),
            (10, 1, OLD),
            (10, None, OLD),
            (None, 2, OLD),
            (None, 2, OLD),
            (20, 3, None),
        ],
    ),
    PROFILES: rows_to_dicts(
        "id username updated_at",
        [
            (1, "Ann", OLD),
            (1, "", OLD),
            (2, "bob", OLD),
            (2, "bob", OLD),
            (3, None, OLD),
            (None, "cy", OLD),
        ],
    ),
    TARGET: rows_to_dicts("id social_profile_user_name", [(1, "Dee"), (2, None)]),
    DOCUMENTS: rows_to_dicts(
        "doc_id id username updated_at",
        [
            ("named", None, "ANN", OLD),
            ("named", 1, "dee", OLD),
            ("named", 9, "", OLD),
            ("recent", None, None, CUT_OFF),
            ("undated", 9, "bob", None),
            ("mapped", 1, "bob", OLD),
            ("mapped", 2, None, OLD),
            ("unused", 9, "cy", OLD),
            *[("unused", None, None, OLD)] * 2,
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("retention"), TABLES)


def test_retained_and_purged_rows_are_read_from_separate_partitions(spark, data_dir):
    for df in flag_retained_rows(*load_tables(spark, data_dir, *TABLES), str(CUT_OFF)):
        retained_df = df.filter(RETAIN_FLAG)
        purged_df = df.filter(~F.col(RETAIN_FLAG))
        assert not to_multiset(retained_df.select(F.input_file_name())) & to_multiset(
            purged_df.select(F.input_file_name())
        )
        assert "PartitionFilters: []" not in get_executed_plan(
            retained_df
        ) + get_executed_plan(purged_df)
        assert get_executed_plan(purged_df).count("FileScan") == 1


def test_already_retained_documents_are_not_rejoined_and_profiles_are_not_sampled(
    spark, data_dir, monkeypatch
):
    lookup_calls = []
    original_lookup = retention.lookup

    def spy_lookup(df, lookup_df, on, rows_sample):
        lookup_calls.append((df, rows_sample))
        return original_lookup(df, lookup_df, on, rows_sample=rows_sample)

    monkeypatch.setattr(retention, "lookup", spy_lookup)
    flag_retained_rows(*load_tables(spark, data_dir, *TABLES), str(CUT_OFF))
    _, (_, profiles_sample_df), _, (rejoined_df, _) = lookup_calls
    assert "FileScan" not in get_executed_plan(profiles_sample_df)
    assert {row.doc_id for row in rejoined_df.collect()} == {"mapped", "unused"}


def test_null_keys_never_match_and_all_purged_duplicates_are_archived(
    spark, data_dir, as_if_large
):
    catalog = Catalog(spark, data_dir)
    assert_matches_sql(
        purge_unused(catalog, str(CUT_OFF)), data_dir, PURGE_UNUSED_RECORDS
    )
    for name in (BRIDGE, PROFILES, DOCUMENTS):
        archived_df = catalog.read(f"archived_{name}").drop(RUN_ID)
        assert to_multiset(catalog.read(name)) + to_multiset(
            archived_df
        ) == to_multiset(Catalog(spark, data_dir).read(name))
