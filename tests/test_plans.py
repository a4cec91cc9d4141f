"""Tests for physical plan properties that only matter on large tables."""

import re

import pytest

from contactweave.operators.matching import build_user_update_records
from contactweave.plans import locations, matches, quality, load_tables, updates
from contactweave.schema import DOCUMENTS, TARGET
from tests.helpers import get_executed_plan


@pytest.fixture(autouse=True)
def whole_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")


@pytest.mark.parametrize(
    "query",
    [
        locations.normalise_locations,
        locations.normalise_locations_keep_text,
        locations.parse_location_arrays,
        locations.current_user_locations,
        locations.location_history,
        updates.enrich_ignoring_case,
        quality.infer_document_fields,
        quality.approx_fanout_quantiles,
    ],
)
def test_json_is_parsed_once(spark, awkward_dir, query):
    assert get_executed_plan(query(spark, awkward_dir)).count("from_json(") == 1


def test_array_filter_is_pushed_down_and_columns_are_pruned(spark, awkward_dir):
    plan = get_executed_plan(locations.normalise_locations(spark, awkward_dir))
    assert "StringStartsWith(location,[)" in plan and "Exchange" not in plan
    assert "struct<doc_id:string,username:string,location:string>" in plan


def test_match_count_reads_only_key_columns(spark, awkward_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(matches.match_chain_count(spark, awkward_dir)),
    )
    columns = {field.split(":")[0] for schema in schemas for field in schema.split(",")}
    assert columns == {
        "enriched_contact_id",
        "social_profile_id",
        "id",
        "username",
        "location",
    }


def test_null_username_filter_is_pushed_down_to_scans(spark, awkward_dir):
    assert (
        get_executed_plan(
            matches.match_profiles_to_documents(spark, awkward_dir)
        ).count("IsNotNull(username)")
        == 3
    )


def test_username_filter_is_pushed_down_to_both_sources(spark, awkward_dir, capsys):
    build_user_update_records(
        *load_tables(spark, awkward_dir, TARGET, DOCUMENTS), "ann.lee"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "EqualTo(social_profile_user_name,ann.lee)" in plan
        and "EqualTo(username,ann.lee)" in plan
    )


@pytest.mark.parametrize(
    "query", [locations.latest_documents, locations.current_user_locations]
)
def test_partial_aggregation_runs_before_shuffle(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert (
        "partial_max" in plan and "Window" not in plan and plan.count("Exchange") == 1
    )
