from contactweave.operators.chain import (
    first_linked_contacts,
    fetch_full_link_rows,
    match_count,
)
from tests.helpers import assert_rows


def test_preview_finds_matches_late_in_mapping_table(spark):
    mapping_df = spark.range(5000).selectExpr("id", "id as enriched_contact_id")
    bridge_df = spark.createDataFrame(
        [(7, 1), (8, 404), (4000, 2), (4000, 1), (4000, 1), (4999, 0)],
        "enriched_contact_id long, social_profile_id long",
    )
    preview_df = first_linked_contacts(
        mapping_df, bridge_df, spark.range(3), rows=4
    ).select("becm_id", "sp_id")
    assert [tuple(row) for row in preview_df.collect()] == [
        (7, 1),
        (4000, 1),
        (4000, 1),
        (4000, 2),
    ]


def test_rows_fetched_by_preview_keys_match_full_preview(spark):
    mapping_df = spark.range(40).selectExpr(
        "id", "id % 7 as enriched_contact_id", "-id as account_id"
    )
    bridge_df = spark.range(30).selectExpr(
        "id % 5 as enriched_contact_id", "id % 3 as social_profile_id", "'x' as note"
    )
    profiles_df = spark.range(2).selectExpr("id", "concat('user', id) as username")
    keys = first_linked_contacts(
        mapping_df.drop("account_id"),
        bridge_df.drop("note"),
        profiles_df.drop("username"),
    ).collect()
    expected_df = first_linked_contacts(mapping_df, bridge_df, profiles_df)
    result_df = fetch_full_link_rows(keys, mapping_df, bridge_df, profiles_df)
    assert (
        result_df.columns == expected_df.columns
        and result_df.collect() == expected_df.collect()
    )
    assert fetch_full_link_rows([], mapping_df, bridge_df, profiles_df).collect() == []


def test_preview_and_count_avoid_join_explosion_when_both_sides_are_skewed(spark):
    mapping_df = spark.range(300_000).selectExpr("id", "1L as enriched_contact_id")
    bridge_df = spark.range(300_000).selectExpr(
        "1L as enriched_contact_id", "id as social_profile_id"
    )
    profiles_df = spark.range(300_000).selectExpr("id", "'Same' as username")
    docs_df = spark.range(300_000).selectExpr(
        "'same' as username", "'Alden' as location"
    )
    assert_rows(
        first_linked_contacts(mapping_df, bridge_df, profiles_df, rows=2).select(
            "becm_id", "sp_id"
        ),
        [(0, 0), (0, 1)],
    )
    assert_rows(
        match_count(mapping_df, bridge_df, profiles_df, docs_df), [(300_000**3,)]
    )
