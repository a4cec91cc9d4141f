"""Tests for batch job side effects: reports, input validation, quarantine tables and restarts."""

import json
from functools import partial

import pytest

from contactweave.jobs import enrichment, matching, merging, profiling, sync, undo
from contactweave.schema import BRIDGE, DOCUMENTS, EXPORT, PROFILES, STAGING, TARGET
from contactweave.sources import table
from contactweave.sources.catalog import Catalog
from contactweave.sources.documents import Collection, write_json_lines
from tests.helpers import to_multiset, stopped_in_write, write_tables

sync_recent = partial(sync.sync_recent_documents, since="2025-10-01 00:00:00")


@pytest.mark.parametrize(
    "job",
    [
        partial(enrichment.enrich_profiles, output=TARGET),
        partial(enrichment.enrich_profile, user_name="ann.lee", output=TARGET),
        partial(matching.publish_matches, output=TARGET),
        partial(sync.sync_locations, staging=TARGET),
    ],
)
def test_rejects_output_that_overwrites_an_input(restart, job):
    before = to_multiset(restart().updatable(TARGET).read())
    with pytest.raises(ValueError, match="would overwrite"):
        job(restart())
    assert to_multiset(restart().read(TARGET)) == before


def test_sync_ignores_stale_staging_rows(spark, awkward_dir, restart):
    restart().output("location_staging").replace(restart().read(STAGING))
    assert to_multiset(sync.sync_locations(restart())) == to_multiset(
        sync.sync_locations(Catalog(spark, awkward_dir))
    )


def test_watermark_advances_only_after_update(restart):
    with stopped_in_write(3, completed=False):
        sync_recent(restart())
    assert not restart().output("location_sync_mark").exists()
    assert not sync_recent(restart()).isEmpty()
    assert to_multiset(restart().read("location_sync_mark")) == to_multiset(
        restart().read(DOCUMENTS).selectExpr("max(updated_at)")
    )
    assert sync.sync_recent_documents(restart(), since="2000-01-01").isEmpty()


def test_count_matches_prints_source_report(restart, capsys):
    matching.count_matches(restart())
    stdout = capsys.readouterr().out
    for name in (
        "contact_profile_alt",
        "located_documents",
        "becm_id",
        "ecsp_linked_at",
        "mongo_location_is_array",
    ):
        assert name in stdout


def test_count_matches_materialises_only_collection_keys_after_validation(
    spark, awkward_dir, tmp_path, monkeypatch
):
    materialised_columns = []
    monkeypatch.setattr(
        table, "materialise", lambda df: materialised_columns.append(df.columns) or df
    )
    write_json_lines(Catalog(spark, awkward_dir).read(EXPORT), f"{tmp_path}/lines")
    catalog = Catalog(
        spark,
        awkward_dir,
        tables={DOCUMENTS: Collection(spark, "json", f"{tmp_path}/lines")},
    )
    with pytest.raises(ValueError, match="missing"):
        matching.count_matches(catalog, bridge=TARGET)
    assert not materialised_columns
    matching.count_matches(catalog)
    assert materialised_columns == [["username", "location"]]


def test_enrich_profile_prints_all_entries(spark, tmp_path, capsys):
    cities = [f"a city with a long name, number {number}." for number in range(50)]
    document = {
        "doc_id": "a",
        "username": "ann",
        "location": json.dumps([{"city": city} for city in cities]),
    }
    data_dir = write_tables(
        tmp_path,
        {DOCUMENTS: [document], TARGET: [{"id": 1, "social_profile_user_name": "ann"}]},
    )
    enrichment.enrich_profile(Catalog(spark, data_dir), "ann")
    stdout = capsys.readouterr().out
    assert all(city in stdout for city in cities)


def test_enrich_profile_handles_missing_row_or_entries(restart):
    assert enrichment.enrich_profile(restart(), "nobody").isEmpty()
    catalog = restart()
    catalog.output("no_documents").replace(catalog.read(DOCUMENTS).limit(0))
    (record,) = enrichment.enrich_profile(
        catalog, "private-member", documents="no_documents"
    ).collect()
    assert record.id is not None and record[1:] == (None,) * 4


def test_unparseable_locations_are_quarantined(restart):
    counts = {
        row.shape: row.document_count
        for row in profiling.validate_locations(restart()).collect()
    }
    quarantined_df = restart().read("unreadable_locations")
    assert quarantined_df.columns == ["doc_id", "shape", "location"]
    assert quarantined_df.count() == counts["bad_array"] + counts["skipped_json"]
    assert to_multiset(quarantined_df.drop("shape")) <= to_multiset(
        restart().read(DOCUMENTS).select("doc_id", "location")
    )


def test_journalled_sync_matches_plain_sync_and_can_be_undone(
    spark, awkward_dir, restart
):
    original = to_multiset(restart().read(TARGET))
    undo.sync_with_journal(restart(), "monday", blank_missing=True)
    assert to_multiset(restart().read(TARGET)) == to_multiset(
        sync.sync_locations(Catalog(spark, awkward_dir), blank_missing=True)
    )
    for _ in range(2):
        undo.undo_sync(restart(), "monday")
        assert to_multiset(restart().read(TARGET)) == original
    with pytest.raises(ValueError, match="tuesday"):
        undo.undo_sync(restart(), "tuesday")


def test_undo_skips_rows_modified_after_sync(restart):
    edited_df = (
        undo.sync_with_journal(restart(), "monday")
        .orderBy("id")
        .limit(1)
        .selectExpr("id", "'Edited' as city")
    )
    restart().updatable(TARGET).update(edited_df, "id")
    assert to_multiset(
        undo.undo_sync(restart(), "monday")
        .filter("outcome = 'kept'")
        .select("id", "city")
    ) == to_multiset(edited_df)
    assert to_multiset(
        restart().read(TARGET).filter("city = 'Edited'").select("id", "city")
    ) == to_multiset(edited_df)


def test_every_bridge_row_is_retained_or_quarantined(restart):
    retained_count = merging.clean_bridge(restart()).count()
    faulty_links = restart().read("faulty_links").collect()
    assert {row.fault for row in faulty_links} >= {
        "no_contact",
        "unknown_profile",
        "repeated",
    }
    assert (
        retained_count
        + sum(row.row_count - (row.fault == "repeated") for row in faulty_links)
        == restart().read(BRIDGE).count()
    )
