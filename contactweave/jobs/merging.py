"""Source table maintenance jobs that merge newer rows and remove invalid or unreferenced ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.operators import updates
from contactweave.operators.columns import union_all
from contactweave.operators.retention import RETAIN_FLAG, flag_retained_rows
from contactweave.operators.upkeep import validate_links
from contactweave.schema import (
    ALT_PROFILES,
    BRIDGE,
    CHANGES,
    CONTACT_ID,
    DOCUMENTS,
    MAPPING,
    PROFILE_ID,
    PROFILES,
    TARGET,
)
from contactweave.scratch import materialise
from contactweave.sources.catalog import Catalog


def merge_profiles(
    catalog: Catalog, profiles: str = PROFILES, alt_profiles: str = ALT_PROFILES
) -> DataFrame:
    """Upsert the alternate profiles into the main profile table by id, keeping the newer row.

    Returns the merged table with each row's ``outcome``: inserted, updated or kept.
    """
    catalog.require_separate([alt_profiles], [profiles])
    profiles_table = catalog.updatable(profiles)
    upserts_df = materialise(
        updates.select_rows_to_upsert(profiles_table.read(), catalog.read(alt_profiles))
    )
    profiles_table.upsert(upserts_df.drop("outcome"), "id")
    return (
        profiles_table.read()
        .join(upserts_df.select("id", "outcome"), "id", "left")
        .fillna({"outcome": "kept"})
    )


def merge_changes(
    catalog: Catalog, documents: str = DOCUMENTS, changes: str = CHANGES
) -> DataFrame:
    """Apply the change feed to the stored copy of the collection and return the updated table."""
    catalog.require_separate([changes], [documents])
    documents_table = catalog.updatable(documents)
    documents_table.replace(
        updates.apply_change_feed(documents_table.read(), catalog.read(changes))
    )
    return documents_table.read()


def clean_bridge(
    catalog: Catalog,
    bridge: str = BRIDGE,
    profiles: str = PROFILES,
    output: str = "clean_bridge",
    quarantine: str = "faulty_links",
) -> DataFrame:
    """Write a deduplicated bridge table of valid links, and quarantine invalid links with their failure reason.

    Duplicate links fan out every match for their contact. Other jobs can use the output as their ``bridge``.
    """
    catalog.require_separate([bridge, profiles], [output, quarantine])
    links_df = materialise(validate_links(catalog.read(bridge), catalog.read(profiles)))
    catalog.output(quarantine).replace(links_df.filter("fault is not null"))
    output_table = catalog.output(output)
    output_table.replace(
        links_df.filter("fault is null or fault = 'repeated'").drop(
            "row_count", "fault"
        )
    )
    return output_table.read()


def purge_unused(
    catalog: Catalog,
    cut_off: str,
    mapping: str = MAPPING,
    bridge: str = BRIDGE,
    profiles: str = PROFILES,
    target: str = TARGET,
    documents: str = DOCUMENTS,
    archive: str = "archived",
) -> DataFrame:
    """Archive and delete links, profiles and documents that predate the cutoff and that no active record references.

    Each table is archived with all its columns to ``<archive>_<table>``. Rows are archived before deletion, under a
    run id derived from their content hash, so a rerun creates no duplicates. Returns a listing of all archived rows.
    """
    tables_to_purge = [bridge, profiles, documents]
    catalog.require_separate(
        [mapping, target],
        [*tables_to_purge, *[f"{archive}_{name}" for name in tables_to_purge]],
    )
    flagged_dfs = flag_retained_rows(
        *map(catalog.read, [mapping, bridge, profiles, target, documents]), cut_off
    )
    for name, df in zip(tables_to_purge, flagged_dfs):
        expired_df = df.filter(~F.col(RETAIN_FLAG)).drop(RETAIN_FLAG)
        count, digest = expired_df.agg(
            F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
        ).first()
        archive_table = catalog.output(f"{archive}_{name}")
        if count or not archive_table.exists():
            archive_table.append(expired_df, f"purge-{count}-{digest or 0}")
        if count:
            catalog.output(name).replace(df.filter(RETAIN_FLAG).drop(RETAIN_FLAG))

    def read_archive_listing(name: str, *exprs: str) -> DataFrame:
        df = catalog.read(f"{archive}_{name}").select(F.lit(name), *map(F.expr, exprs))
        return df.toDF("source", CONTACT_ID, PROFILE_ID, "doc_id", "saved_at")

    links_df = read_archive_listing(bridge, CONTACT_ID, PROFILE_ID, "null", "linked_at")
    profiles_df = read_archive_listing(profiles, "null", "id", "null", "updated_at")
    return union_all(
        [
            links_df,
            profiles_df,
            read_archive_listing(documents, "null", "null", "doc_id", "updated_at"),
        ]
    )
