"""Jobs that match the relational tables to the documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from contactweave.jobs.profiling import print_table_summaries
from contactweave.jobs.transfers import load_documents
from contactweave.operators import chain
from contactweave.operators.columns import prefix_columns
from contactweave.operators.locations import located_documents
from contactweave.operators.matching import match_on_id, match_profiles
from contactweave.schema import (
    ALT_PROFILES,
    BRIDGE,
    CONTACT_ID,
    DOCUMENTS,
    MAPPING,
    PROFILE_ID,
    PROFILES,
    TARGET,
)
from contactweave.sources.catalog import Catalog
from contactweave.sources.documents import JSON_LINES


def count_matches(
    catalog: Catalog,
    mapping: str = MAPPING,
    bridge: str = BRIDGE,
    profiles: str = PROFILES,
    alt_profiles: str = ALT_PROFILES,
    documents: str = DOCUMENTS,
    preview_rows: int = 10,
) -> DataFrame:
    """Summarise the sources, preview linked contacts and documents, and count the join chain's matches.

    Only the data needed for the count is copied from a database or collection. Full rows are queried only for previews.
    """
    source_dfs = catalog.read_all([mapping, bridge, profiles, alt_profiles])
    located_df = located_documents(catalog.read(documents))
    chain.validate_chain_keys(
        source_dfs[mapping], source_dfs[bridge], source_dfs[profiles], located_df
    )
    join_key_dfs = (
        catalog.fetch(
            mapping, lambda df: df.select("id", CONTACT_ID).dropna(subset=CONTACT_ID)
        ),
        catalog.fetch(bridge, chain.link_ends),
        catalog.fetch(profiles, lambda df: df.select("id", "username")),
    )
    user_locations_df = catalog.fetch(
        documents,
        lambda df: df.select("username", "location").filter("location is not null"),
    )

    print_table_summaries({**source_dfs, "located_documents": located_df})
    preview_links = chain.first_linked_contacts(*join_key_dfs, preview_rows).collect()
    lookup_dfs = (
        catalog.source(name).look_up() for name in (mapping, bridge, profiles)
    )
    chain.fetch_full_link_rows(preview_links, *lookup_dfs).show(preview_rows)
    prefix_columns(located_df, chain.DOCUMENT_PREFIX).show(preview_rows)
    return chain.match_count(*join_key_dfs, user_locations_df)


def match_collection(
    catalog: Catalog,
    address: str,
    format: str = JSON_LINES,
    mapping: str = MAPPING,
    bridge: str = BRIDGE,
    profiles: str = PROFILES,
    output: str = "collection_matches",
    quarantine: str = "rejected_lines",
) -> DataFrame:
    """Join the contact tables to the collection at ``address`` and publish the matches with all source columns."""
    catalog.require_separate([mapping, bridge, profiles], [output, quarantine])
    documents_df = load_documents(catalog, address, format, quarantine, all_fields=True)
    chain.validate_chain_keys(
        *map(catalog.read, (mapping, bridge, profiles)), documents_df
    )
    source_dfs = {name: catalog.fetch(name) for name in (mapping, bridge, profiles)}
    print_table_summaries({**source_dfs, "collection": documents_df})
    output_table = catalog.output(output)
    output_table.replace(
        chain.build_wide_matches(
            source_dfs[mapping], source_dfs[bridge], source_dfs[profiles], documents_df
        )
    )
    return output_table.read()


def publish_matches(
    catalog: Catalog,
    mapping: str = MAPPING,
    documents: str = DOCUMENTS,
    target: str = TARGET,
    output: str = "matched_data",
) -> DataFrame:
    """Join the three sources on id, publish the matches with all columns, and return the output table."""
    catalog.require_separate([mapping, documents, target], [output])
    source_dfs = {name: catalog.fetch(name) for name in (mapping, documents, target)}
    matched_df = match_on_id(
        source_dfs[mapping], source_dfs[documents], source_dfs[target]
    )
    print_table_summaries(source_dfs)
    output_table = catalog.output(output)
    output_table.replace(matched_df)
    return output_table.read()


def match_profile_tables(
    catalog: Catalog,
    sources: Sequence[str] = (PROFILES, ALT_PROFILES),
    documents: str = DOCUMENTS,
) -> DataFrame:
    """Match profiles from multiple tables by username to documents that have a location."""
    return match_profiles(catalog.read_all(sources), catalog.read(documents))
