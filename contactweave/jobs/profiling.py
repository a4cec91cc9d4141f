"""Jobs that profile the source tables and quarantine unparseable records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.operators import sketches
from contactweave.operators.locations import (
    UNPARSEABLE_SHAPES,
    located_documents,
    count_by_shape,
    with_location_shape,
)
from contactweave.operators.profiling import describe_columns, describe_tables
from contactweave.schema import (
    ALT_PROFILES,
    BRIDGE,
    CONTACT_ID,
    DOCUMENTS,
    MAPPING,
    PROFILE_ID,
    PROFILES,
    TARGET,
    TARGET_NAME,
)
from contactweave.scratch import materialise
from contactweave.sources.catalog import Catalog

SOURCES = (MAPPING, BRIDGE, PROFILES, ALT_PROFILES, TARGET, DOCUMENTS)

# Key columns, as "table.column". Foreign key values can repeat any number of times.
FOREIGN_KEYS = (
    f"{MAPPING}.{CONTACT_ID}",
    f"{BRIDGE}.{PROFILE_ID}",
    f"{TARGET}.{TARGET_NAME}",
    f"{DOCUMENTS}.username",
)
JOIN_KEYS = (*FOREIGN_KEYS, f"{BRIDGE}.{CONTACT_ID}", f"{PROFILES}.username")
NAME_KEYS = (
    f"{DOCUMENTS}.username",
    f"{ALT_PROFILES}.username",
    f"{TARGET}.{TARGET_NAME}",
    f"{PROFILES}.username",
)


def print_table_summaries(tables: Mapping[str, DataFrame]) -> None:
    """Print each table's row count and columns."""
    describe_tables(tables).show(len(tables), truncate=False)


def show_all(df: DataFrame) -> None:
    """Print every row without truncation, fetching one partition at a time."""
    print(*df.columns, sep=" | ")
    for row in df.toLocalIterator():
        print(*["NULL" if value is None else value for value in row], sep=" | ")


def profile_sources(
    catalog: Catalog, sources: Sequence[str] = SOURCES, documents: str = DOCUMENTS
) -> DataFrame:
    """Count the rows and list the columns of each source, and of the documents that have a location."""
    source_dfs = catalog.read_all(sources)
    if documents in source_dfs:
        source_dfs["located_documents"] = located_documents(source_dfs[documents])
    return describe_tables(source_dfs)


def profile_columns(catalog: Catalog, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Count the nulls, distinct values and empty strings in every column of each source."""
    return describe_columns(catalog.read_all(sources))


def validate_locations(
    catalog: Catalog,
    documents: str = DOCUMENTS,
    quarantine: str = "unreadable_locations",
) -> DataFrame:
    """Count documents by location format and quarantine locations with malformed or unsupported JSON."""
    catalog.require_separate([documents], [quarantine])
    quarantine_record = F.when(
        F.col("shape").isin(*UNPARSEABLE_SHAPES),
        F.struct("doc_id", "shape", "location"),
    )
    classified_df = materialise(
        with_location_shape(catalog.read(documents)).select(
            "shape", "entry_count", quarantine_record.alias("bad")
        )
    )
    catalog.output(quarantine).replace(
        classified_df.filter("bad is not null").select("bad.*")
    )
    return count_by_shape(classified_df)


def estimate_distinct_keys(
    catalog: Catalog, keys: Sequence[str] = JOIN_KEYS
) -> DataFrame:
    """Estimate the distinct count of each ``table.column``."""
    return sketches.distinct_keys(_load_key_columns(catalog, keys))


def find_frequent_keys(
    catalog: Catalog, keys: Sequence[str] = FOREIGN_KEYS, min_share: float = 0.0045
) -> DataFrame:
    """Find the values of each ``table.column`` that are frequent enough to cause join skew."""
    return sketches.frequent_keys(_load_key_columns(catalog, keys), min_share)


def estimate_name_overlap(
    catalog: Catalog, keys: Sequence[str] = NAME_KEYS
) -> DataFrame:
    """Estimate the number of usernames shared by each pair of tables, given one ``table.column`` per table."""
    return sketches.estimate_key_overlap(
        {
            key.partition(".")[0]: df
            for key, df in _load_key_columns(catalog, keys).items()
        }
    )


def _load_key_columns(catalog: Catalog, keys: Sequence[str]) -> dict[str, DataFrame]:
    key_parts = {key: key.split(".", 1) for key in keys}
    source_dfs = catalog.read_all({table for table, _ in key_parts.values()})
    return {
        key: sketches.select_normalised_key(source_dfs[table], column)
        for key, (table, column) in key_parts.items()
    }
