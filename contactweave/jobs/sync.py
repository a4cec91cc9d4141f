"""Jobs that sync the target table's location columns from the documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.functions.times import parse_timestamp_ntz
from contactweave.jobs.profiling import print_table_summaries
from contactweave.operators import updates
from contactweave.operators.export_lines import (
    get_accepted_documents,
    validate_lines,
    get_rejected_lines,
)
from contactweave.operators.locations import current_entries
from contactweave.schema import (
    DOCUMENTS,
    EXPORT,
    LOCATION_FIELDS,
    STAGING,
    TARGET,
    TARGET_NAME,
)
from contactweave.scratch import materialise_for_reuse
from contactweave.sources.catalog import Catalog
from contactweave.sources.table import Table


def sync_locations(
    catalog: Catalog,
    target: str = TARGET,
    documents: str = DOCUMENTS,
    staging: str = "location_staging",
    blank_missing: bool = False,
) -> DataFrame:
    """Stage the current location for each username, then update and return the target table.

    Profiles with no location in their documents keep their existing values, unless ``blank_missing`` clears them.
    """
    catalog.require_separate([documents], [staging, target])
    target_table = catalog.updatable(target)
    source_dfs = catalog.read_all([target, documents])
    print_table_summaries(source_dfs)
    updates_df = updates.build_location_updates(
        source_dfs[target], source_dfs[documents], blank_missing
    )
    return _update_through_staging(target_table, catalog.output(staging), updates_df)


def apply_staging(
    catalog: Catalog, target: str = TARGET, staging: str = STAGING
) -> DataFrame:
    """Apply deduplicated staged rows to the target, leaving the staging table unchanged."""
    catalog.require_separate([staging], [target])
    target_table = catalog.updatable(target)
    target_table.update(
        updates.deduplicate_staged_rows(catalog.read(staging)), TARGET_NAME
    )
    return target_table.read()


def backfill_locations(
    catalog: Catalog, target: str = TARGET, documents: str = DOCUMENTS
) -> DataFrame:
    """Backfill locations that are entirely missing and overwrite the target with the result."""
    catalog.require_separate([documents], [target])
    target_table = catalog.updatable(target)
    target_table.replace(
        updates.backfill_missing_locations(target_table.read(), catalog.read(documents))
    )
    return target_table.read()


def sync_recent_documents(
    catalog: Catalog,
    since: str,
    target: str = TARGET,
    documents: str = DOCUMENTS,
    staging: str = "recent_location_changes",
    mark: str = "location_sync_mark",
) -> DataFrame:
    """Incrementally sync documents updated after the stored watermark and return the applied changes.

    ``since`` is the initial watermark, used when none is stored. The new watermark is captured before the documents
    are read, so concurrent writes are not skipped, and is committed only after the update.
    """
    catalog.require_separate([documents], [staging, mark, target])
    target_table = catalog.updatable(target)
    staging_table = catalog.output(staging)
    watermark_table = catalog.output(mark)
    old_watermark = (
        _get_max_updated_at(watermark_table.read())
        if watermark_table.exists()
        else since
    )
    recent_df = catalog.read(documents).filter(
        F.col("updated_at") > parse_timestamp_ntz(old_watermark)
    )
    new_watermark = parse_timestamp_ntz(_get_max_updated_at(recent_df) or old_watermark)

    staging_table.replace(
        updates.find_changed_locations(
            target_table.read(), recent_df.filter(F.col("updated_at") <= new_watermark)
        )
    )
    changes_df = staging_table.read()
    if not changes_df.isEmpty():
        target_table.update(changes_df.select("id", *LOCATION_FIELDS), "id")
    watermark_table.replace(
        catalog.spark.range(1, numPartitions=1).select(
            new_watermark.alias("updated_at")
        )
    )
    return changes_df


def sync_export(
    catalog: Catalog,
    export: str = EXPORT,
    target: str = TARGET,
    staging: str = "export_staging",
    quarantine: str = "rejected_lines",
) -> DataFrame:
    """Quarantine invalid export lines, sync locations from the valid ones and return the target table.

    Each updated row records the source line of its location in ``source_line_id``.
    """
    catalog.require_separate([export], [staging, quarantine, target])
    validated_df = materialise_for_reuse(validate_lines(catalog.read(export)))
    catalog.output(quarantine).replace(get_rejected_lines(validated_df))
    updates_df = current_entries(
        get_accepted_documents(validated_df), newest=("updated_at", "line_id")
    ).selectExpr(
        f"username as {TARGET_NAME}", *LOCATION_FIELDS, "line_id as source_line_id"
    )
    return _update_through_staging(
        catalog.updatable(target), catalog.output(staging), updates_df
    )


def _update_through_staging(
    target: Table, staging: Table, updates_df: DataFrame
) -> DataFrame:
    """Update the target through staging, which is overwritten so that rows from earlier runs are not reapplied."""
    staging.replace(updates_df)
    staged_df = staging.read()
    updates.require_unique(staged_df, TARGET_NAME)
    target.update(staged_df, TARGET_NAME)
    return target.read()


def _get_max_updated_at(df: DataFrame) -> str | None:
    """Return the maximum ``updated_at`` as a string to avoid time zone conversion."""
    return df.agg(F.max("updated_at").cast("string")).first()[0]
