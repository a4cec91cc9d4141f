"""Location sync with rollback, for recovering values that were overwritten or cleared by mistake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.operators import updates
from contactweave.schema import DOCUMENTS, LOCATION_FIELDS, TARGET
from contactweave.scratch import materialise
from contactweave.sources.catalog import Catalog

JOURNAL = "location_journal"


def sync_with_journal(
    catalog: Catalog,
    run_id: str,
    target: str = TARGET,
    documents: str = DOCUMENTS,
    journal: str = JOURNAL,
    blank_missing: bool = False,
) -> DataFrame:
    """Sync locations like ``sync_locations``, journalling old and new values first, and return those revisions.

    Updates are applied from the journal, so a restarted run completes the changes it already recorded.
    """
    catalog.require_separate([documents], [journal, target])
    target_table = catalog.updatable(target)
    journal_table = catalog.output(journal)
    if not journal_table.holds_run(run_id):
        target_df = target_table.read()
        updates_df = updates.build_location_updates(
            target_df, catalog.read(documents), blank_missing
        )
        journal_table.append(updates.build_revisions(target_df, updates_df), run_id)
    revisions_df = journal_table.read_run(run_id)
    target_table.update(
        revisions_df.select(
            "id", *[F.col(f"new_{field}").alias(field) for field in LOCATION_FIELDS]
        ),
        "id",
    )
    return revisions_df


def undo_sync(
    catalog: Catalog, run_id: str, target: str = TARGET, journal: str = JOURNAL
) -> DataFrame:
    """Roll back a journalled sync's location updates, skipping rows that have changed since."""
    catalog.require_separate([], [journal, target])
    journal_table = catalog.output(journal)
    if not journal_table.holds_run(run_id):
        raise ValueError(f"{journal} holds no changes of a run {run_id!r}.")
    target_table = catalog.updatable(target)
    rollback_df = materialise(
        updates.build_rollback_updates(
            target_table.read(), journal_table.read_run(run_id)
        )
    )
    target_table.update(
        rollback_df.filter("outcome = 'restored'").drop("outcome"), "id"
    )
    return rollback_df
