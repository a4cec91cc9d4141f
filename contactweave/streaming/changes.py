"""Streaming jobs for the document store's change feed, which contains late, out-of-order and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.functions.locations import looks_like_array, parse_entries
from contactweave.functions.times import hour_start
from contactweave.operators.grouping import max_row_per_key
from contactweave.operators.history import detect_location_changes, get_located_changes
from contactweave.operators.locations import get_first_entries, location_entries
from contactweave.operators.skew import lookup, skew_join, sample
from contactweave.operators.updates import CHANGE_RECENCY_COLUMNS, with_last_change_id
from contactweave.schema import (
    CHANGES,
    CHANGES_SCHEMA,
    LOCATION_FIELDS,
    RUN_ID,
    TARGET,
    TARGET_NAME,
)
from contactweave.scratch import materialise
from contactweave.sources.catalog import Catalog
from contactweave.streaming.batches import (
    increment_totals,
    process_micro_batches,
    append_new_records,
)


def stream_update_records(
    catalog: Catalog,
    changes: str = CHANGES,
    target: str = TARGET,
    staging: str = "streamed_update_records",
) -> DataFrame:
    """Deduplicate changes, join their location entries to the target on username, and append them to staging."""
    catalog.require_separate([changes, target], [staging, f"{staging}_history"])
    staging_table = catalog.output(staging)
    history = catalog.output(f"{staging}_history")
    feed = (
        _read_change_stream(catalog, changes)
        .filter("change_type != 'delete'")
        .filter(looks_like_array("location"))
    )

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        new_changes = append_new_records(
            history, batch_df, run_id, ["change_id"], "changed_at"
        )
        target_keys = catalog.read(target).select(
            "id", F.col(TARGET_NAME).alias("username")
        )
        records = skew_join(
            target_keys,
            location_entries(new_changes),
            "username",
            right_sample=location_entries(sample(new_changes)),
        )
        staging_table.append(
            records.select(
                "change_id", "entry_index", "id", "changed_at", *LOCATION_FIELDS
            ),
            run_id,
        )

    stream_df = feed.select("change_id", "changed_at", "username", "location")
    return process_micro_batches(
        stream_df, catalog.checkpoint_folder(staging), write_batch, staging_table
    ).drop(RUN_ID)


def stream_locations(
    catalog: Catalog, changes: str = CHANGES, target: str = TARGET
) -> DataFrame:
    """Update the target with each user's latest location. A late-arriving change never overwrites a newer one.

    Streaming state holds one entry per username. Updated rows record the applied change in ``last_change_id``.
    """
    catalog.require_separate([changes], [target])
    target_table = catalog.updatable(target)
    feed = _read_change_stream(catalog, changes).filter(
        "change_type != 'delete' and username is not null"
    )
    entries = get_first_entries(
        feed.select("username", *CHANGE_RECENCY_COLUMNS, "location")
    )
    latest_locations = max_row_per_key(
        entries, "username", CHANGE_RECENCY_COLUMNS
    ).selectExpr(
        f"username as {TARGET_NAME}", *LOCATION_FIELDS, "change_id as last_change_id"
    )

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        # Materialising consumes the whole micro-batch exactly once, which commits the streaming state.
        target_table.patch(materialise(batch_df), TARGET_NAME)

    return with_last_change_id(
        process_micro_batches(
            latest_locations,
            catalog.checkpoint_folder(target),
            write_batch,
            target_table,
        )
    )


def stream_moves(
    catalog: Catalog, changes: str = CHANGES, output: str = "location_moves"
) -> DataFrame:
    """Maintain a table of moves: change events in which a document's location differs from its previous one.

    A late-arriving change can add or invalidate a move, so moves are recomputed for every document in the batch.
    """
    catalog.require_separate([changes], [output, f"{output}_history"])
    output_table = catalog.output(output)
    history = catalog.output(f"{output}_history")

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        new_changes = append_new_records(
            history, batch_df, run_id, ["change_id"], "changed_at"
        )
        if not output_table.exists():
            output_table.replace(detect_location_changes(history.read()))
        elif not new_changes.isEmpty():
            affected_ids = new_changes.select("doc_id").distinct()
            output_table.replace_groups(
                affected_ids,
                detect_location_changes(
                    lookup(history.read(), affected_ids, "doc_id", "left_semi")
                ),
            )

    return process_micro_batches(
        get_located_changes(_read_change_stream(catalog, changes)),
        catalog.checkpoint_folder(output),
        write_batch,
        output_table,
    )


def stream_health(
    catalog: Catalog,
    changes: str = CHANGES,
    output: str = "feed_health",
    late_after_seconds: int = 600,
) -> DataFrame:
    """Maintain hourly counts of deliveries, distinct changes, deletes, late changes and malformed location arrays."""
    catalog.require_separate([changes], [output, f"{output}_history"])
    totals = catalog.output(output)
    history = catalog.output(f"{output}_history")
    deliveries = _read_change_stream(catalog, changes).select(
        "change_id",
        hour_start("changed_at").alias("hour_start"),
        F.expr("change_type = 'delete'").alias("is_delete"),
        F.expr(
            f"received_at > changed_at + interval {late_after_seconds:d} seconds"
        ).alias("is_late"),
        (looks_like_array("location") & parse_entries("location").isNull()).alias(
            "is_bad_array"
        ),
    )

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        delivery_counts = batch_df.selectExpr("hour_start", "1 as delivery_count")
        change_counts = append_new_records(
            history, batch_df, run_id, ["change_id"], "hour_start"
        ).selectExpr(
            "hour_start",
            "1 as change_count",
            "int(is_delete) as delete_count",
            "int(is_late) as late_count",
            "int(is_bad_array) as bad_array_count",
        )
        increment_totals(
            totals,
            delivery_counts.unionByName(change_counts, allowMissingColumns=True),
            run_id,
            "hour_start",
        )

    return process_micro_batches(
        deliveries, catalog.checkpoint_folder(output), write_batch, totals
    ).drop(RUN_ID)


def _read_change_stream(catalog: Catalog, changes: str) -> DataFrame:
    return catalog.source(changes).stream(CHANGES_SCHEMA)
