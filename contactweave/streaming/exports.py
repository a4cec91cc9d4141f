"""Streaming ingestion of document store export files."""

from pyspark.sql import DataFrame

from contactweave.operators.export_lines import (
    get_accepted_documents,
    validate_lines,
    get_rejected_lines,
)
from contactweave.operators.locations import location_entries
from contactweave.schema import EXPORT, EXPORT_SCHEMA, LOCATION_FIELDS, RUN_ID
from contactweave.scratch import materialise_for_reuse
from contactweave.sources.catalog import Catalog
from contactweave.streaming.batches import process_micro_batches


def stream_export(
    catalog: Catalog,
    export: str = EXPORT,
    output: str = "export_locations",
    quarantine: str = "rejected_stream_lines",
) -> DataFrame:
    """Append location entries from valid lines to the output and quarantine invalid lines, exactly once."""
    catalog.require_separate([export], [output, quarantine])
    output_table = catalog.output(output)
    quarantine_table = catalog.output(quarantine)

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        validated_df = materialise_for_reuse(validate_lines(batch_df))
        quarantine_table.append(get_rejected_lines(validated_df), run_id)
        entries = location_entries(get_accepted_documents(validated_df))
        output_table.append(
            entries.select(
                "line_id", "entry_index", "doc_id", "username", *LOCATION_FIELDS
            ),
            run_id,
        )

    lines = catalog.source(export).stream(EXPORT_SCHEMA)
    return process_micro_batches(
        lines, catalog.checkpoint_folder(output), write_batch, output_table
    ).drop(RUN_ID)
