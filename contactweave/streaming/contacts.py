"""Streaming jobs for address book entries and profile links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.operators.chain import count_matches_per_contact
from contactweave.operators.skew import lookup, skew_join
from contactweave.schema import (
    BRIDGE,
    BRIDGE_SCHEMA,
    CONTACT_ID,
    DOCUMENTS,
    MAPPING,
    MAPPING_SCHEMA,
    PROFILE_ID,
    PROFILES,
    RUN_ID,
)
from contactweave.scratch import materialise_for_reuse
from contactweave.sources.catalog import Catalog
from contactweave.streaming.batches import (
    increment_totals,
    process_micro_batches,
    append_new_records,
    time_range_predicate,
)


def stream_account_matches(
    catalog: Catalog,
    mapping: str = MAPPING,
    bridge: str = BRIDGE,
    profiles: str = PROFILES,
    documents: str = DOCUMENTS,
    output: str = "account_matches",
) -> DataFrame:
    """Maintain running counts of entries, matched entries and matches per account.

    The bridge, profile and document tables are pre-aggregated to a match count per contact at job startup.
    """
    catalog.require_separate([mapping, bridge, profiles, documents], [output])
    totals = catalog.output(output)
    match_counts = materialise_for_reuse(
        count_matches_per_contact(
            catalog.read(bridge), catalog.read(profiles), catalog.read(documents)
        )
    )

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        counts = lookup(batch_df, match_counts, CONTACT_ID).selectExpr(
            "account_id",
            "1 as mapping_count",
            "int(matches > 0) as matched_count",
            "matches as match_count",
        )
        increment_totals(totals, counts, run_id, "account_id")

    entries = (
        catalog.source(mapping).stream(MAPPING_SCHEMA).select("account_id", CONTACT_ID)
    )
    return process_micro_batches(
        entries, catalog.checkpoint_folder(output), write_batch, totals
    ).drop(RUN_ID)


def stream_new_links(
    catalog: Catalog,
    mapping: str = MAPPING,
    bridge: str = BRIDGE,
    output: str = "link_arrivals",
    max_days: int = 7,
) -> DataFrame:
    """Append entry-link pairs that share a contact and were created at most ``max_days`` apart.

    A pair is emitted in the micro-batch in which its second record arrives, no matter how late.
    """
    catalog.require_separate([mapping, bridge], [output, f"{output}_history"])
    output_table = catalog.output(output)
    history = catalog.output(f"{output}_history")
    entries = catalog.source(mapping).stream(MAPPING_SCHEMA)
    links = catalog.source(bridge).stream(BRIDGE_SCHEMA)
    events = (
        entries.selectExpr(
            "true as is_entry", CONTACT_ID, "id", "created_at as made_at"
        )
        .union(links.selectExpr("false", CONTACT_ID, PROFILE_ID, "linked_at"))
        .dropna()
    )

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        new_events = append_new_records(
            history, batch_df, run_id, batch_df.columns, "made_at"
        )
        candidates = history.read().filter(
            time_range_predicate("made_at", new_events, "made_at", f"{max_days:d} days")
        )
        pairs = _join_within_time_window(
            candidates.withColumn("is_new", F.col(RUN_ID) == run_id), max_days
        )
        output_table.append(pairs, run_id)

    return process_micro_batches(
        events, catalog.checkpoint_folder(output), write_batch, output_table
    ).drop(RUN_ID)


def _join_within_time_window(events: DataFrame, max_days: int) -> DataFrame:
    """Join each contact's entries and links within ``max_days``, keeping pairs where at least one side is new.

    Adding a time bucket to the join key avoids comparing a high-volume contact's entries with all of its links.
    """
    max_gap = F.expr(f"interval {max_days:d} days")

    def to_time_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_date(timestamp.cast("date")) / max(2 * max_days, 1))

    event_time = F.col("made_at")
    entries = events.filter("is_entry").withColumn("period", to_time_bucket(event_time))
    links = events.filter("not is_entry").withColumn(
        "period",
        F.explode(
            F.sequence(
                to_time_bucket(event_time - max_gap),
                to_time_bucket(event_time + max_gap),
            )
        ),
    )
    pairs = skew_join(
        entries.selectExpr(
            CONTACT_ID,
            "period",
            "id as mapping_id",
            "made_at as created_at",
            "is_new as new_entry",
        ),
        links.selectExpr(
            CONTACT_ID,
            "period",
            f"id as {PROFILE_ID}",
            "made_at as linked_at",
            "is_new as new_link",
        ),
        [CONTACT_ID, "period"],
    )
    is_within_window = F.col("linked_at").between(
        F.col("created_at") - max_gap, F.col("created_at") + max_gap
    )
    return (
        pairs.filter(is_within_window)
        .filter("new_entry or new_link")
        .select("mapping_id", PROFILE_ID, "linked_at", CONTACT_ID, "created_at")
    )
