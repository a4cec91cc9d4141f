"""Micro-batch processing with idempotent writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.times import parse_timestamp_ntz
from contactweave.schema import RUN_ID
from contactweave.scratch import materialise, scratch_scope
from contactweave.sources.table import Table

# Processing-time trigger interval, such as "5 minutes". When set, streams keep running and poll for new files.
INTERVAL_SETTING = "spark.contactweave.stream.interval"

BatchWriter = Callable[[DataFrame, str], None]


def process_micro_batches(
    stream_df: DataFrame, checkpoint_dir: str, batch_writer: BatchWriter, output: Table
) -> DataFrame:
    """Call ``batch_writer(batch_df, run_id)`` for each micro-batch since the checkpoint, then read ``output``.

    A micro-batch that is replayed after a restart has the same rows and run ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_writer(batch_df, f"{query_id}-{batch_id}")

    interval = stream_df.sparkSession.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream_writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    stream_writer.start(checkpointLocation=checkpoint_dir).awaitTermination()
    if not output.exists():
        batch_writer(
            stream_df.sparkSession.createDataFrame([], stream_df.schema),
            "nothing-arrived",
        )
    return output.read()


def append_new_records(
    history: Table, rows: DataFrame, run_id: str, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Deduplicate ``rows``, append those whose key is not in ``history``, and return this run's rows.

    Rows sharing a key are assumed to be exact duplicates, so only history within their time range is scanned.
    """
    if not history.holds_run(run_id):
        new_rows = rows.distinct()
        if history.exists():
            new_rows = new_rows.join(
                history.read().filter(time_range_predicate(time_col, rows, time_col)),
                list(key_cols),
                "left_anti",
            )
        history.append(new_rows.select(rows.columns), run_id)
    return history.read_run(run_id)


def time_range_predicate(
    filter_col: str, rows: DataFrame, time_col: str, margin: str = "0 seconds"
) -> Column:
    """Build a predicate limiting ``filter_col`` to the time range of ``rows`` +/- ``margin``, for file skipping."""
    min_time, max_time = rows.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    padding = F.expr(f"interval {margin}")
    return F.col(filter_col).between(
        parse_timestamp_ntz(min_time) - padding, parse_timestamp_ntz(max_time) + padding
    )


def increment_totals(totals: Table, counts: DataFrame, run_id: str, key: str) -> None:
    """Add the non-key columns of ``counts`` to the running totals per key, unless this run was already applied."""

    def sum_by_key(rows: DataFrame) -> DataFrame:
        sum_exprs = [
            F.expr(f"nvl(sum({name}), 0) as {name}")
            for name in counts.columns
            if name != key
        ]
        return rows.groupBy(key).agg(*sum_exprs).withColumn(RUN_ID, F.lit(run_id))

    if not totals.exists():
        totals.replace(sum_by_key(counts))
    elif (current_totals := totals.read()).filter(F.col(RUN_ID) == run_id).isEmpty():
        increments = materialise(sum_by_key(counts))
        matched_totals = current_totals.join(
            increments, current_totals[key].eqNullSafe(increments[key]), "left_semi"
        )
        totals.replace_groups(
            increments.select(key), sum_by_key(increments.unionByName(matched_totals))
        )
