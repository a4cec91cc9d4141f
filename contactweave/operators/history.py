"""Location history: validity periods per user and location changes per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from contactweave.operators.locations import get_first_entries
from contactweave.operators.skew import (
    CELLS_PER_PARTITION,
    find_hot_keys,
    sample,
    get_shuffle_partitions,
)
from contactweave.operators.updates import CHANGE_RECENCY_COLUMNS
from contactweave.schema import PLACE_FIELDS
from contactweave.scratch import is_broadcastable, materialise, materialise_for_reuse

MOVE_FIELDS = ("city", "country")


def location_periods(documents: DataFrame) -> DataFrame:
    """Build each user's location history as contiguous, non-overlapping periods. The last is open-ended.

    Only the first place in each document is used. Ties on ``updated_at`` go to the highest ``doc_id``.
    """
    dated_documents = documents.select(
        "username", "updated_at", "doc_id", "location"
    ).dropna(subset=["username", "updated_at"])
    snapshots = (
        get_first_entries(dated_documents, PLACE_FIELDS)
        .groupBy("username", "updated_at")
        .agg(F.max_by(F.struct(*PLACE_FIELDS), "doc_id").alias("place"))
    )
    return collapse_consecutive_runs(
        snapshots, "username", F.struct("updated_at"), F.col("place")
    ).selectExpr(
        "username",
        "start.updated_at as valid_from",
        "next.start.updated_at as valid_to",
        "value.*",
        "length as document_count",
    )


def get_located_changes(changes: DataFrame) -> DataFrame:
    """Return the non-delete changes that have a location, each with its first city and country."""
    upserts = changes.filter("change_type != 'delete'").select(
        "change_id", "doc_id", "changed_at", "location"
    )
    return get_first_entries(upserts, MOVE_FIELDS)


def detect_location_changes(located_changes: DataFrame) -> DataFrame:
    """Return changes whose place differs from the document's previous one.

    Expects the deduplicated output of ``get_located_changes``.
    """
    runs = collapse_consecutive_runs(
        located_changes,
        "doc_id",
        F.struct(*CHANGE_RECENCY_COLUMNS),
        F.struct(*MOVE_FIELDS),
    )
    return runs.filter("next is not null").selectExpr(
        "next.start.change_id",
        "doc_id",
        "next.start.changed_at",
        *[f"value.{field} as from_{field}" for field in MOVE_FIELDS],
        *[f"next.value.{field} as to_{field}" for field in MOVE_FIELDS],
    )


def collapse_consecutive_runs(
    df: DataFrame, key: str, order_by: Column, value: Column
) -> DataFrame:
    """Collapse each key's consecutive rows of equal value into runs. ``order_by`` and ``value`` are structs.

    ``order_by`` must be unique within a key. Each run has a ``start``, ``value`` and ``length``, plus the
    start and value of the ``next`` run. A plain window would sort all rows of a hot key in one task, so hot
    keys are split into range buckets. Only a bucket's first and last runs can cross a bucket boundary, and
    those are merged in a second pass.
    """
    df = materialise_for_reuse(
        df.select(key, order_by.alias("start"), value.alias("value"))
    )
    initial_runs = df.selectExpr(
        "*", "1L as length", "if(false, (start, value), null) as next"
    )
    hot_keys = not is_broadcastable(df) and find_hot_keys([key], sample(df))
    if not hot_keys:
        return _merge_runs(initial_runs, [key]).drop("run")

    is_hot = hot_keys.left_pieces() > 1
    bucketed = initial_runs.withColumn(
        "slice",
        F.when(is_hot, _range_bucket_index(df.filter(is_hot), hot_keys.left_rows)),
    )
    local_runs = materialise(_merge_runs(bucketed, [key, "slice"]))
    is_boundary_run = F.expr("slice is not null and (run = 1 or next is null)")
    merged_runs = _merge_runs(local_runs.filter(is_boundary_run), [key])
    return (
        local_runs.filter(~is_boundary_run)
        .drop("slice")
        .unionByName(merged_runs)
        .drop("run")
    )


def _merge_runs(runs: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Merge adjacent runs of equal value. A run whose ``next`` is already set is not extended."""
    window = Window.partitionBy(*partition_by).orderBy("start")
    continues_run = (
        F.lag("value").over(window).eqNullSafe(F.col("value"))
        & F.lag("next").over(window).isNull()
    )
    next_run = F.coalesce("next", F.lead(F.struct("start", "value")).over(window))
    return (
        runs.withColumns({"opens": ~continues_run, "next": next_run})
        .withColumn(
            "run",
            F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*partition_by, "run", "value")
        .agg(
            F.min("start").alias("start"),
            F.sum("length").alias("length"),
            F.max_by("next", "start").alias("next"),
        )
    )


def _range_bucket_index(hot_rows: DataFrame, estimated_count: float) -> Column:
    """Return a row's bucket index: the number of randomly sampled boundaries <= its ``start``, by binary search."""
    target_buckets = CELLS_PER_PARTITION * get_shuffle_partitions(hot_rows)
    sampled_starts = hot_rows.select("start").sample(
        fraction=min(1.0, target_buckets / estimated_count), seed=2
    )
    boundaries_json, boundary_count = sampled_starts.agg(
        F.to_json(F.collect_list("start")), F.count("*")
    ).first()
    boundaries = F.sort_array(
        F.from_json(
            F.lit(boundaries_json), ArrayType(hot_rows.schema["start"].dataType)
        )
    )
    strides = [2**power for power in reversed(range(boundary_count.bit_length() + 1))]

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) <= F.col("start"), index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance_index)
