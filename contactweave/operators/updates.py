"""Keyed updates and merges, implemented as pure DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.locations import any_not_null
from contactweave.functions.names import name_key
from contactweave.functions.ordering import nulls_last
from contactweave.operators.columns import named
from contactweave.operators.grouping import max_row_per_key, min_row_per_key
from contactweave.operators.locations import current_entries, with_name_key
from contactweave.operators.skew import lookup
from contactweave.schema import LOCATION_FIELDS, NAME_KEY, TARGET_NAME

CHANGE_RECENCY_COLUMNS = ("changed_at", "change_id")


def apply_updates(rows: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite matching rows with values from ``updates``, including nulls. Update keys must be unique.

    No rows are inserted or deleted. Columns found only in ``updates`` are added, and are null in unmatched rows.
    """
    columns = [name for name in updates.columns if name != key]
    joined = lookup(
        rows, updates.select(key, F.struct(*map(named, columns)).alias("_update")), key
    )
    return joined.select(
        *[
            _updated_value(name) if name in columns else named(name)
            for name in rows.columns
        ],
        *[
            F.col("_update")[name].alias(name)
            for name in columns
            if name not in rows.columns
        ],
    )


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise ``ValueError`` on duplicate non-null keys, which would make a keyed update non-deterministic."""
    duplicate = rows.dropna(subset=key).groupBy(key).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"{duplicate['count']} rows have the {key} {duplicate[key]!r}; at most one may."
        )


def build_location_updates(
    target: DataFrame, documents: DataFrame, blank_missing: bool = False
) -> DataFrame:
    """Return one row of location fields for each target user name that has a current entry.

    With ``blank_missing``, unmatched names get a row of nulls, which clears their stored location.
    """
    usernames = target.select(TARGET_NAME).dropna().distinct()
    return usernames.join(
        _current_locations(documents), TARGET_NAME, "left" if blank_missing else "inner"
    )


def deduplicate_staged_rows(staged: DataFrame) -> DataFrame:
    """Keep the first staged row per user name, ordered by the location fields with nulls last."""
    rows = staged.select(TARGET_NAME, *LOCATION_FIELDS).dropna(subset=TARGET_NAME)
    return min_row_per_key(rows, TARGET_NAME, [nulls_last(*LOCATION_FIELDS)])


def find_changed_locations(target: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the id and the user's current entry for each target row whose stored location differs from it."""
    stored = target.select(
        "id",
        F.col(TARGET_NAME).alias("username"),
        F.struct(*LOCATION_FIELDS).alias("stored"),
    )
    return (
        lookup(stored, current_entries(documents), "username", "inner")
        .filter(F.col("stored") != F.struct(*LOCATION_FIELDS))
        .select("id", *LOCATION_FIELDS, "doc_id", "updated_at")
    )


def planned_changes(
    target: DataFrame, documents: DataFrame, blank_missing: bool = False
) -> DataFrame:
    """Return one row per stored value that applying ``build_location_updates`` would fill, replace or clear."""
    stored = target.select(
        "id", TARGET_NAME, F.struct(*LOCATION_FIELDS).alias("stored")
    ).dropna(subset=TARGET_NAME)
    joined = lookup(
        stored,
        _current_locations(documents),
        TARGET_NAME,
        "left" if blank_missing else "inner",
    )
    field_diffs = [
        F.expr(
            f"struct('{field}' as column_name, stored.{field} as old_value, {field} as new_value)"
        )
        for field in LOCATION_FIELDS
    ]
    effect = (
        F.when(F.isnull("old_value"), "filled")
        .when(F.isnull("new_value"), "blanked")
        .otherwise("replaced")
    )
    return (
        joined.select("id", F.inline(F.array(*field_diffs)))
        .filter("old_value is distinct from new_value")
        .withColumn("effect", effect)
    )


def build_revisions(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Match updates by user name and return the id and the ``old_`` and ``new_`` location of each changed row."""
    old = target.selectExpr(
        "id", TARGET_NAME, *[f"{field} as old_{field}" for field in LOCATION_FIELDS]
    )
    new = updates.selectExpr(
        TARGET_NAME, *[f"{field} as new_{field}" for field in LOCATION_FIELDS]
    )
    return (
        lookup(old, new, TARGET_NAME, "inner")
        .filter(_location_struct("old_") != _location_struct("new_"))
        .drop(TARGET_NAME)
    )


def build_rollback_updates(target: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the location after rollback and the ``outcome`` for each row from ``build_revisions``.

    The outcome is ``restored``, or ``kept`` if the row has since changed to a third location, which a rollback
    must not overwrite. Rows deleted from the target are not reinserted.
    """
    can_restore = (_location_struct() == _location_struct("new_")) | (
        _location_struct() == _location_struct("old_")
    )
    return (
        target.select("id", *LOCATION_FIELDS)
        .join(revisions, "id")
        .select(
            "id",
            *[
                F.when(can_restore, F.col(f"old_{field}"))
                .otherwise(F.col(field))
                .alias(field)
                for field in LOCATION_FIELDS
            ],
            F.when(can_restore, "restored").otherwise("kept").alias("outcome"),
        )
    )


def flag_changed(
    after: DataFrame, before: DataFrame, fields: Sequence[str] = LOCATION_FIELDS
) -> DataFrame:
    """Add a ``changed`` flag that is true if any of ``fields`` differs from the ``before`` row with the same id."""
    previous = before.select("id", F.struct(*fields).alias("_before"))
    return (
        after.join(previous, "id")
        .withColumn("changed", F.col("_before") != F.struct(*fields))
        .drop("_before")
    )


def backfill_missing_locations(target: DataFrame, documents: DataFrame) -> DataFrame:
    """Fill target rows that have no location from the user's current entry, matching names case-insensitively."""
    has_location = any_not_null(LOCATION_FIELDS)
    to_backfill = target.filter(~has_location).withColumn(
        NAME_KEY, name_key(TARGET_NAME)
    )
    current = current_entries(with_name_key(documents), NAME_KEY).select(
        NAME_KEY, *LOCATION_FIELDS
    )
    return target.filter(has_location).unionByName(
        apply_updates(to_backfill, current, NAME_KEY).drop(NAME_KEY)
    )


def select_rows_to_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows with a new id (``outcome`` is inserted) or a newer timestamp (updated).

    Incoming columns absent from ``stored`` are dropped. A null timestamp is treated as older than any other.
    """
    stored_timestamps = stored.select("id", F.struct("updated_at").alias("_stored"))
    outcome = F.when(F.isnull("_stored"), "inserted").when(
        F.struct("updated_at") > F.col("_stored"), "updated"
    )
    common_columns = [name for name in stored.columns if name in incoming.columns]
    return (
        incoming.join(stored_timestamps, "id", "left")
        .select(*common_columns, outcome.alias("outcome"))
        .dropna(subset="outcome")
    )


def upsert_by_key(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` on a unique key, preserving columns absent from ``incoming``."""
    columns = [name for name in incoming.columns if name != key]
    merged = stored.join(
        incoming.select(key, F.struct(*map(named, columns)).alias("_update")),
        key,
        "full",
    )
    return merged.select(
        *[
            _updated_value(name) if name in columns else named(name)
            for name in stored.columns
        ]
    )


def replace_groups(
    stored: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Replace stored rows matching ``keys``, a single column of distinct values. Matching is null-safe."""
    group_key = F.struct(*keys.columns).alias("_group")
    unchanged = lookup(
        stored.select("*", group_key), keys.select(group_key), "_group", "left_anti"
    )
    return unchanged.drop("_group").unionByName(replacements)


def with_last_change_id(rows: DataFrame) -> DataFrame:
    """Add a null ``last_change_id`` column if missing. Tables lack it until their first change is applied."""
    return (
        rows
        if "last_change_id" in rows.columns
        else rows.selectExpr("*", "bigint(null) as last_change_id")
    )


def apply_change_feed(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change to each document, unless the stored document is newer.

    A delete removes the document. Any other change sets its user name, location and timestamp, and records
    the change id in ``last_change_id``. Fields absent from the feed are preserved.
    """
    documents = with_last_change_id(documents)
    feed = changes.select(
        "doc_id", "change_type", "username", "location", *CHANGE_RECENCY_COLUMNS
    )
    latest_changes = max_row_per_key(feed, "doc_id", CHANGE_RECENCY_COLUMNS).selectExpr(
        "doc_id",
        "change_type = 'delete' as _deletes",
        "struct(username, location, changed_at as updated_at, change_id as last_change_id) as _change",
    )
    should_apply = F.expr(
        "_change is not null and (_change.updated_at, _change.last_change_id) >= (updated_at, last_change_id)"
    )
    updated_columns = {
        name: F.when(should_apply, F.col("_change")[name]).otherwise(F.col(name))
        for name in latest_changes.schema["_change"].dataType.names
    }
    merged = documents.join(latest_changes, "doc_id", "full").filter(
        ~(should_apply & F.col("_deletes"))
    )
    return merged.withColumns(updated_columns).select(*map(named, documents.columns))


def _updated_value(name: str) -> Column:
    """Return the field from ``_update``, even if null, or the existing value if the struct itself is null."""
    return (
        F.when(F.isnotnull("_update"), F.col("_update")[name])
        .otherwise(named(name))
        .alias(name)
    )


def _location_struct(prefix: str = "") -> Column:
    """Wrap the location columns in a struct for null-safe comparison."""
    return F.struct(*[F.col(prefix + field).alias(field) for field in LOCATION_FIELDS])


def _current_locations(documents: DataFrame) -> DataFrame:
    return current_entries(documents).select(
        F.col("username").alias(TARGET_NAME), *LOCATION_FIELDS
    )
