"""File-based tables on any file system that Spark supports."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contactweave.folders import Folder
from contactweave.operators.grouping import max_row_per_key
from contactweave.operators.skew import lookup
from contactweave.operators.updates import apply_updates, replace_groups
from contactweave.schema import RUN_ID
from contactweave.sources.table import Source, Table, require_safe_identifier

# Approximate micro-batch size when a stream is processing a backlog.
BYTES_PER_BATCH = 256 * 2**30

_FULL, _PATCH, _GROUPS = "full", "patch", "groups"
# Delta metadata columns: the version number, and a flag for marker rows that only record that a group was replaced.
_VERSION, _IS_MARK = "_version", "_is_mark"
_SUCCESS = "_SUCCESS"
_log = logging.getLogger(__name__)


class FileSource(Source):
    """A read-only source backed by an externally managed file or directory."""

    is_cheap_to_reread = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._path = self._folder.uri
        self._format = format
        self._options = dict(options or {})

    @property
    def address(self) -> str:
        return self._path

    def read(self) -> DataFrame:
        self._require_present()
        return self._spark.read.load(self._path, self._format, **self._options)

    def stream(self, schema: str) -> DataFrame:
        self._require_present()
        rate_limit = (
            {}
            if "maxFilesPerTrigger" in self._options
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        # Spark can only stream from a single file through a glob, so build one that matches exactly this path.
        glob_pattern = f"{self._path[:-1]}[{self._path[-1]}]"
        return self._spark.readStream.load(
            glob_pattern, self._format, schema, **rate_limit | self._options
        )

    def _require_present(self) -> None:
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no table at {self._path}.")


class FolderTable(Table):
    """A table managed by this library and stored in versioned directories: ``000001-full``, ``000002-run-<id>``, ...

    Spark's overwrite mode deletes existing files first, which loses data if the table is derived from itself
    or the job fails. Instead, each write goes to a new directory and is committed by Spark's ``_SUCCESS``
    marker. The table consists of the latest full snapshot and any runs appended after it.

    Streaming changes are stored as delta directories, ``-patch-<key>`` or ``-groups-<key>``, and merged on read
    until the table is replaced or compacted. Each micro-batch therefore writes only its own changes.
    """

    is_cheap_to_reread = True

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._path = self._folder.uri
        self._own_versions: list[str] = []
        self._last_write: dict[str, StructType] = {}

    @property
    def address(self) -> str:
        return self._path

    def exists(self) -> bool:
        return bool(self._live_parts())

    def current_folders(self) -> list[str]:
        """Return the current data directories for external readers. Streaming tables must be compacted first."""
        return [f"{self._path}/{part}" for part in self._live_parts()]

    def read(self) -> DataFrame:
        parts = self._live_parts()
        if not parts:
            raise FileNotFoundError(f"Nothing has been written to {self._path} yet.")
        merged_df = None
        for (change_type, key), part_group in groupby(parts, _parse_change_spec):
            group_df = self._load([f"{self._path}/{part}" for part in part_group])
            merged_df = (
                group_df
                if merged_df is None
                else _apply_changes(merged_df, group_df, change_type, key)
            )
        return merged_df

    def patch(self, updates: DataFrame, key: str) -> None:
        self._write_change(updates, _PATCH, key)

    def replace_groups(self, keys: DataFrame, rows: DataFrame) -> None:
        markers = keys.withColumn(_IS_MARK, F.lit(True))
        self._write_change(
            rows.unionByName(markers, allowMissingColumns=True), _GROUPS, *keys.columns
        )

    def replace(self, rows: DataFrame) -> None:
        self._own_versions.append(self._write(rows, _FULL))
        # Streams replace the table every micro-batch, so prune old versions. Keep the previous one, as it may be in use.
        while len(self._own_versions) > 2:
            Folder(self._spark, self._own_versions.pop(0)).remove()

    def holds_run(self, run_id: str) -> bool:
        labels = [_parse_part_label(part) for part in self._live_parts()]
        if f"run-{run_id}" in labels:
            return True
        # If the table was rewritten from its own data, earlier runs are in the full snapshot.
        return (
            _FULL in labels
            and RUN_ID in self.read().columns
            and not self.read_run(run_id).isEmpty()
        )

    def read_run(self, run_id: str) -> DataFrame:
        run_path = self._folder_of_run(run_id)
        return (
            self._load([run_path]).drop(RUN_ID)
            if run_path
            else super().read_run(run_id)
        )

    def _add_run(self, rows: DataFrame, run_id: str) -> None:
        self._write(rows, f"run-{run_id}")

    def _write_change(self, rows: DataFrame, change_type: str, key: str) -> None:
        if not self.exists():
            raise FileNotFoundError(f"There is nothing to change in {self._path} yet.")
        self._write(
            rows.withColumn(_VERSION, F.lit(self._next_number())),
            f"{change_type}-{require_safe_identifier(key)}",
        )

    def _next_number(self) -> int:
        return 1 + max(
            map(_parse_part_number, self._folder.find("[0-9]*-*")), default=0
        )

    def _write(self, rows: DataFrame, label: str) -> str:
        path = f"{self._path}/{self._next_number():06d}-{label}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path)
        _log.info("Wrote %s", path)
        self._last_write = {path: rows.schema}
        return path

    def _load(self, paths: list[str]) -> DataFrame:
        """Read the directories using the latest one's schema, since rows written before the first run have no run ID."""
        latest_path = paths[-1]
        schema = (
            self._last_write.get(latest_path)
            or self._spark.read.parquet(latest_path).schema
        )
        return self._spark.read.schema(schema).parquet(*paths)

    def _folder_of_run(self, run_id: str) -> str | None:
        return next(
            (
                f"{self._path}/{part}"
                for part in self._live_parts()
                if _parse_part_label(part) == f"run-{run_id}"
            ),
            None,
        )

    def _live_parts(self) -> list[str]:
        success_markers = self._folder.find(f"[0-9]*-*/{_SUCCESS}")
        parts = sorted(
            (marker.removesuffix(f"/{_SUCCESS}") for marker in success_markers),
            key=_parse_part_number,
        )
        snapshot_indices = [
            index
            for index, part in enumerate(parts)
            if _parse_part_label(part) == _FULL
        ]
        return parts[max(snapshot_indices, default=0) :]


class PublishedTable(Table):
    """A table for external consumers, with only its current data files stored directly under a fixed path.

    Each new version is staged in the sibling directory ``_versions/<name>`` and moved into place once complete.
    The previous version is archived there. If a job fails between the two moves, rerun it to recover.
    """

    is_cheap_to_reread = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str = "parquet",
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = format
        self._schema = schema
        self._partition_by = list(partition_by)

    @property
    def address(self) -> str:
        return self._folder.uri

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self) -> DataFrame:
        return self._spark.read.load(self.address, self._format, self._schema)

    def replace(self, rows: DataFrame) -> None:
        parent, name = self.address.rsplit("/", 1)
        staging_path = f"{parent}/_versions/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        rows.write.save(
            staging_path, self._format, "errorifexists", self._partition_by or None
        )
        if self.exists():
            self._folder.move_to(f"{staging_path}-superseded")
        Folder(self._spark, staging_path).move_to(self.address)
        self._schema = self._schema or rows.schema
        _log.info("Published %s", self.address)

    def holds_run(self, run_id: str) -> bool:
        return False

    def _add_run(self, rows: DataFrame, run_id: str) -> None:
        raise TypeError("A publication can only be replaced as a whole.")


def _apply_changes(
    base_df: DataFrame, changes: DataFrame, change_type: str | None, key: str | None
) -> DataFrame:
    """Merge consecutive deltas of one type, using only the latest version per key. Non-delta rows are appended."""
    if change_type == _PATCH:
        return apply_updates(
            base_df, max_row_per_key(changes, key, [_VERSION]).drop(_VERSION), key
        )
    if change_type == _GROUPS:
        latest_versions = (
            changes.filter(_IS_MARK).groupBy(key).agg(F.max(_VERSION).alias(_VERSION))
        )
        join_key = F.struct(key, _VERSION).alias("_written_in")
        data_rows = changes.filter(F.isnull(_IS_MARK)).select("*", join_key)
        latest_rows = lookup(
            data_rows, latest_versions.select(join_key), "_written_in", "left_semi"
        )
        return replace_groups(
            base_df,
            latest_versions.select(key),
            latest_rows.drop("_written_in", _VERSION, _IS_MARK),
        )
    return base_df.unionByName(changes, allowMissingColumns=True)


def _parse_change_spec(part: str) -> tuple[str | None, str | None]:
    """Return the change type and key column of a delta directory, or ``(None, None)`` for any other directory."""
    change_type, _, key = _parse_part_label(part).partition("-")
    return (change_type, key) if change_type in (_PATCH, _GROUPS) else (None, None)


def _parse_part_number(part: str) -> int:
    return int(part.split("-", 1)[0])


def _parse_part_label(part: str) -> str:
    return part.split("-", 1)[1]
