"""Streaming jobs produce the same tables regardless of arrival order, micro-batch boundaries and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from contactweave.plans import streams_sql
from contactweave.schema import BRIDGE, CHANGES, EXPORT, MAPPING
from contactweave.sources.catalog import Catalog
from contactweave.sources.files import FileSource, FolderTable
from contactweave.streaming import changes, contacts, exports
from contactweave.streaming.batches import INTERVAL_SETTING
from tests import awkward
from tests.helpers import assert_matches_sql, run_sql, stopped_in_write, write_rows

# Each case is (job, streaming source tables, writes per micro-batch, SQL for the expected final result).
STREAM_CASES = [
    (exports.stream_export, [EXPORT], 2, streams_sql.STREAM_EXPORT_LOCATIONS),
    (changes.stream_update_records, [CHANGES], 2, streams_sql.STREAM_ENRICH_PROFILES),
    (changes.stream_locations, [CHANGES], 1, streams_sql.STREAM_LOCATION_UPDATE),
    (changes.stream_moves, [CHANGES], 2, streams_sql.STREAM_LOCATION_MOVES),
    (changes.stream_health, [CHANGES], 2, streams_sql.STREAM_FEED_HEALTH),
    (contacts.stream_account_matches, [MAPPING], 1, streams_sql.STREAM_MATCH_COUNTS),
    (contacts.stream_new_links, [MAPPING, BRIDGE], 2, streams_sql.STREAM_LINK_ARRIVALS),
]
parametrize_streams = pytest.mark.parametrize(
    "job, streamed, writes, statement",
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
LATE_CHANGE = {
    "change_id": -5,
    "change_type": "insert",
    "doc_id": "new",
    "username": "ann",
}
LATE_CHANGE |= {
    "location": '[{"city":"A"}]',
    "changed_at": datetime(2026, 1, 1),
    "received_at": datetime(2026, 3, 1),
}


class Arrivals:
    """Simulates file streams by writing shuffled rows from the edge-case tables, one file at a time."""

    FILES = 5

    def __init__(self, spark, data_dir: str, base_dir: Path, source_tables: list[str]):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = base_dir
        tables = awkward.generate_tables()
        rng = random.Random(5)
        self._rows = {
            name: rng.sample(tables[name], len(tables[name])) for name in source_tables
        }
        for name in source_tables:
            (base_dir / name).mkdir()

    def deliver(self, *file_indices: int) -> None:
        for name, rows in self._rows.items():
            for file_index in file_indices:
                write_rows(
                    self._folder / "incomplete", name, rows[file_index :: self.FILES]
                )
                (self._folder / "incomplete").rename(
                    self._folder / name / f"{file_index}.parquet"
                )

    def catalog(self) -> Catalog:
        options = {"maxFilesPerTrigger": "1"}
        tables = {
            name: FileSource(self._spark, self._folder / name, options=options)
            for name in self._rows
        }
        return Catalog(self._spark, self._data_dir, str(self._folder / "work"), tables)


@parametrize_streams
def test_restarts_and_late_data_do_not_affect_output(
    spark, awkward_dir, tmp_path, job, streamed, writes, statement
):
    simulator = Arrivals(spark, awkward_dir, tmp_path, streamed)
    simulator.deliver(0)
    job(simulator.catalog())

    simulator.deliver(1)
    with stopped_in_write(writes, completed=False):
        job(simulator.catalog())
    job(simulator.catalog())

    simulator.deliver(2)
    with stopped_in_write(writes, completed=True):
        job(simulator.catalog())

    simulator.deliver(3, 4)
    assert_matches_sql(job(simulator.catalog()), awkward_dir, statement)
    assert_matches_sql(job(simulator.catalog()), awkward_dir, statement)


@parametrize_streams
def test_empty_source_creates_output_with_expected_columns(
    spark, awkward_dir, tmp_path, job, streamed, writes, statement
):
    output_df = job(Arrivals(spark, awkward_dir, tmp_path, streamed).catalog())
    assert output_df.columns == run_sql(awkward_dir, statement).column_names


@pytest.mark.parametrize(
    "job, streamed, row",
    [
        (changes.stream_locations, CHANGES, LATE_CHANGE),
        (changes.stream_moves, CHANGES, LATE_CHANGE),
        (
            contacts.stream_account_matches,
            MAPPING,
            {"id": -5, "account_id": 1, "enriched_contact_id": 1},
        ),
    ],
)
def test_micro_batch_writes_only_changed_rows(
    spark, data_dirs, tmp_path, job, streamed, row
):
    simulator = Arrivals(spark, data_dirs["sample"], tmp_path, [streamed])
    shutil.copy(f"{data_dirs['sample']}/{streamed}.parquet", tmp_path / streamed)
    assert job(simulator.catalog()).count() > 20
    existing_files = set(tmp_path.glob("work/*/*/*.parquet"))
    write_rows(tmp_path / streamed / "one.parquet", streamed, [row])
    job(simulator.catalog())
    new_files = set(tmp_path.glob("work/*/*/*.parquet")) - existing_files
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 2


def test_stream_keeps_running_with_trigger_interval(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(INTERVAL_SETTING, "100 milliseconds")
    simulator = Arrivals(session, awkward_dir, tmp_path, [EXPORT])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(exports.stream_export, simulator.catalog())
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            simulator.deliver(*range(Arrivals.FILES))
            query.processAllAvailable()
        finally:
            query.stop()
        assert_matches_sql(
            future.result(), awkward_dir, streams_sql.STREAM_EXPORT_LOCATIONS
        )


def test_persistent_sink_requires_persistent_checkpoint(spark, awkward_dir, tmp_path):
    catalog = Catalog(
        spark, awkward_dir, tables={"export_locations": FolderTable(spark, tmp_path)}
    )
    with pytest.raises(ValueError, match="work folder"):
        exports.stream_export(catalog)
