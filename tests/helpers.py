import inspect
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from contactweave.folders import Folder
from contactweave.operators import skew
from contactweave.schema import LOCATION_FIELDS
from contactweave.sources.files import FolderTable

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
_PERSON = {"username": TEXT, "full_name": TEXT, "company": TEXT, "job_title": TEXT}
_LOCATION = {
    "social_profile_user_name": TEXT,
    "city": TEXT,
    "country": TEXT,
    "state": TEXT,
    "original_location": TEXT,
}
SCHEMAS = {
    "contact_documents": {
        "doc_id": TEXT,
        "id": ID,
        **_PERSON,
        "location": TEXT,
        "summary": TEXT,
        "updated_at": TIME,
    },
    "contact_mapping": {
        "id": ID,
        "account_id": ID,
        "enriched_contact_id": ID,
        "origin": TEXT,
        "created_at": TIME,
    },
    "contact_profile_bridge": {
        "enriched_contact_id": ID,
        "social_profile_id": ID,
        "linked_at": TIME,
    },
    "social_profile": {"id": ID, **_PERSON, "updated_at": TIME},
    "contact_profile_alt": {
        "id": ID,
        **_PERSON,
        "follower_count": pa.int32(),
        "completeness": pa.decimal128(5, 4),
        "verified": pa.bool_(),
        "joined_on": pa.date32(),
        "photo_digest": pa.binary(),
        "updated_at": TIME,
    },
    "profile_target": {"id": ID, **_LOCATION, "created_at": TIME},
    "update_staging": _LOCATION,
    "target_edits": {
        "edit_id": ID,
        "id": ID,
        **dict.fromkeys(LOCATION_FIELDS, TEXT),
        "edited_at": TIME,
    },
    "document_export": {"line_id": ID, "file_name": TEXT, "raw_line": TEXT},
    "document_changes": {
        "change_id": ID,
        "change_type": TEXT,
        "doc_id": TEXT,
        "username": TEXT,
        "location": TEXT,
        "changed_at": TIME,
        "received_at": TIME,
    },
    "match_reviews": {
        "review_id": ID,
        "social_profile_id": ID,
        "doc_id": TEXT,
        "same_person": pa.bool_(),
        "reviewed_at": TIME,
    },
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's schema. Missing columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return a multiset of row tuples, ignoring order but preserving duplicates."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(tuple(map(_hashable, row.values())) for row in table.to_pylist())


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    assert to_multiset(actual) == Counter(expected)


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"surplus: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def get_query_functions(module) -> list:
    return [
        function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def large_table_paths(spark: SparkSession):
    """Force the large-table code paths: disable auto-broadcast joins and detect hot keys from a few dozen rows."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "SAMPLE_FRACTION", 0.5)
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopped_in_write(number: int, completed: bool):
    """Inject and expect a crash in the job's n-th table write, just before or just after that write completes."""
    original_write = FolderTable._write
    original_move = Folder.move_to
    written_dirs = []

    def crashing_write(table, df, label):
        output_dir = original_write(table, df, label)
        written_dirs.append(output_dir)
        if len(written_dirs) < number:
            return output_dir
        if not completed:
            Path(output_dir.removeprefix("file:"), "_SUCCESS").unlink()
        raise SimulatedCrash("stopped for the test")

    def crashing_move(folder, path):
        if completed:
            original_move(folder, path)
        raise SimulatedCrash("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(FolderTable, "_write", crashing_write)
        patch.setattr(Folder, "move_to", crashing_move)
        yield


def _hashable(value):
    if isinstance(value, dict):
        return tuple(map(_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
