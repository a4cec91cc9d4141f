import json
from datetime import datetime
from pathlib import Path

import pytest
from contactweave.scratch import (
    is_broadcastable,
    materialise,
    new_scratch_folder,
    scratch_scope,
)
from contactweave.sources.catalog import Catalog
from contactweave.sources.documents import Collection
from contactweave.sources.files import FileSource, FolderTable
from tests.helpers import assert_rows


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    table = FolderTable(spark, tmp_path)
    table.replace(spark.range(2))
    for _ in range(3):
        table.replace(table.read().selectExpr("id + 1 as id"))
    assert_rows(FolderTable(spark, tmp_path).read(), [(3,), (4,)])


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = FolderTable(spark, tmp_path)
    table.replace(spark.range(1))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('disk full'), id) as id"
    )
    for write in (table.replace, lambda df: table.append(df, "a")):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
        assert_rows(table.read(), [(0,)])
    table.replace(spark.range(5, 6))
    assert_rows(table.read(), [(5,)])


def test_append_is_idempotent_per_run_id(spark, tmp_path):
    for run_id in ("full", "a-full", "full", "a"):
        FolderTable(spark, tmp_path).append(
            spark.range(1).union(spark.range(1)), run_id
        )
    assert_rows(
        FolderTable(spark, tmp_path).read(), [("full", 0), ("a-full", 0), ("a", 0)] * 2
    )
    with pytest.raises(ValueError, match="letters"):
        FolderTable(spark, tmp_path).append(spark.range(1), "../elsewhere")


def test_rows_written_before_first_append_have_null_run_id(spark, tmp_path):
    FolderTable(spark, tmp_path).replace(spark.range(1))
    FolderTable(spark, tmp_path).append(spark.range(1, 2), "a")
    assert_rows(FolderTable(spark, tmp_path).read(), [(None, 0), ("a", 1)])


def test_cleanup_removes_only_versions_from_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    FolderTable(spark, tmp_path).replace(spark.range(1))
    table = FolderTable(spark, tmp_path)
    for _ in range(4):
        table.replace(spark.range(1))
    remaining = sorted(path.name for path in tmp_path.iterdir())
    assert remaining == ["000001-full", "000004-full", "000005-full", "notes.txt"]


def test_file_source_supports_glob_patterns(spark, tmp_path):
    for name in ("day-1", "day-2", "other"):
        spark.range(1).write.parquet(f"{tmp_path}/{name}")
    assert_rows(FileSource(spark, f"{tmp_path}/day-*").read(), [(0,), (0,)])


def test_streaming_from_missing_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FileSource(spark, f"{tmp_path}/misspelt").stream("id long")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    scratch_dir = Path(new_scratch_folder(spark).removeprefix("file:"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.parent == Path(checkpoint_dir.removeprefix("file:"))
    assert all(
        str(scratch_dir.parent) in file
        for file in materialise(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_dir = new_scratch_folder(spark)
    with scratch_scope():
        scoped_dir = new_scratch_folder(spark)
    assert [
        Path(folder.removeprefix("file:")).exists()
        for folder in (outer_dir, scoped_dir)
    ] == [True, False]


def test_source_of_unknown_size_is_not_broadcastable(spark, awkward_dir):
    known_size_df = Catalog(spark, awkward_dir).read("social_profile").select("id")
    assert is_broadcastable(known_size_df)
    assert not is_broadcastable(
        known_size_df.union(spark.createDataFrame([(1,)], "id long"))
    )


@pytest.mark.parametrize("output", ["source", "alias", "inside"])
def test_overlapping_input_and_output_paths_are_rejected(spark, tmp_path, output):
    tables = {
        "source": FileSource(spark, f"{tmp_path}/table"),
        "alias": FolderTable(spark, f"file:{tmp_path}/other/../table/"),
        "inside": FolderTable(spark, f"{tmp_path}/table/part"),
        "beside": FolderTable(spark, f"{tmp_path}/table2"),
    }
    catalog = Catalog(spark, tables=tables)
    catalog.require_separate(["source"], ["beside"])
    with pytest.raises(ValueError, match="would overwrite"):
        catalog.require_separate(["source"], [output])


def test_collection_reads_same_rows_from_json_lines_and_connector(spark, tmp_path):
    updated_at = "2025-03-09T02:30:00Z"
    document = {
        "_id": "a",
        "id": 4,
        "userName": "Ann",
        "location": [{"city": "A"}],
        "updatedAt": updated_at,
    }
    (tmp_path / "lines.jsonl").write_text(
        json.dumps({**document, "skills": ["x"]}) + '\r\n{"userName":"no id"}\n'
    )
    schema = (
        "_id string, id long, userName string, location string, updatedAt timestamp"
    )
    parsed_df = spark.read.text(f"{tmp_path}/lines.jsonl").selectExpr(
        f"inline(array(from_json(value, '{schema}')))"
    )
    parsed_df.write.orc(f"{tmp_path}/store")

    expected = [
        (
            "a",
            4,
            "Ann",
            None,
            None,
            None,
            '[{"city":"A"}]',
            None,
            datetime(2025, 3, 9, 2, 30),
        )
    ]
    assert_rows(Collection(spark, "json", f"{tmp_path}/lines.jsonl").read(), expected)
    assert_rows(Collection(spark, "orc", f"{tmp_path}/store").read(), expected)

    all_fields_df = Collection(
        spark, "json", f"{tmp_path}/lines.jsonl", all_fields=True
    ).read()
    assert_rows(all_fields_df, [(*expected[0], ("x",))])
    parsed_df.selectExpr("*", "array('x') as skills").write.orc(f"{tmp_path}/wider")
    assert_rows(
        Collection(spark, "orc", f"{tmp_path}/wider", all_fields=True).read(),
        [(*expected[0], ("x",))],
    )
