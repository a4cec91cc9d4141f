import io
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contactweave.llm import encoding
from contactweave.llm.elias_fano import EliasFano
from contactweave.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


def serialise_to_bytes(values) -> bytes:
    stream = io.BytesIO()
    EliasFano.encode(values).write(stream)
    return stream.getvalue()


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    assert (
        EliasFano.read(io.BytesIO(serialise_to_bytes(values)))
        .select(0, len(values))
        .tolist()
        == values
    )


def test_elias_fano_supports_random_access_in_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(1).geometric(1 / 1000, 3000))
    encoded = EliasFano.encode(offsets)
    assert all(
        encoded.select(start, start + 2).tolist() == offsets[start : start + 2].tolist()
        for start in range(2999)
    )
    assert (
        8 * len(serialise_to_bytes(offsets)) / 3000
        < math.log2(offsets[-1] / 3000) + 2.25
    )
    with pytest.raises(IndexError):
        encoded.select(3000, 3001)
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_documents_round_trip_in_doc_id_order(
    spark, encoder, plain_ids, tmp_path, monkeypatch, end_id
):
    monkeypatch.setattr(encoding, "BLOCK_BYTES", 4000)
    rows = [
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a"),
        (50, "a"),
        (50, "b"),
    ]
    rows += [(100 + 7 * seed, random_text(seed, seed % 9)) for seed in range(1500)] + [
        (2**63 - 1, "greatest"),
        (None, "z"),
    ]
    output_dir = str(tmp_path / "token ids")
    write_token_files(
        documents(spark, reversed(rows)), output_dir, encoder, end_id, shard_tokens=3000
    )

    offset = 0
    for row, (doc_id, text) in zip(
        read_token_files(spark, output_dir).orderBy("start").collect(),
        rows,
        strict=True,
    ):
        ids = plain_ids(text) + [end_id]
        assert (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) == (
            doc_id,
            offset,
            len(ids),
            ids,
        )
        offset += len(ids)

    shards = sorted(
        row.shard for row in spark.read.parquet(f"{output_dir}/manifest").collect()
    )
    assert len(shards) > 3
    assert TokenShard(output_dir, shards[0])[4].tolist() == plain_ids("x") + [end_id]


def test_failed_task_files_are_ignored_and_existing_corpus_is_not_overwritten(
    spark, encoder, tmp_path
):
    (tmp_path / "0000000-00000-lost.ids").write_bytes(b"cut off")
    write_token_files(documents(spark, [(1, "a")]), str(tmp_path), encoder, 1)
    assert read_token_files(spark, str(tmp_path)).drop("ids").collect() == [(1, 0, 2)]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(2, "b")]), str(tmp_path), encoder, 1)


def test_empty_input_writes_empty_corpus(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encoder, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
