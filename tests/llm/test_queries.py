"""Tests for the queries and the corpus pipeline, run against the sample tables."""

import html
import math
import re
import zlib
from collections import Counter
from itertools import accumulate, combinations

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from contactweave.llm import queries, queries_sql
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    reference_simhash,
    random_text,
    get_sequence_lengths,
)


@pytest.fixture(scope="module")
def data_dir(data_dirs) -> str:
    return data_dirs["sample"]


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(data_dir, "documents")
        )
    )


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_wastes_at_most_one_sequence(spark, data_dir, texts, plain_ids):
    chunks = queries.pack_documents(spark, data_dir).collect()
    assert sorted(chunk[:5] for chunk in chunks) == [
        (
            doc_id,
            start // 2048,
            start,
            min(2048, len(ids) - start),
            checksum(ids[start : start + 2048]),
        )
        for doc_id, ids in (
            (doc_id, plain_ids(text) + [0]) for doc_id, text in texts.items()
        )
        for start in range(0, len(ids), 2048)
    ]
    sequence_lengths = get_sequence_lengths(chunks, 2048)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1


def test_nearest_vectors_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries_sql.NEAREST_VECTORS).to_arrow_table()
    result_df = queries.nearest_vectors(spark, data_dir)
    assert result_df.columns == expected.column_names and to_multiset(
        result_df
    ) == to_multiset(expected)


def test_extract_main_text_returns_article_blocks(spark, data_dir):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub("<br?>", "", re.search("(?s)<article>(.*)</article>", page_html)[1]),
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in read_parquet_rows(data_dir, "pages")
    ]
    assert to_multiset(queries.extract_main_text(spark, data_dir)) == Counter(
        (*page, len(page[2])) for page in pages
    )


def test_near_duplicate_groups_match_brute_force(spark, data_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ],
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min(components[doc_id]))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(queries.group_near_duplicates(spark, data_dir).collect()) == expected


def test_token_files_contain_every_document(spark, data_dir, texts, plain_ids):
    ids = [plain_ids(text) + [1] for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert sorted(queries.store_token_ids(spark, data_dir).collect()) == list(expected)


def test_mix_size_matches_corpus_size(spark, data_dir, texts):
    plan = queries.mix_sources(spark, data_dir).toPandas()
    assert plan.sort_values("doc_id")["size"].tolist() == [
        len(text.encode().split()) for text in texts.values()
    ]
    source_totals = plan.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(plan["size"].sum())
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5 and (
        plan.taken <= 3 * plan["size"]
    ).all()


def test_classifier_predicts_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }
    scored = queries.score_quality(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.98


def test_pipeline_applies_every_stage(spark, data_dir, texts, plain_ids, monkeypatch):
    stage_outputs = []
    original_stored = corpus_pipeline.stored
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df: stage_outputs.append(original_stored(df)) or stage_outputs[-1],
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_outputs[:-1]
    )
    filtered, cleaned, deduplicated, mixed = (df.collect() for df in stage_outputs[:-1])

    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }
    label_counts = Counter(labels.get(row.doc_id) for row in filtered)
    assert label_counts[0] <= 2 and label_counts[1] >= sum(labels.values()) - 2
    line_counts = Counter(
        line
        for row in cleaned
        for line in row.text.split("\n")
        if re.search(r"\w", line)
    )
    assert len(cleaned) == len(filtered) and set(line_counts.values()) == {1}
    fingerprints = [reference_simhash(row.text) for row in deduplicated]
    assert len(deduplicated) < len(cleaned) and all(
        (a ^ b).bit_count() > 4 for a, b in combinations(fingerprints, 2)
    )
    assert set(Counter(row.doc_id for row in mixed).values()) == {1, 2, 3}
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert sum(get_sequence_lengths(chunks, 2048)) == sum(
        len(plain_ids(row.text)) + 1 for row in mixed
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, random_text(1, 9)),
            (9, "twice"),
            (9, "twice"),
        ],
    ],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_doc_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_doc_ids == {doc_id for doc_id, text in rows if text and text.strip()}
