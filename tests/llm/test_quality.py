from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from contactweave.llm import byte_network
from contactweave.llm.byte_network import FILTER_BYTES, ByteNetwork, split_into_chunks
from contactweave.llm.quality import (
    keep_good_documents,
    quality_score,
    train_classifier,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, frame, random_text


def make_text_block(*texts: str) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum(
        [0, *map(len, texts)]
    )


def make_labels_df(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), label=pa.int32())


def make_example_text(seed: int) -> str:
    """Return clean text for odd seeds, and text with a deliberately corrupted last third for even seeds."""
    return (
        random_text(seed, 100)
        + " "
        + random_text(-seed, 50).replace(" ", " " if seed % 2 else "$$$ ")
    )


@pytest.mark.parametrize("length", [5, 127, 128, 129, 252, 253, 1000])
def test_chunks_cover_every_window_without_crossing_document_boundaries(length):
    text = random_text(1, 300)[:length]
    chunks, counts = split_into_chunks(*make_text_block(text, "###"))
    first_doc_chunks = [bytes(chunk) for chunk in chunks[: counts[0]]]
    windows = [
        text[start : start + FILTER_BYTES].encode()
        for start in range(length - FILTER_BYTES + 1)
    ]
    assert all(
        any(window in chunk for chunk in first_doc_chunks) for window in windows
    ) and b"#" not in b"".join(first_doc_chunks)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    text_block = make_text_block(make_example_text(1), make_example_text(2))
    labels = np.array([1.0, 0.0])
    network = ByteNetwork(
        *[rng.normal(0, 0.3, param.shape) for param in byte_network.init_network(rng)]
    )
    chunks, counts = split_into_chunks(*text_block)
    gradients = byte_network.compute_gradient(
        network, np.split(chunks, counts[:1]), labels
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(*text_block)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in gradients._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_classifier_detects_trailing_noise_in_unseen_texts(spark):
    docs_df = documents(
        spark,
        [(seed, make_example_text(seed)) for seed in range(200)]
        + [(199, make_example_text(199)), (None, make_example_text(7))],
    )
    labels_df = make_labels_df(
        spark,
        [(seed, seed % 2) for seed in range(100)]
        + [(None, 1), (150, None), (1, 1), (999, 0)],
    )
    network = train_classifier(docs_df, labels_df, max_examples=80, steps=60)
    filtered_df = keep_good_documents(docs_df, network)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*range(1, 200, 2), 199, None]
    )
    retrained_network = train_classifier(
        docs_df.repartition(5), labels_df.repartition(2), max_examples=80, steps=60
    )
    assert all(map(np.array_equal, network, retrained_network))


def test_edge_case_texts_get_valid_probabilities(spark):
    docs_df = documents(spark, enumerate([*EDGE_CASE_TEXTS, random_text(1, 200_000)]))
    network = train_classifier(
        docs_df,
        make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(9)]),
        steps=5,
    )
    scores = dict(docs_df.select("doc_id", quality_score(network, "text")).collect())
    assert len(scores) == 9 and all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == pytest.approx(scores[1])


def test_score_is_one_half_without_training_examples(spark):
    network = train_classifier(documents(spark, []), make_labels_df(spark, []))
    assert documents(spark, [(1, "any")]).select(
        quality_score(network, "text")
    ).collect() == [(0.5,)]
    assert keep_good_documents(documents(spark, []), network).collect() == []
