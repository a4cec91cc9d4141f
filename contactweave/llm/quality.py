"""A byte-level quality classifier that is language-agnostic and needs no vocabulary."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.llm.blocks import (
    to_binary_array,
    positions_within_runs,
    iter_text_blocks,
)
from contactweave.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    fit,
)

MAX_EXAMPLES = 8_000
CHUNKS_PER_EXAMPLE = 8
TRAINING_STEPS = 400
THRESHOLD = 0.5

_BLOCK_BYTES = 2**20


def train_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    chunks_per_example: int = CHUNKS_PER_EXAMPLE,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier on ``labels_df`` (``doc_id``, ``label`` of 0 or 1) and the matching document texts.

    Samples at most ``max_examples`` labelled documents by hash, and at most ``chunks_per_example`` evenly spaced
    chunks from each. The sample does not depend on input partitioning or order. Null labels and ids are dropped, and
    multiple labels for a document are averaged. With no training examples, every score is 0.5.
    """
    mean_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .dropna()
    )
    matched_labels_df = mean_labels_df.join(
        documents_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(max_examples)

    @F.arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        blocks = (
            split_into_chunks(*block) for block in iter_text_blocks(texts, _BLOCK_BYTES)
        )
        return pa.concat_arrays(
            [
                _sample_chunks_evenly(chunks, chunk_counts, chunks_per_example)
                for chunks, chunk_counts in blocks
            ]
        )

    labelled_df = documents_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    chunked_df = labelled_df.select(
        "doc_id", sample_chunks("text").alias("chunks"), "label"
    )
    training_rows = chunked_df.orderBy("doc_id", "chunks").limit(max_examples).collect()
    examples = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        for row in training_rows
    ]
    return fit(examples, np.array([row.label for row in training_rows]), steps, seed)


def quality_score(model: ByteNetwork, text_col: Column | str) -> Column:
    """Return the predicted probability of label 1, using the full text. Null text is scored as an empty string."""

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(*block)
                    for block in iter_text_blocks(texts, _BLOCK_BYTES)
                ]
            )
        )

    return score_batch(text_col)


def keep_good_documents(
    documents_df: DataFrame, model: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows with a quality score of at least ``threshold``, preserving duplicates and all columns.

    Only ``text`` is scored, without truncation, and null is treated as empty. Other columns may be null or have any
    name. Empty input returns no rows.
    """
    return documents_df.filter(quality_score(model, "text") >= threshold)


def _sample_chunks_evenly(
    chunks: np.ndarray, chunk_counts: np.ndarray, max_chunks: int
) -> pa.Array:
    sample_sizes = np.minimum(chunk_counts, max_chunks)
    chunk_offsets = (
        (positions_within_runs(sample_sizes) + 0.5)
        * np.repeat(chunk_counts / sample_sizes, sample_sizes)
    ).astype(np.int64)
    sampled_chunks = chunks[
        np.repeat(np.cumsum(chunk_counts) - chunk_counts, sample_sizes) + chunk_offsets
    ]
    return to_binary_array(
        sampled_chunks.ravel(), CHUNK_BYTES * np.cumsum([0, *sample_sizes])
    )
