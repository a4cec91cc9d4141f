"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved, max-pooled and passed through a
hidden layer. The hidden activations are averaged over all chunks of the text to compute the output probability.

A linear filter cannot detect repeated substrings, so each byte has a second embedding, used where a repeat occurs.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from contactweave.llm.blocks import positions_within_runs

CHUNK_BYTES = 128
FILTER_BYTES = 5
EMBEDDING, FILTERS, HIDDEN = 8, 32, 16
# Pads texts shorter than a chunk. This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Chunks overlap by the filter width minus one, so every convolution window lies entirely within a chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_REPEAT_LOOKBACK_BYTES = 24
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_BATCH = 32
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


class ByteNetwork(NamedTuple):
    """Network weights as a tuple of arrays. Save them with ``numpy.savez(path, **network._asdict())``."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text, computed over all of its chunks."""
        chunks, chunk_counts = split_into_chunks(data, text_offsets)
        batches = np.split(
            _encode_symbols(chunks),
            range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH),
        )
        pooled = np.concatenate(
            [_convolve(self, batch)[1].max(axis=0) for batch in batches]
        )
        return _forward_head(self, pooled.astype(float), chunk_counts)[-1]


def split_into_chunks(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per chunk, and the number of chunks per text.

    Every text has at least one chunk, and its last chunk is aligned to the end of the text.
    """
    lengths = np.diff(text_offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = -(-last_starts // _STRIDE) + 1
    text_indices = np.repeat(np.arange(len(lengths)), chunk_counts)
    starts = text_offsets[text_indices] + np.minimum(
        positions_within_runs(chunk_counts) * _STRIDE, last_starts[text_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = PADDING
    return chunks, chunk_counts


def fit(
    examples: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train on chunked examples with Adam. With no examples, the network predicts 0.5 for every text."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if examples else 0):
        batch_indices = rng.integers(len(examples), size=_TEXTS_PER_BATCH)
        grads = compute_gradient(
            network, [examples[i] for i in batch_indices], labels[batch_indices]
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def init_network(rng: np.random.Generator) -> ByteNetwork:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return (scale * rng.standard_normal(shape)).astype(np.float32)

    fan_in = FILTER_BYTES * EMBEDDING
    filters = sample_normal(fan_in**-0.5, fan_in, FILTERS)
    hidden = sample_normal(2 * FILTERS**-0.5, FILTERS, HIDDEN)
    base_embedding = sample_normal(0.5, 256, EMBEDDING)
    embedding = np.vstack(
        [base_embedding, base_embedding + sample_normal(0.5, EMBEDDING)]
    )
    return ByteNetwork(
        embedding,
        filters,
        hidden,
        sample_normal(0, HIDDEN),
        sample_normal(0, HIDDEN),
        sample_normal(0, 1),
    )


def compute_gradient(
    network: ByteNetwork, examples: list[np.ndarray], labels: np.ndarray
) -> ByteNetwork:
    """Compute the gradient of the mean cross-entropy loss. Max pooling backpropagates only to the argmax window."""
    chunks = _encode_symbols(np.concatenate(examples))
    chunk_counts = np.array([len(example) for example in examples])
    windows, feature_maps = _convolve(network, chunks)
    pooled = feature_maps.max(axis=0)
    chunk_indices = np.arange(len(chunks))[:, None]
    argmax_positions = (feature_maps == pooled).argmax(axis=0)
    activations, mean_activations, probabilities = _forward_head(
        network, pooled, chunk_counts
    )

    grad_logits = (probabilities - labels) / len(labels)
    grad_activations = (
        np.repeat(grad_logits / chunk_counts, chunk_counts)[:, None] * network.output
    )
    grad_hidden = (grad_activations * -np.expm1(-activations)).astype(pooled.dtype)
    grad_pooled = _center_activations(grad_hidden @ network.hidden.T)
    grad_filters = np.einsum(
        "cfw,cf->wf", windows[argmax_positions, chunk_indices], grad_pooled
    )
    argmax_symbols = (
        sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_indices, argmax_positions
        ]
        .ravel()
        .astype(np.intp)
    )
    grad_symbols = (grad_pooled[:, :, None] * network.filters.T).reshape(-1, EMBEDDING)
    grad_embedding = np.array(
        [
            np.bincount(argmax_symbols, column, len(network.embedding))
            for column in grad_symbols.T
        ]
    ).T
    grad_head = (
        _center_activations(pooled).T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ mean_activations,
        grad_logits.sum(keepdims=True),
    )
    return ByteNetwork(grad_embedding, grad_filters, *grad_head)


def _encode_symbols(chunks: np.ndarray) -> np.ndarray:
    """Map bytes to embedding indices, adding 256 where a byte starts a 4-gram also found in the lookback window."""
    four_grams = sliding_window_view(chunks, 4, axis=1).view("<u4")[:, :, 0].T.copy()
    is_repeat = np.zeros(chunks.T.shape, bool)
    for distance in range(1, _REPEAT_LOOKBACK_BYTES + 1):
        is_repeat[distance : len(four_grams)] |= (
            four_grams[distance:] == four_grams[:-distance]
        )
    return chunks + np.uint16(256) * is_repeat.T


def _convolve(
    network: ByteNetwork, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded input windows and the filter outputs, both indexed by position and chunk."""
    embedded = network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, len(network.filters), axis=1)[
        :, ::EMBEDDING
    ]
    windows = np.ascontiguousarray(windows.swapaxes(0, 1))
    return windows, (
        windows.reshape(-1, len(network.filters)) @ network.filters
    ).reshape(_STRIDE, len(chunks), -1)


def _center_activations(pooled: np.ndarray) -> np.ndarray:
    """Subtract each chunk's mean activation.

    Max-pooled activations are all positive, so without centering one update could deactivate a unit for every chunk.
    """
    return pooled - pooled.mean(axis=1, keepdims=True)


def _forward_head(
    network: ByteNetwork, pooled: np.ndarray, chunk_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hidden activations per chunk, their mean per text, and the probability per text."""
    activations = np.logaddexp(
        _center_activations(pooled) @ network.hidden + network.hidden_bias, 0
    )
    mean_activations = (
        np.add.reduceat(activations, np.cumsum(chunk_counts) - chunk_counts)
        / chunk_counts[:, None]
    )
    return (
        activations,
        mean_activations,
        0.5
        + 0.5 * np.tanh((mean_activations @ network.output + network.output_bias) / 2),
    )
