"""Convert texts to flat NumPy arrays, in blocks that limit per-task memory usage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def iter_text_blocks(
    texts: pa.Array, block_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of whole texts as (UTF-8 bytes, text offsets). Nulls are treated as empty.

    A block holds at most ``block_bytes``, unless it consists of a single longer text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1,
        )
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]
        start = end


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text. Nulls are treated as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``values`` between consecutive element offsets."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
