"""Document fingerprints based on locally consistent parsing.

A text's bytes are recursively grouped into phrases, forming a parse tree with a single root. Phrase boundaries are
chosen by deterministic coin tossing, which depends only on a few neighbouring symbols, and each phrase is identified
by a hash of its children's hashes. A passage is therefore parsed the same way in any context, except near its ends,
and texts that share passages also share the hashes of the phrases inside them.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.llm.blocks import iter_text_blocks

SKETCH_SIZE = 64
# Shorter phrases are words and syllables, which unrelated texts have in common.
MIN_PHRASE_BYTES = 8

_BLOCK_BYTES = 2**18
# Each round maps b-bit labels to values below 2b: from 64 bits to 128, 14, 8 and finally 6 possible labels.
_COIN_TOSS_ROUNDS = 4
# Odd multipliers: 2**64 divided by the golden ratio, and the two SplitMix64 constants.
_BASE = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


class ParseLevel(NamedTuple):
    """One parse tree level for a batch of texts: phrase hashes, byte offsets and start-of-text flags, in order."""

    names: np.ndarray
    bounds: np.ndarray
    opens_text: np.ndarray


def fingerprint(text: Column | str, sketch_size: int = SKETCH_SIZE) -> Column:
    """Return the root hash followed by the smallest phrase hashes across all levels, as space-separated hex.

    The root hash identifies the whole text. The rest is a bottom-k sketch, which samples phrases consistently across
    texts. A null or empty text has root hash 0 and an empty sketch.
    """
    return compute_fingerprints([text], sketch_size)[0]


def compute_fingerprints(
    texts: Sequence[Column | str], sketch_size: int = SKETCH_SIZE
) -> Column:
    """Return an array with one fingerprint per text column. Duplicate texts within an Arrow batch are parsed once."""
    texts_per_row = len(texts)

    @F.arrow_udf("array<string>")
    def fingerprint_texts(rows: pa.Array) -> pa.Array:
        parser = Parser()
        encoded = rows.flatten().fill_null("").dictionary_encode()
        blocks = (
            _iter_fingerprints(parser, *block, sketch_size)
            for block in iter_text_blocks(encoded.dictionary, _BLOCK_BYTES)
        )
        fingerprints = pa.array(
            [value for block in blocks for value in block], pa.string()
        )
        return pa.ListArray.from_arrays(
            texts_per_row * np.arange(len(rows) + 1), fingerprints.take(encoded.indices)
        )

    return fingerprint_texts(F.array(*texts))


def with_fingerprints(
    documents: DataFrame, compared_with: Sequence[str] = ()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, keeping all rows, including duplicates.

    For each text column in ``compared_with``, also add ``<name>_fingerprint`` and its similarity to ``text`` as
    ``near_<name>``. Existing columns with these names are overwritten.
    Null text is treated as empty, long text is not truncated, and empty input returns no rows.
    """
    fingerprints = compute_fingerprints(["text", *compared_with])
    new_columns = {"fingerprint": fingerprints[0]}
    for i, name in enumerate(compared_with, start=1):
        new_columns |= {
            f"{name}_fingerprint": fingerprints[i],
            f"near_{name}": estimate_similarity(fingerprints[0], fingerprints[i]),
        }
    return documents.withColumns(new_columns)


def estimate_similarity(
    left: Column | str, right: Column | str, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints. Only identical texts score 1."""

    def estimate_jaccard(pair: Column) -> Column:
        intersection = F.array_intersect(pair["left"], pair["right"])
        union_sketch = F.slice(
            F.sort_array(F.array_union(pair["left"], pair["right"])), 1, sketch_size
        )
        return (
            F.size(F.array_intersect(intersection, union_sketch))
            + pair["same_root"].cast("int")
        ) / (F.size(union_sketch) + 1)

    def parse_sketch(value: Column | str) -> Column:
        return F.slice(F.split(value, " "), 2, sketch_size)

    same_root = F.substring_index(left, " ", 1) == F.substring_index(right, " ", 1)
    pair = F.struct(
        parse_sketch(left).alias("left"),
        parse_sketch(right).alias("right"),
        same_root.alias("same_root"),
    )
    return F.transform(F.array(pair), estimate_jaccard)[0]


class Parser:
    """A vectorised parser for batches of texts. Each text's phrases are independent of the rest of the batch."""

    def __init__(self):
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def levels(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[ParseLevel]:
        """Yield levels bottom-up, alternating run-length encoding and coin tossing until each text is one phrase."""
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[text_offsets] = True
        level = ParseLevel(
            _mix_hash(np.arange(1, 257, dtype=np.uint64))[data],
            np.arange(len(data) + 1),
            is_text_start[:-1],
        )
        while True:
            yield (level := _run_length_encode(level))
            if level.opens_text.all():
                return
            yield (
                level := self._grouped(
                    level, np.flatnonzero(_find_phrase_starts(level))
                )
            )

    def _grouped(self, level: ParseLevel, starts: np.ndarray) -> ParseLevel:
        """Merge symbols into phrases. Each polynomial hash is divided by its starting power to be position-independent."""
        size = len(level.names)
        if size > len(self._powers):
            factors = (
                np.full(size + _BLOCK_BYTES, base, np.uint64)
                for base in (_BASE, pow(_BASE, -1, 2**64))
            )
            self._powers, self._inverse_powers = map(np.cumprod, factors)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(level.names * self._powers[:size], out=prefix_sums[1:])
        boundaries = np.append(starts, size)
        hashes = _mix_hash(
            np.diff(prefix_sums[boundaries]) * self._inverse_powers[starts]
        )
        # A text already reduced to one symbol keeps its root hash while the rest of the batch is parsed.
        root_indices = np.flatnonzero(np.diff(boundaries) == 1)
        hashes[root_indices] = level.names[starts[root_indices]]
        return ParseLevel(hashes, level.bounds[boundaries], level.opens_text[starts])


def _run_length_encode(level: ParseLevel) -> ParseLevel:
    """Replace each run with a hash of its symbol and length, since coin tossing requires adjacent symbols to differ."""
    is_boundary = np.append(level.opens_text, True)
    is_boundary[1:-1] |= level.names[1:] != level.names[:-1]
    boundaries = np.flatnonzero(is_boundary)
    hashes = level.names[boundaries[:-1]]
    lengths = np.diff(boundaries)
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = _mix_hash(hashes[runs] + lengths[runs].astype(np.uint64))
    return ParseLevel(
        hashes, level.bounds[boundaries], level.opens_text[boundaries[:-1]]
    )


def _find_phrase_starts(level: ParseLevel) -> np.ndarray:
    """Label each symbol by the lowest bit that differs from its predecessor, and mark local maxima as phrase starts."""
    labels = level.names
    text_starts = np.flatnonzero(level.opens_text)
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = np.empty_like(labels)
        np.bitwise_xor(labels[1:], labels[:-1], out=diff_bits[1:])
        diff_bits[text_starts] = 1
        diff_bits &= -diff_bits
        labels = 2 * np.bitwise_count(diff_bits - 1) + (labels & diff_bits != 0)
    is_phrase_start = level.opens_text.copy()
    is_interior = ~(level.opens_text[:-2] | level.opens_text[2:])
    is_phrase_start[1:-1] |= (
        (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & is_interior
    )
    return is_phrase_start


def _iter_fingerprints(
    parser: Parser, data: np.ndarray, text_offsets: np.ndarray, sketch_size: int
) -> Iterator[str]:
    non_empty_indices = np.flatnonzero(np.diff(text_offsets)).astype(np.uint64)
    keyed_hashes = []
    for level in parser.levels(data, text_offsets):
        long_phrases = np.flatnonzero(np.diff(level.bounds) >= MIN_PHRASE_BYTES)
        phrases_per_text = np.diff(
            np.searchsorted(long_phrases, np.flatnonzero(level.opens_text)),
            append=len(long_phrases),
        )
        keyed_hashes.append(
            np.repeat(non_empty_indices << 32, phrases_per_text)
            | level.names[long_phrases] >> 32
        )
    root_hashes = np.zeros(len(text_offsets) - 1, np.uint64)
    root_hashes[non_empty_indices] = level.names

    keyed_hashes = np.sort(np.concatenate(keyed_hashes))
    keyed_hashes = np.delete(
        keyed_hashes, np.flatnonzero(keyed_hashes[1:] == keyed_hashes[:-1])
    )
    boundaries = np.searchsorted(
        keyed_hashes, np.arange(len(text_offsets), dtype=np.uint64) << 32
    )
    for root_hash, start, end in zip(root_hashes, boundaries, boundaries[1:]):
        sketch = keyed_hashes[start : min(end, start + sketch_size)].astype(">u4")
        yield f"{root_hash:016x} {sketch.tobytes().hex(' ', 4)}".rstrip()


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_FIRST
    values = (values ^ values >> 27) * _MIX_SECOND
    return values ^ values >> 31
