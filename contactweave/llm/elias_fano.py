"""Elias-Fano encoding: stores n sorted integers spanning a range u in about 2 + log2(u / n) bits each, with random access."""

import struct
from dataclasses import dataclass

import numpy as np

# Sampling interval of the select index. The 32-bit position of every Nth set upper bit is stored to bound lookup scans.
SELECT_STEP = 256

# Value count, minimum value, low bits per value, size of the upper bit vector in bytes.
_HEADER_FORMAT = "<IqBI"


@dataclass(frozen=True)
class EliasFano:
    """Sorted offsets from ``base``. Low bits are packed in ``lower``; value i sets bit i + (its high bits) in ``upper``."""

    count: int
    base: int
    low_width: int
    lower: np.ndarray
    upper: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of fewer than 2**30 signed 64-bit values. Duplicates are allowed."""
        values = np.asarray(values, np.int64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs ascending values.")
        count = len(values)
        if not count:
            return cls(
                0,
                0,
                0,
                np.empty(0, np.uint8),
                np.empty(0, np.uint8),
                np.empty(0, "<u4"),
            )
        offsets = (values - values[0]).view(np.uint64)
        low_width = max(0, (int(offsets[-1]) // count).bit_length() - 1)
        lower = np.unpackbits(
            offsets.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        set_positions = (offsets >> low_width).astype(np.int64) + np.arange(count)
        upper = np.zeros(set_positions[-1] + 1, bool)
        upper[set_positions] = True
        packed = [
            np.packbits(bits, bitorder="little")
            for bits in (lower[:, :low_width], upper)
        ]
        return cls(
            count,
            int(values[0]),
            low_width,
            *packed,
            set_positions[::SELECT_STEP].astype("<u4"),
        )

    @classmethod
    def read(cls, stream) -> "EliasFano":
        """Deserialise a sequence written by ``write`` from the stream's current position."""
        count, base, low_width, upper_bytes = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        lower = np.frombuffer(stream.read(-(-count * low_width // 8)), np.uint8)
        upper = np.frombuffer(stream.read(upper_bytes), np.uint8)
        samples = np.frombuffer(stream.read(4 * -(-count // SELECT_STEP)), "<u4")
        return cls(count, base, low_width, lower, upper, samples)

    def write(self, stream) -> None:
        stream.write(
            struct.pack(
                _HEADER_FORMAT, self.count, self.base, self.low_width, len(self.upper)
            )
        )
        for part in (self.lower, self.upper, self.samples):
            stream.write(part.tobytes())

    def select(self, start: int, end: int) -> np.ndarray:
        """Return the values at indices ``[start, end)``, decoding only the bits between the nearest samples."""
        if not 0 <= start <= end <= self.count:
            raise IndexError(
                f"There are no values {start} to {end} among {self.count}."
            )
        if start == end:
            return np.empty(0, np.int64)
        sample, offset = divmod(start, SELECT_STEP)
        next_sample = -(-end // SELECT_STEP)
        start_bit = int(self.samples[sample])
        stop_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.upper)
        )
        set_positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.upper, start_bit, stop_bit))[
                offset : offset + end - start
            ]
        )
        high = (set_positions - np.arange(start, end)) << self.low_width
        low = _unpack_bits(
            self.lower, start * self.low_width, end * self.low_width
        ).reshape(end - start, self.low_width)
        return high + low @ (1 << np.arange(self.low_width)) + self.base


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
