"""Find candidate pairs of lines by fingerprint Hamming distance and length, using only DataFrame functions.

Fingerprints are split into blocks so that any two close fingerprints nearly match in at least one block. Lines with the
same block value form a cell, which is shuffled as one row. Cells with close values are joined, and their lines are
compared in chunks of similar length. The search is exact and examines a small but fixed fraction of all pairs.
"""

from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.llm.steps import stored
from contactweave.operators.skew import get_shuffle_partitions

# Maximum Hamming distance between the values of two joined cells.
_BLOCK_RADIUS = 2
_CHUNK_LINES = 16
# Larger cells are salted into tiles of about this many lines.
_TILE_LINES = 1024
_SAMPLE_STEP = 16
_MEMBER_COLUMNS = ("group", "length", "fingerprint", "line")


@dataclass(frozen=True)
class Block:
    """A contiguous range of fingerprint bits. Two fingerprints match on it if fewer than ``rank`` of those bits differ."""

    bits: range
    rank: int

    def value(self, fingerprint: Column) -> Column:
        return fingerprint.bitwiseAND(
            _signed_long_literal(sum(1 << bit for bit in self.bits))
        )

    def accepts(self, diff_bits: Column) -> Column:
        return F.bit_count(self.value(diff_bits)) < self.rank

    def lowered(self) -> "Block":
        """Return this block shifted to start at bit 0."""
        return Block(range(len(self.bits)), self.rank)

    def masks(self) -> list[int]:
        """Return masks of about half the bits, such that any set of fewer than ``rank`` bits is disjoint from one mask.

        Each bit is labelled with a binary vector of length ``rank``, and each nonzero vector masks the bits whose labels
        are not orthogonal to it. Fewer than ``rank`` labels cannot span the space, so some vector is orthogonal to all.
        """
        vectors = range(2**self.rank - 1, 0, -1)
        labels = list(zip(self.bits, cycle(vectors)))
        return [
            sum(1 << bit for bit, label in labels if (label & vector).bit_count() % 2)
            for vector in vectors
        ]


@dataclass(frozen=True)
class LineMatchThresholds:
    """Thresholds for treating two distinct normalised lines as near duplicates.

    Lines match if their fingerprints are within Hamming distance ``max_bits`` and their edit distance is at most
    ``1 - min_similarity`` times the longer line's length. Every such pair is found.
    """

    min_similarity: float = 0.8
    max_bits: int = 10

    def blocks(self) -> list[Block]:
        """Return blocks whose ranks sum to ``max_bits + 1``, so any pair within ``max_bits`` matches on at least one."""
        num_blocks = self.max_bits // (_BLOCK_RADIUS + 1) + 1
        return [
            Block(
                range(64 * i // num_blocks, 64 * (i + 1) // num_blocks),
                rank=(self.max_bits + 1 + i) // num_blocks,
            )
            for i in range(num_blocks)
        ]

    def masks(self) -> list[int]:
        """Return bit masks such that any two fingerprints within ``max_bits`` agree under at least one mask."""
        return [mask for block in self.blocks() for mask in block.masks()]

    def allowed_edits(self, length: Column) -> Column:
        """Return the maximum edit distance given the longer line's length. The epsilon offsets floating-point error."""
        return (length * (1 - self.min_similarity) + 5e-7).cast("int")

    def reaches(self, length: Column, longer_length: Column) -> Column:
        """Return whether a line of ``length`` is long enough to match one of ``longer_length``."""
        return longer_length - length <= self.allowed_edits(longer_length)

    def is_close(self, line: Column, other: Column) -> Column:
        """Return whether two lines pass the ``fingerprint`` and ``length`` filters. Their text still needs verifying."""
        lengths = line["length"], other["length"]
        return (
            F.bit_count(_xor_fingerprints(line, other)) <= self.max_bits
        ) & self.reaches(F.least(*lengths), F.greatest(*lengths))


class LineSearch:
    """Candidate search over the given lines or any subset. Each needs a ``line`` id, ``fingerprint`` and ``length``."""

    def __init__(self, lines: DataFrame, thresholds: LineMatchThresholds):
        self._likeness = thresholds
        self._blocks = thresholds.blocks()
        sampled_cells = self._in_cells(
            lines.filter(f"line % {_SAMPLE_STEP} = 0"), self._blocks
        ).groupBy("block", "value")
        tile_counts = sampled_cells.agg(
            F.ceil(F.count("*") * _SAMPLE_STEP / _TILE_LINES).alias("tiles")
        )
        self._large_cells = stored(tile_counts.filter("tiles > 1"))

    def nearby_pairs(self, lines: DataFrame, offset: int) -> DataFrame:
        """Return the candidate pairs (a, b) that are ``offset`` positions apart in a tile sorted by length.

        This yields at most a few pairs per line, yet covers nearly every line that has many variants.
        """

        def get_member(place: Column) -> Column:
            sort_key = F.get("order", place)
            index = F.array_position("turns", sort_key).cast("int") - 1
            fields = [
                F.get(f"{name}s", index).alias(name) for name in ("line", "fingerprint")
            ]
            return F.struct(
                *fields, F.shiftright(sort_key, 32).cast("int").alias("length")
            )

        # Spark sorts by a single numeric key much faster than by two, so the tile id and sort key are one long each.
        tiled_lines = self._in_tiles(lines, self._blocks).selectExpr(
            "xxhash64(block, value, tile) as tile",
            f"shiftleft(bigint(length), 32) + hash(line, block) + {2**31} as turn",
            "line",
            "fingerprint",
        )
        tiles = (
            tiled_lines.repartition("tile")
            .groupBy("tile")
            .agg(*_collect_column_lists("turn", "line", "fingerprint"))
        )
        exploded = tiles.selectExpr("*", "sort_array(turns) as order").selectExpr(
            "*", "posexplode_outer(order) as (place, turn)"
        )
        place = F.col("place")
        pairs = exploded.select(
            get_member(place).alias("own"), get_member(place - offset).alias("other")
        )
        return _to_ordered_pairs(
            pairs.filter(self._likeness.is_close(F.col("own"), F.col("other")))
        )

    def pairs_across_groups(self, lines: DataFrame) -> list[DataFrame]:
        """Return each candidate pair (a, b) once, excluding pairs whose lines share a non-null ``group``.

        There is one DataFrame per block. Materialising them sequentially keeps only one shuffle on disk at a time.
        Blocks of the same size and rank differ only in their data, so their generated code is compiled once.
        """
        return [
            self._close_lines(
                _find_candidate_tile_pairs(self._cells(lines, block), block.lowered()),
                block,
            )
            for block in self._blocks
        ]

    def _in_cells(self, lines: DataFrame, blocks: list[Block]) -> DataFrame:
        cell_keys = [
            F.struct(
                F.lit(block.bits.start).alias("block"),
                block.value(F.col("fingerprint")).alias("value"),
            )
            for block in blocks
        ]
        return lines.select("*", F.inline(F.array(*cell_keys)))

    def _in_tiles(self, lines: DataFrame, blocks: list[Block]) -> DataFrame:
        with_tile_counts = self._in_cells(lines, blocks).join(
            self._large_cells, ["block", "value"], "left"
        )
        return with_tile_counts.withColumn(
            "tile", F.expr("pmod(xxhash64(line, block), nvl(tiles, 1))")
        )

    def _cells(self, lines: DataFrame, block: Block) -> DataFrame:
        """Return one row per tile, with the block ``value`` shifted to bit 0 and the tile's lines in ``chunks``.

        A chunk's ``group`` is set if all its lines share it. ``groups`` is null unless a line in the tile has a group.
        Sorting the lines only reduces comparisons and does not affect the result.
        """

        def build_chunk(start: Column) -> Column:
            chunk = {
                name: F.slice(f"{name}s", start, _CHUNK_LINES)
                for name in _MEMBER_COLUMNS
            }
            groups = chunk["group"]
            shared_group = F.when(F.size(F.array_distinct(groups)) == 1, groups[0])
            return F.struct(
                F.array_min(chunk["length"]).alias("shortest"),
                F.array_max(chunk["length"]).alias("longest"),
                F.when(groups[0] == F.element_at(groups, -1), shared_group).alias(
                    "group"
                ),
                *[values.alias(f"{name}s") for name, values in chunk.items()],
            )

        shifted_value = F.shiftrightunsigned("value", block.bits.start)
        tiled_lines = (
            self._in_tiles(lines, [block])
            .withColumn("value", shifted_value)
            .repartition("value", "tile")
        )
        sorted_lines = tiled_lines.sortWithinPartitions(
            "value", "tile", "group", "length"
        )
        # Wrap each group in a struct because collect_list drops nulls.
        group_list = F.when(
            F.count("group") > 0, F.collect_list(F.struct("group"))["group"]
        ).alias("groups")
        tiles = sorted_lines.groupBy("value", "tile").agg(
            group_list, *_collect_column_lists("length", "fingerprint", "line")
        )
        chunk_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(_CHUNK_LINES))
        return tiles.select(
            "value", "tile", F.transform(chunk_starts, build_chunk).alias("chunks")
        )

    def _close_lines(self, tile_pairs: DataFrame, block: Block) -> DataFrame:
        """Return the candidate line pairs within these tile pairs, excluding those found by an earlier block.

        Nearly all comparisons fail, so a chunk's fingerprints are unpacked into columns and rejected by a single filter.
        The outer variants of ``explode`` are used only to skip Spark's empty-array checks; the arrays are never empty.
        """
        thresholds = self._likeness
        chunk = F.col("chunk")
        other_chunk = F.col("others")
        probes = {
            f"probe_{i}": F.coalesce(
                F.get(chunk["fingerprints"], i), chunk["fingerprints"][0], F.lit(0)
            )
            for i in range(_CHUNK_LINES)
        }
        chunks = tile_pairs.withColumn("chunk", F.explode_outer("chunks")).withColumns(
            probes
        )
        chunks = chunks.withColumn("others", F.explode_outer("other_chunks")).filter(
            thresholds.reaches(chunk["longest"], other_chunk["shortest"])
            & thresholds.reaches(other_chunk["longest"], chunk["shortest"])
            & _in_different_groups(chunk, other_chunk)
        )
        hits = chunks.select(
            "*",
            F.posexplode_outer(other_chunk["fingerprints"]).alias(
                "other_place", "probed"
            ),
        ).filter(
            " or ".join(
                f"bit_count({probe} ^ probed) <= {thresholds.max_bits}"
                for probe in probes
            )
        )
        hits = hits.select(
            "*", F.posexplode_outer(chunk["fingerprints"]).alias("own_place", "probe")
        )
        line, other = F.col("own"), F.col("other")
        pairs = hits.filter(
            f"bit_count(probe ^ probed) <= {thresholds.max_bits}"
        ).select(
            "is_one_tile",
            _get_chunk_member(chunk, "own_place").alias("own"),
            _get_chunk_member(other_chunk, "other_place").alias("other"),
        )
        earlier_ranks = [
            other_block.rank if other_block.bits.start < block.bits.start else 0
            for other_block in self._blocks
        ]
        pairs = pairs.withColumn("ranks", F.explode(F.array(F.lit(earlier_ranks))))
        for block_index, other_block in enumerate(self._blocks):
            pairs = pairs.filter(
                F.bit_count(other_block.value(_xor_fingerprints(line, other)))
                >= F.col("ranks")[block_index]
            )
        is_canonical_pair = ~F.col("is_one_tile") | (line["line"] < other["line"])
        return _to_ordered_pairs(
            pairs.filter(
                is_canonical_pair
                & _in_different_groups(line, other)
                & thresholds.is_close(line, other)
            )
        )


def _find_candidate_tile_pairs(tiles: DataFrame, block: Block) -> DataFrame:
    """Return each pair of tiles that match on the block, emitted only for the first mask under which they agree."""
    masks = [_signed_long_literal(mask) for mask in dict.fromkeys(block.masks())]
    bucketed = tiles.withColumn("mask", F.explode(F.array(*masks))).withColumn(
        "bucket", F.expr("value & mask")
    )
    # An explicit partition count stops Spark from coalescing partitions that are small only before the join.
    partitioned = bucketed.repartition(get_shuffle_partitions(tiles), "mask", "bucket")
    # Rename columns only after the self-join, so Spark sees identical sides and reuses the shuffle.
    joined = partitioned.alias("own").join(
        partitioned.alias("other").hint("merge"), ["mask", "bucket"]
    )
    diff_bits = F.expr("own.value ^ other.value")
    first_mask = F.coalesce(
        *[F.when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in masks]
    )
    is_ordered = F.expr(
        "own.value < other.value or own.value = other.value and own.tile <= other.tile"
    )
    return joined.filter(
        block.accepts(diff_bits) & is_ordered & (F.col("mask") == first_mask)
    ).selectExpr(
        "own.chunks",
        "other.chunks as other_chunks",
        "own.value = other.value and own.tile = other.tile as is_one_tile",
    )


def _collect_column_lists(*names: str) -> list[Column]:
    """Collect one list per column, all in the same row order. This is much cheaper than one list of structs."""
    return [F.collect_list(name).alias(f"{name}s") for name in names]


def _get_chunk_member(chunk: Column, place: str) -> Column:
    return F.struct(
        *[chunk[f"{name}s"][F.col(place)].alias(name) for name in _MEMBER_COLUMNS]
    )


def _in_different_groups(item: Column, other: Column) -> Column:
    return F.coalesce(item["group"] != other["group"], F.lit(True))


def _xor_fingerprints(line: Column, other: Column) -> Column:
    return line["fingerprint"].bitwiseXOR(other["fingerprint"])


def _to_ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Return the ``own`` and ``other`` line ids in ascending order as (a, b), with the longer line's ``length``."""
    return pairs.selectExpr(
        "least(own.line, other.line) as a",
        "greatest(own.line, other.line) as b",
        "greatest(own.length, other.length) as length",
    )


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")
