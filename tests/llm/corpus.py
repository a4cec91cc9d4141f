"""Synthetic test texts and reference implementations of the operators."""

import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactweave.session import settings
from tests.helpers import get_executed_plan

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "line",
    "lines",
    "size",
    "group",
    "bin",
    "item",
    "words",
    "places",
    "first",
    "odd.name",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İstanbul ΟΔΟΣ ß",
    "漢字 📍 é é",
    "a\x00b\r\nc",
    "so " * 3000,
]


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_word(text: str, index: int, replacement: str) -> str:
    words = text.split(" ")
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


def frame(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(table)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, plus columns with conflicting names."""
    base_df = frame(
        spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )
    return base_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def majority_bits(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    return majority_bits(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def get_sequence_lengths(rows: list, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that it is contiguous and within ``capacity``."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert all(end <= capacity for end in end_offsets.values())
    return list(end_offsets.values())


def count_key_shuffles(df: DataFrame) -> int:
    """Count the shuffles on the document key in the physical plan, with auto-broadcast joins disabled."""
    with settings(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return len(
            re.findall(
                r"Exchange hashpartitioning\((?:cast\(key|key#\d+, \d)",
                get_executed_plan(df.select("*")),
            )
        )
