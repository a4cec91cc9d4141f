"""Flat binary storage for token ids, with Elias-Fano encoded document boundaries instead of offset tables.

A folder contains shards in ascending ``doc_id`` order, plus a manifest:

``<shard>.ids``
    The concatenated token ids of the shard's documents, as little-endian unsigned integers of 2 or 4 bytes.
``<shard>.idx``
    An 8-byte magic number, one byte for the token id width, and two Elias-Fano sequences: the document boundaries
    and the ``doc_id`` values. Documents with a null id come last and have no entry in the second sequence.
``manifest``
    A Parquet table listing each ``shard``, its ``documents`` and ``tokens`` counts, and its token offset ``start``.

Each task attempt writes to unique file names and the manifest is written last, so it lists only complete shards.
A folder without a manifest is an uncommitted corpus.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from contactweave.folders import Folder
from contactweave.llm.blocks import to_binary_array
from contactweave.llm.elias_fano import EliasFano
from contactweave.llm.encoding import ID_TYPE, Encoder
from contactweave.llm.steps import stored, with_prefix_sums
from contactweave.operators.skew import get_shuffle_partitions

SHARD_TOKENS = 2**28
SHARD_DOCUMENTS = 2**19

_FORMAT_MAGIC = b"TOKENEF1"
_DOCUMENTS_PER_READ = 512


class TokenShard:
    """Random-access reader for the documents in one shard, for use in Spark tasks and training data loaders."""

    def __init__(self, folder: str, name: str):
        self._files, path = _resolve_filesystem(folder)
        self._ids_path = f"{path}/{name}.ids"
        with self._files.open_input_stream(f"{path}/{name}.idx") as stream:
            index = pa.BufferReader(stream.read())
        if index.read(len(_FORMAT_MAGIC)) != _FORMAT_MAGIC:
            raise ValueError(
                f"{name}.idx in {folder} is not the index of a token shard."
            )
        self._id_type = np.dtype(f"<u{index.read(1)[0]}")
        self._bounds = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._bounds.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.read(index, index + 1)[0]

    def read(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the documents in ``[start, end)`` and their boundary offsets within the shard."""
        offsets = self._bounds.select(start, end + 1)
        token_offset = int(offsets[0])
        length = int(offsets[-1] - offsets[0])
        width = self._id_type.itemsize
        with self._files.open_input_file(self._ids_path) as ids_file:
            return (
                np.frombuffer(
                    ids_file.read_at(length * width, token_offset * width),
                    self._id_type,
                    length,
                ),
                offsets,
            )

    def doc_ids(self, start: int, end: int) -> pa.Array:
        non_null_ids = self._doc_ids.select(
            min(start, self._doc_ids.count), min(end, self._doc_ids.count)
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(end - start - len(non_null_ids), pa.int64()),
            ]
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a shared folder with no existing corpus.

    A null or empty text is written as ``end_id`` alone. Rows with duplicate ids are all written, ordered by text,
    and null ids come last. A document is never split across shards, regardless of length. Only ``doc_id`` and
    ``text`` are read, so other column names cannot collide. Empty input produces an empty manifest.
    """
    target = Folder(documents.sparkSession, folder)
    if target.find("manifest"):
        raise FileExistsError(f"{target.uri} already holds a corpus.")
    uri = target.uri
    id_type = np.dtype("<u2" if max(encoder.greatest_id, end_id) < 2**16 else "<u4")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        blocks = _iter_encoded_blocks(batches, encoder, end_id)
        for shard_index in count():
            if not (block := next(blocks, None)):
                return
            name = f"{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}"
            document_count, token_count = _write_shard(
                uri, name, id_type, block, blocks, shard_tokens
            )
            yield pa.record_batch(
                {
                    "shard": [name],
                    "documents": [document_count],
                    "tokens": [token_count],
                }
            )

    sort_order = documents["doc_id"].asc_nulls_last()
    partitioned = (
        documents.select("doc_id", "text")
        .repartitionByRange(sort_order)
        .sortWithinPartitions(sort_order, "text")
    )
    shards = stored(
        partitioned.mapInArrow(
            write_partition, "shard string, documents long, tokens long"
        )
    )
    with_prefix_sums(shards, ["shard"], {"start": "tokens"}).write.parquet(
        f"{uri}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and 32-bit token ``ids``."""
    uri = Folder(spark, folder).uri

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = TokenShard(uri, entry["shard"])
            for start in range(0, len(shard), _DOCUMENTS_PER_READ):
                end = min(start + _DOCUMENTS_PER_READ, len(shard))
                token_ids, offsets = shard.read(start, end)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, end),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            token_ids.astype(ID_TYPE), offsets - offsets[0]
                        ),
                    }
                )

    manifest = spark.read.parquet(f"{uri}/manifest")
    shards = manifest.repartition(get_shuffle_partitions(manifest))
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_encoded_blocks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple]:
    """Yield the non-null ``doc_id`` values, token lengths and token ids for each block of consecutive documents."""
    for batch in batches:
        row_offset = 0
        for token_ids, offsets in encoder.encode(batch["text"], end_id):
            lengths = np.diff(offsets)
            yield batch["doc_id"].slice(
                row_offset, len(lengths)
            ).drop_null().to_numpy(), lengths, token_ids
            row_offset += len(lengths)


def _write_shard(
    folder: str,
    name: str,
    id_type: np.dtype,
    block: tuple,
    remaining_blocks: Iterator[tuple],
    shard_tokens: int,
) -> tuple[int, int]:
    """Write blocks until the shard is full or the input is exhausted, and return its document and token counts."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    doc_ids = []
    offsets = [[0]]
    document_count = 0
    token_count = 0
    with filesystem.open_output_stream(f"{path}/{name}.ids") as stream:
        while block:
            block_doc_ids, lengths, token_ids = block
            stream.write(token_ids.astype(id_type).tobytes())
            doc_ids.append(block_doc_ids)
            offsets.append(token_count + np.cumsum(lengths))
            document_count, token_count = document_count + len(
                lengths
            ), token_count + len(token_ids)
            block = (
                next(remaining_blocks, None)
                if token_count < shard_tokens and document_count < SHARD_DOCUMENTS
                else None
            )
    with filesystem.open_output_stream(f"{path}/{name}.idx") as stream:
        stream.write(_FORMAT_MAGIC + bytes([id_type.itemsize]))
        for values in (offsets, doc_ids):
            EliasFano.encode(np.concatenate(values)).write(stream)
    return document_count, token_count


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return a folder's Arrow filesystem and path. Strips ``file:`` because Hadoop does not URI-escape local paths."""
    return FileSystem.from_uri(folder.removeprefix("file:"))
