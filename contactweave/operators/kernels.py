"""Arrow kernels that run on the executors and process the rows of a single partition."""

import heapq
import json
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows per partition to buffer in memory at a time.
BLOCK_ROWS = 1_000_000

_POINTER_ESCAPES = str.maketrans({"~": "~0", "/": "~1"})

Batches = Iterable[pa.RecordBatch]


def connect_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum node of its connected component, per block of edges (a, b) sorted by pivot."""
    for edges in _blocks(batches, "pivot"):
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})


def search_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compute multi-source shortest paths over edges (member, hub) from seeds (is_hub, id, steps, source).

    The input must be sorted by part. Yields each reachable node with its minimum distance and the smallest
    source at that distance.
    """
    for block in _blocks(batches, "part"):
        edges = block.filter(block["id"].is_null())
        seeds = block.filter(block["id"].is_valid())
        members, member_idx = np.unique(edges["member"].to_numpy(), return_inverse=True)
        hubs, hub_idx = np.unique(edges["hub"].to_numpy(), return_inverse=True)
        ids = np.append(members, hubs)
        endpoints = np.stack([member_idx, len(members) + hub_idx])
        neighbours = endpoints[::-1].ravel()[np.argsort(endpoints.ravel())].tolist()
        offsets = [0, *np.cumsum(np.bincount(endpoints.ravel())).tolist()]

        seed_ids = seeds["id"].to_numpy()
        is_hub = seeds["is_hub"].to_numpy()
        nodes = np.where(
            is_hub,
            len(members) + np.searchsorted(hubs, seed_ids),
            np.searchsorted(members, seed_ids),
        )
        queue = sorted(
            zip(seeds["steps"].to_pylist(), seeds["source"].to_pylist(), nodes.tolist())
        )
        visited = {}
        while queue:
            steps, source, node = heapq.heappop(queue)
            if node not in visited:
                visited[node] = steps, source
                for neighbour in neighbours[offsets[node] : offsets[node + 1]]:
                    if neighbour not in visited:
                        heapq.heappush(queue, (steps + 1, source, neighbour))
        if visited:
            nodes, (steps, sources) = (
                np.array(list(visited)),
                np.array(list(visited.values())).T,
            )
            columns = {
                "is_hub": nodes >= len(members),
                "id": ids[nodes],
                "steps": steps.astype(np.int32),
            }
            yield pa.record_batch(columns | {"source": sources})


def sign_texts(
    batches: Batches, bands: int, band_size: int
) -> Iterator[pa.RecordBatch]:
    """Compute the MinHash bands, count and parity bits of the n-gram hashes in each (text, grams) row."""
    multipliers = (
        np.random.RandomState(1).randint(
            2**63, size=(bands, band_size), dtype=np.uint64
        )
        * 2
        + 1
    )
    for batch in batches:
        hashes = batch["grams"].flatten().to_numpy().view(np.uint64)
        sizes = batch["grams"].value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        band_keys = np.zeros((bands, len(batch)), dtype=np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            band_keys[band] ^= np.minimum.reduceat(hashes * multiplier, offsets)
        bits = np.uint64(1) << (hashes % 64)
        is_high = (hashes // 64) % 2
        yield pa.record_batch(
            {
                "text": batch["text"],
                "size": sizes,
                "low": np.bitwise_xor.reduceat(bits * (1 - is_high), offsets).view(
                    np.int64
                ),
                "high": np.bitwise_xor.reduceat(bits * is_high, offsets).view(np.int64),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * bands,
                    band_keys.T.ravel().view(np.int64),
                ),
            }
        )


def viterbi_decode(
    steps: list[list[list[float]]], emissions: pa.Array, transition_types: pa.Array
) -> pa.Array:
    """Run Viterbi decoding on each token sequence, given each token's emission scores and incoming transition type.

    ``steps[type][to][from]`` holds transition log probabilities. The last tag marks the sequence boundary.
    """
    log_probs = np.array(steps)
    boundary = log_probs.shape[1] - 1
    padded = np.pad(
        emissions.flatten().flatten().to_numpy().reshape(-1, boundary),
        [(0, 0), (0, 1)],
        constant_values=-np.inf,
    )
    tokens = zip(padded, transition_types.flatten().to_numpy())
    paths = []
    for length in emissions.value_lengths().to_pylist():
        scores = np.append(np.full(boundary, -np.inf), 0)
        backpointers = []
        for emission, transition_type in islice(tokens, length):
            path_scores = log_probs[transition_type] + scores
            backpointers.append(path_scores.argmax(axis=1))
            scores = path_scores.max(axis=1) + emission
        path = [(log_probs[0, boundary] + scores).argmax()]
        for previous_tags in backpointers[:0:-1]:
            path.append(previous_tags[path[-1]])
        paths.append(path[::-1])
    return pa.array(paths, pa.list_(pa.int32()))


def json_leaves(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Flatten each (doc_id, line) row into the path, kind and value of every JSON leaf.

    Lines must be valid JSON. For duplicate keys, the last value is kept.
    """
    decoder = json.JSONDecoder(parse_int=_RawJsonNumber, parse_float=_RawJsonNumber)
    kinds = {
        str: "string",
        _RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    for batch in batches:
        leaves = []
        for doc_id, line in zip(batch["doc_id"].to_pylist(), batch["line"].to_pylist()):
            stack = [("", decoder.decode(line))]
            while stack:
                path, value = stack.pop()
                if isinstance(value, (dict, list)) and value:
                    children = (
                        value.items() if isinstance(value, dict) else enumerate(value)
                    )
                    stack += [
                        (f"{path}/{str(key).translate(_POINTER_ESCAPES)}", child)
                        for key, child in children
                    ]
                else:
                    text = (
                        json.dumps(value)
                        if isinstance(value, bool)
                        else value if isinstance(value, str) else None
                    )
                    leaves.append((doc_id, path, kinds[type(value)], text))
        if leaves:
            yield pa.record_batch(
                [_to_utf8_array(column) for column in zip(*leaves)],
                ["doc_id", "path", "kind", "value"],
            )


class _RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def _to_utf8_array(values: Iterable[str | None]) -> pa.Array:
    """Build an Arrow string array, replacing unpaired surrogates with a question mark as Spark does.

    JSON can represent unpaired surrogates, but UTF-8 cannot.
    """
    return pa.array(
        [None if value is None else value.encode(errors="replace") for value in values],
        pa.string(),
    )


def _blocks(batches: Batches, sort_key: str) -> Iterator[pa.Table]:
    """Split a sorted partition into blocks of about ``BLOCK_ROWS`` rows, keeping rows with the same key together."""
    buffer, row_count = [], 0
    for batch in batches:
        if row_count >= BLOCK_ROWS:
            last_key = buffer[-1][sort_key][-1].as_py()
            split_idx = np.searchsorted(
                batch[sort_key].to_numpy(), last_key, side="right"
            )
            if split_idx < len(batch):
                yield pa.Table.from_batches([*buffer, batch.slice(0, split_idx)])
                buffer = []
                row_count = 0
                batch = batch.slice(split_idx)
        if len(batch):
            buffer.append(batch)
            row_count += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
