"""Encode text columns as token ids using a ``tokenizers`` tokenizer file.

Most tokenizers never merge across word boundaries, and words repeat heavily in a corpus. Each worker therefore tokenises
each distinct word once and assembles documents from its cache, which produces the same ids several times faster.
"""

import os
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contactweave.llm.blocks import to_binary_array, iter_text_blocks

ID_TYPE = np.dtype("<u4")
BLOCK_BYTES = 4 * 2**20
MEMORY_BYTES = 64 * 2**20

_WORDS_PER_CALL = 512
# Text is split before these punctuation marks when they follow a letter, and before whitespace.
_TRAILING_PUNCTUATION = b'!"#$%&)*,.:;?'
_WHITE_SPACE = b"\t\n\x0b\x0c\r "
_PROBE_TEXT = "It's a  word,\nand\n\n Words \t é   ΟΔΟΣ é 12 3.5 漢字 \r\n" + " ".join(
    f"a{char}b c{char}{char}\nd{char}'s"
    for char in (_TRAILING_PUNCTUATION + _WHITE_SPACE).decode()
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer for text columns. Its file is read on the driver and broadcast, so executors need no local copy.

    No special tokens, truncation or padding are applied. Null text is treated as empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.greatest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        # Workers reuse their copy of a broadcast value, so the word cache stored in it persists across tasks.
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})

    def ids(self, text: Column | str, eos_id: int | None = None) -> Column:
        """Return the token ids as little-endian unsigned 32-bit integers, appending ``eos_id`` if given."""

        @F.arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_binary_array(ids, offsets)
                    for ids, offsets in self.encode(texts, eos_id)
                ]
            )

        return token_ids(text)

    def length(self, text: Column | str) -> Column:
        """Return the number of tokens in the text."""

        @F.arrow_udf("long")
        def token_count(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([np.diff(offsets) for _, offsets in self.encode(texts)])
            )

        return token_count(text)

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a flat array of token ids and the per-text offsets for each block of texts. Runs inside a task."""
        state = self._per_worker.value
        if "words" not in state:
            state["words"] = _WordCache(state["definition"])
        for block in iter_text_blocks(texts, BLOCK_BYTES):
            ids, offsets = state["words"].encode(*block)
            if eos_id is not None:
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
            yield ids, offsets


class _WordCache:
    """A cache of token ids by word. If the tokenizer crosses word boundaries, whole texts are cached instead."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(self._tokenizer)
        self._forget()

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = (
            _find_word_boundaries(data, text_offsets) if self._by_word else text_offsets
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.flatten().to_numpy().astype(ID_TYPE, copy=False), id_offsets.astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        new_ids = [
            self._tokenise(new_words.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _tokenise(self, words: pa.Array) -> pa.ListArray:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        tokens = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(tokens.word_ids, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(tokens.ids, pa.uint32()))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, starts of whitespace runs, and trailing punctuation after a letter."""
    candidates = np.flatnonzero(_byte_isin(data, _WHITE_SPACE + _TRAILING_PUNCTUATION))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    follows_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ~_byte_isin(prev3, b"\xe1\xe2\xe3")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        data[candidates] <= 0x20,
        follows_non_whitespace,
        _byte_isin(prev1, ascii_letters.encode()),
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether pre-tokenising the probe text word by word gives the same pieces as pre-tokenising it whole."""

    def split_words(text: str) -> list[str]:
        data = np.frombuffer(text.encode(), np.uint8)
        return (
            to_binary_array(data, _find_word_boundaries(data, np.array([0, len(data)])))
            .cast(pa.string())
            .to_pylist()
        )

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.pre_tokenizer is not None
        and not any(
            token.rstrip
            or token.single_word
            or len(split_words(f"a{token.content}")) > 1
            for token in added_tokens
        )
        and pre_tokenize(_PROBE_TEXT)
        == [piece for word in split_words(_PROBE_TEXT) for piece in pre_tokenize(word)]
    )
