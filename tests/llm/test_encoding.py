from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from contactweave.llm import encoding
from contactweave.llm.encoding import Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

TEXT_FRAGMENTS = [
    *"ab AB.,!'\"#  \n\t\r\x0b\x1c12éΣİ漢📍́ \u0085 　",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]
FUZZ_TEXTS = EDGE_CASE_TEXTS + [
    "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed % 40)) for seed in range(3000)
]


def encode_to_lists(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    blocks = encoder.encode(pa.array(texts, pa.string()))
    return [
        text_ids.tolist()
        for ids, offsets in blocks
        for text_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(encoding, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(encoding, "MEMORY_BYTES", 50_000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert encoding._respects_word_boundaries(tokenizer)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in FUZZ_TEXTS
    ]
    assert (
        encode_to_lists(Encoder(spark, resolve_tokenizer_path(name)), FUZZ_TEXTS)
        == expected
    )


def test_multi_word_tokens_fall_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["New York"])
    tokenizer.save(str(tmp_path / "phrases.json"))
    texts = ["to New York, now", "", "New Yorks"]
    expected = [tokenizer.encode(text).ids for text in texts]
    assert (
        encode_to_lists(Encoder(spark, str(tmp_path / "phrases.json")), texts)
        == expected
    )


def test_token_id_and_length_columns_match_reference(spark, encoder, plain_ids):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 20_000)]
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", encoder.ids("text", 7), encoder.length("text")
    )
    for (_, ids, length), text in zip(sorted(encoded_df.collect()), texts, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text) + [7]
        assert length == len(plain_ids(text))
