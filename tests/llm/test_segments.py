"""Tests that encoding with a segment cache yields the same token IDs as encoding full texts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termsieve.llm.segments import SegmentEncoder
from termsieve.llm.tokenizer_files import library_encoder, resolve_tokenizer_path
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, generate_fuzz_texts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    path = resolve_tokenizer_path(name)
    latin1_texts = [f"a{chr(code)}B {chr(code)}" for code in range(256)]
    texts = [*EDGE_CASE_TEXTS[1:], *generate_fuzz_texts(2000), *latin1_texts]
    tokenizer = Tokenizer.from_file(path)
    encoder = library_encoder(Path(path).read_bytes())
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.encode(pa.array(texts)[5:50]).to_pylist() == expected[5:50]


def test_full_cache_does_not_change_results():
    def encode(segments):
        return [list(map(ord, segment)) for segment in segments]

    encoder = SegmentEncoder(
        np.tile(np.arange(256) == 32, (256, 1)), encode, memory_bytes=500
    )
    for seed in range(20):
        texts = generate_fuzz_texts(10, seed % 7)
        assert encoder.encode(pa.array(texts)).to_pylist() == encode(texts)
