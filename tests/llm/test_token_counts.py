"""Compare token counts with the tokenizers library, and the transducer scan with a sequential run."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termsieve.llm import transducer
from termsieve.llm.queries import token_counts
from termsieve.llm.token_counts import TokenCounter, count_tokens
from termsieve.llm.tokenizer_files import resolve_tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.made_up_texts import (
    read_column_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
    generate_fuzz_texts,
)


@pytest.fixture(scope="module")
def counter(word_file):
    return TokenCounter(Path(word_file).read_bytes())


def test_scan_handles_non_synchronizing_transducer(monkeypatch):
    def step(state, symbol):
        return (state + symbol) % 7, state - 3

    monkeypatch.setattr(transducer, "_TABLE_BITS", 3)
    monkeypatch.setattr(transducer, "_MOST_STATES", 2)
    chunks = np.random.default_rng(0).integers(0, 5, (37, 30), np.uint32)
    state, counts = 0, []
    for symbol in chunks.ravel().tolist():
        state, count = step(state, symbol)
        counts.append(count)
    state_machine = transducer.Transducer(0, step)
    for _ in range(2):
        assert (
            state_machine.running_counts(chunks).tolist()
            == np.cumsum(counts)[29::30].tolist()
        )


@pytest.mark.parametrize("chunk_length", [1, 7, 256])
def test_counts_are_independent_of_chunk_boundaries(counter, library_ids, chunk_length):
    texts = [*generate_fuzz_texts(1500), "ab" * 2000, "!" * 1001]
    expected = [len(library_ids(text)) for text in texts]
    assert counter.count(pa.array(texts), chunk_length).tolist() == expected


def test_counts_match_library_on_concatenated_vocab_tokens(
    counter, library_ids, word_file
):
    tokens = sorted(
        t.removesuffix("</w>") for t in Tokenizer.from_file(word_file).get_vocab()
    )
    sampled_indices = np.random.default_rng(0).integers(len(tokens), size=(3000, 3))
    texts = ["".join(tokens[i] for i in indices) for indices in sampled_indices]
    assert counter.count(pa.array(texts)).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_edge_case_rows(spark, word_file, library_ids):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        count_tokens(make_documents_df(spark, make_edge_case_rows()), word_file),
        expected,
    )


def test_sample_documents(spark, sample_dir, library_ids):
    counts = {
        doc_id: len(library_ids(text))
        for doc_id, text in read_column_by_doc_id(sample_dir, "text").items()
    }
    actual_df = token_counts(spark, sample_dir).drop("n_bytes")
    assert_rows_equal(
        actual_df, [(doc_id, n, n > 2048) for doc_id, n in counts.items()]
    )


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="word BPE"):
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        )
