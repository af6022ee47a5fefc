"""Tests for BPE merging and decoding against the sentencepiece library."""

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from termsieve.llm import sentence_pieces
from termsieve.llm.queries import sentencepiece_round_trip
from termsieve.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
    merge_by_agenda,
    round_trip_pieces,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.made_up_texts import (
    read_column_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
    generate_fuzz_texts,
)


@pytest.fixture(scope="module")
def library(piece_file):
    return SentencePieceProcessor(model_file=piece_file)


@pytest.fixture
def model(piece_file):
    return SentencePieceModel(Path(piece_file).read_bytes())


def test_merges_by_rank_with_leftmost_tie_break():
    assert merge_by_agenda("abc", {"ab": 1, "bc": 0}) == ["a", "bc"]
    assert merge_by_agenda("abc", {"ab": 0, "bc": 0}) == ["ab", "c"]
    assert merge_by_agenda("aaaaa", {"aa": 0, "aaa": 1}) == ["aa", "aaa"]
    assert merge_by_agenda("", {}) == []


def test_encode_matches_library_on_fuzz_texts_and_repeated_spaces(model, library):
    texts = [*generate_fuzz_texts(3000), *(f"a{' ' * n}b{' ' * n}" for n in range(40))]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_library_on_random_ids(model, library):
    rng = random.Random(0)
    token_ids = [
        0,
        1,
        2,
        35,
        198,
        172,
        229,
        153,
        132,
        259,
        272,
        263,
        library.piece_to_id("▁"),
    ]
    sequences = [rng.choices(token_ids, k=rng.randint(1, 6)) for _ in range(5000)]
    assert model.decode(
        pa.array(sequences, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(sequences)


def test_encode_raises_on_library_mismatch(model, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_by_agenda", lambda text, ranks: list(text)
    )
    with pytest.raises(ValueError, match="differs"):
        model.encode(pa.array(["", "the"]))


def test_edge_case_rows(spark, piece_file, library):
    encoded_df = encode_pieces(
        make_documents_df(spark, make_edge_case_rows()), piece_file
    )
    expected_ids = [
        (doc_id, library.encode(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, ids, library.decode(ids) if ids else "")
        for doc_id, ids in expected_ids
    ]
    assert_rows_equal(decode_pieces(encoded_df, piece_file), expected)
    assert_rows_equal(
        round_trip_pieces(make_documents_df(spark, make_edge_case_rows()), piece_file),
        expected,
    )
    null_ids_df = make_df(spark, [(1, None)], "doc_id bigint, ids array<int>")
    assert_rows_equal(decode_pieces(null_ids_df, piece_file), [(1, None, "")])


def test_sample_documents(spark, sample_dir, library):
    def compute_count_and_digests(text):
        ids = library.encode(text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in read_column_by_doc_id(sample_dir, "text").items()
    ]
    assert_rows_equal(sentencepiece_round_trip(spark, sample_dir), expected)
