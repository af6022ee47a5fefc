"""Lossless round-trip tests for the entropy coder, individual shards and the token store."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from termsieve.llm import rans
from termsieve.llm.queries import stored_token_ids
from termsieve.llm.token_shards import CorruptShardError, ShardReader, encode_shard
from termsieve.llm.token_store import read_manifest, read_token_store, write_token_store
from tests.comparison import assert_rows_equal
from tests.llm.made_up_texts import (
    read_column_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
)

SKEWED_IDS = np.random.default_rng(0).zipf(1.3, 300_001) % 1000
SEQUENCES = {
    "one id": np.array([7]),
    "one symbol": np.zeros(70_000, int),
    "exactly one span": SKEWED_IDS[: rans.SPAN_LENGTH],
    "more than 16 bits": np.arange(100_000) * 3,
    "skewed": SKEWED_IDS,
}


def make_shard(ids: np.ndarray) -> bytes:
    return encode_shard(pa.array([1]), np.array([len(ids)]), ids)


@pytest.mark.parametrize("name", SEQUENCES)
def test_shard_round_trip_is_lossless(name):
    np.testing.assert_array_equal(
        ShardReader(make_shard(SEQUENCES[name])).ids(), SEQUENCES[name]
    )


def test_compressed_size_is_close_to_entropy_bound():
    counts = np.unique(SKEWED_IDS, return_counts=True)[1]
    assert (
        8 * len(make_shard(SKEWED_IDS))
        < 1.07 * -(counts * np.log2(counts / len(SKEWED_IDS))).sum()
    )


def test_span_decodes_independently_from_checkpoint():
    frequency_table = rans.build_frequency_table(SKEWED_IDS)
    stream = rans.encode(SKEWED_IDS, frequency_table)
    stream.words[: stream.positions[6]] = stream.words[stream.positions[7] :] = 0
    span = SKEWED_IDS[6 * rans.SPAN_LENGTH : 7 * rans.SPAN_LENGTH]
    np.testing.assert_array_equal(
        rans.decode(stream, frequency_table, slice(6, 7))[0], span
    )
    reader = ShardReader(make_shard(SKEWED_IDS))
    np.testing.assert_array_equal(
        reader.ids(99_000, 140_000), SKEWED_IDS[99_000:140_000]
    )


def test_each_checksum_detects_corruption():
    # Flip one bit in the encoded words to simulate corruption.
    corrupted = bytearray(make_shard(SKEWED_IDS))
    corrupted[-1000] ^= 1
    with pytest.raises(CorruptShardError, match="shard's checksum"):
        ShardReader(bytes(corrupted))
    corrupted[-4:] = zlib.crc32(corrupted[:-4]).to_bytes(4, "little")
    with pytest.raises(CorruptShardError, match="decoded ids"):
        ShardReader(bytes(corrupted)).ids()


def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, word_file, library_ids, nothing_is_small
):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    path = str(tmp_path / "store")
    write_token_store(docs_df, path, word_file, end_id=1, ids_per_shard=10)
    assert read_manifest(spark, path).count() > 6

    rows = sorted(read_token_store(spark, path).collect(), key=lambda row: row.start)
    offset = 0
    sorted_doc_ids = sorted(
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None
    )
    assert [row.doc_id for row in rows] == [None, *sorted_doc_ids]
    for row in rows:
        assert row.start == offset
        offset += row.n_tokens
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = [
        (doc_id, [*library_ids(text), 1]) for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for min_id, max_id in [(0, 0), (3, 9), (12, 99), (50, 60)]:
        rows_in_range = [row for row in rows if row.doc_id in range(min_id, max_id + 1)]
        assert_rows_equal(
            read_token_store(spark, path, between=(min_id, max_id)), rows_in_range
        )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write_token_store(docs_df, path, word_file, end_id=1)


def test_sample_documents(spark, sample_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_column_by_doc_id(sample_dir, "text").items()):
        ids = np.array([*library_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(stored_token_ids(spark, sample_dir), expected)
