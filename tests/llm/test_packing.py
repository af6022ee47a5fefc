"""Tests that sequence packing preserves all token IDs, respects all three limits and keeps padding low."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from termsieve.llm.examples import EXAMPLE_SCHEMA, encode_dialogues, encode_examples
from termsieve.llm.packing import (
    Limits,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from termsieve.llm.queries import packed_pieces
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up_texts import (
    read_column_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
)

DIALOGUE_SCHEMA = "doc_id bigint, turns array<struct<role: string, text: string>>"


def ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def make_loss_mask(prompt_length: int, length: int) -> bytes:
    return bytes(prompt_length).ljust(length, b"\1")


def group_contiguous_segments(segments, key_col: str, position_col: str) -> dict:
    """Group segments by document or sequence in order, asserting they are contiguous from 0."""
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[position_col]):
        assert segment[position_col] == sum(
            previous.length for previous in groups[segment[key_col]]
        )
        groups[segment[key_col]].append(segment)
    return groups


def test_dot_product_heuristic_pairs_complementary_segments():
    prompt_lengths = [0, 0, 5, 5]
    segments = (
        Piece(i, 0, 5, 5, 5 - n, bytes(20), make_loss_mask(n, 5))
        for i, n in enumerate(prompt_lengths)
    )
    sequences = fill_sequences(
        segments, Limits(tokens=10, segments=4, loss_tokens=5), None, 4
    )
    assert [[segment.doc_id for segment in sequence] for sequence in sequences] == [
        [0, 2],
        [1, 3],
    ]


@pytest.mark.parametrize("most_padding", [None, 0])
def test_packing_respects_token_segment_and_loss_limits(spark, most_padding):
    rng = random.Random(0)
    limits = Limits(tokens=64, segments=4, loss_tokens=40)
    lengths = [rng.choice([1, 3, 10, 25, 40, 64, 150]) for _ in range(400)]

    def generate_mask(n: int) -> bytes | None:
        random_mask = bytes(rng.choices([0, 1], k=n))
        return rng.choice([None, make_loss_mask(rng.randint(0, n), n), random_mask])

    rows = [
        (i, ids_to_bytes(range(i, i + n)), generate_mask(n))
        for i, n in enumerate(lengths)
    ]
    examples_df = make_df(
        spark, [*rows, (-1, None, None), (-2, b"", b"")], EXAMPLE_SCHEMA
    )
    packed_df = pack_examples(
        examples_df, limits, most_padding=most_padding, pool_size=32
    )
    segments = packed_df.collect()

    for sequence in group_contiguous_segments(
        segments, "sequence_id", "offset"
    ).values():
        assert len(sequence) <= 4 and sum(segment.length for segment in sequence) <= 64
        assert sum(segment.n_loss for segment in sequence) <= 40
    segments_by_doc = group_contiguous_segments(segments, "doc_id", "start")
    assert len(segments_by_doc) == len(rows)
    for (doc_id, ids, mask), length in zip(rows, lengths, strict=True):
        doc_segments, effective_mask = segments_by_doc[doc_id], mask or make_loss_mask(
            0, length
        )
        assert b"".join(segment.ids for segment in doc_segments) == ids
        assert b"".join(segment.loss_mask or b"" for segment in doc_segments) == (
            mask or b""
        )
        assert all(
            segment.n_loss == sum(effective_mask[segment.start :][: segment.length])
            for segment in doc_segments
        )
        assert (
            len(doc_segments) == 1
            or most_padding == 0
            or length > 64
            or sum(effective_mask) > 40
        )

    reordered_df = examples_df.repartition(2).sortWithinPartitions("ids")
    repacked_df = pack_examples(
        reordered_df, limits, most_padding=most_padding, pool_size=32
    )
    assert_rows_equal(repacked_df, collect_sorted_rows(packed_df))


def test_encodes_edge_case_rows_and_prompts_without_truncation(
    spark, word_file, library_ids
):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    prompt_ids = library_ids("unrelated")
    encoded = [
        (doc_id, [*prompt_ids, *library_ids(text), 2])
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, ids_to_bytes(ids), make_loss_mask(len(prompt_ids), len(ids)))
        for doc_id, ids in encoded
    ]
    examples_df = encode_examples(docs_df, word_file, 2, prompt="score")
    assert_rows_equal(examples_df, expected)
    n_packed_tokens = sum(
        segment.length for segment in pack_examples(examples_df).collect()
    )
    assert n_packed_tokens == sum(len(ids) for _, ids in encoded)


@pytest.mark.parametrize("rows_per_batch", [1, 100])
def test_loss_mask_includes_only_assistant_turns(
    spark, configure, word_file, library_ids, rows_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    # Synthetic chat turns.
    dialogue = [
        ("user", "Two and two?"),
        ("assistant", "Four."),
        ("user", "Sure?"),
        ("assistant", ""),
    ]
    edge_case_turns = [
        (None, "no role"),
        ("assistant", None),
        None,
        ("assistant", "long " * 5000),
    ]
    rows = [(1, dialogue), (1, dialogue), (None, edge_case_turns), (3, []), (4, None)]

    def make_expected_example(doc_id, turns):
        messages = [turn or (None, None) for turn in turns or []]
        labeled_ids = [
            (i, role == "assistant")
            for role, text in messages
            for i in [*library_ids(text), 2]
        ]
        return (
            doc_id,
            ids_to_bytes([i for i, _ in labeled_ids]),
            bytes(has_loss for _, has_loss in labeled_ids),
        )

    examples_df = encode_dialogues(make_df(spark, rows, DIALOGUE_SCHEMA), word_file, 2)
    assert_rows_equal(examples_df, [make_expected_example(*row) for row in rows])
    assert_rows_equal(
        encode_dialogues(make_df(spark, [], DIALOGUE_SCHEMA), word_file, 2), []
    )


@pytest.mark.parametrize("mask", [b"\1", b"\1\2\0"])
def test_rejects_invalid_loss_mask(spark, mask):
    with pytest.raises(PythonException, match="loss mask of example 7"):
        pack_examples(
            make_df(spark, [(7, ids_to_bytes([1, 2, 3]), mask)], EXAMPLE_SCHEMA)
        ).collect()


def test_pads_sequences_unless_length_is_power_of_two(spark):
    limits = Limits(tokens=8, segments=1)
    rows = [
        (1, ids_to_bytes([1, 2, 3]), make_loss_mask(1, 3)),
        (2, ids_to_bytes([4] * 4), None),
    ]
    examples_df = make_df(spark, rows, EXAMPLE_SCHEMA)
    sequences_df = assemble_sequences(
        pack_examples(examples_df, limits), limits, pad_id=9
    )
    expected = [
        (
            3,
            ids_to_bytes([1, 2, 3, 9, 9, 9, 9, 9]),
            bytes([0, 1, 1, 0, 0, 0, 0, 0]),
            [2],
        ),
        (4, ids_to_bytes([4] * 4), bytes([1] * 4), [4]),
    ]
    assert_rows_equal(
        sequences_df.select("n_tokens", "ids", "loss_mask", "segments.n_loss"), expected
    )


def test_sample_documents(spark, sample_dir, library_ids):
    segments = packed_pieces(spark, sample_dir).collect()
    segments_by_doc = group_contiguous_segments(segments, "doc_id", "start")
    for doc_id, text in read_column_by_doc_id(sample_dir, "text").items():
        ids = [*library_ids(text), 2]
        assert sum(segment.length for segment in segments_by_doc[doc_id]) == len(ids)
        for segment in segments_by_doc[doc_id]:
            assert segment.doc_tokens == len(ids)
            assert segment.ids_crc32 == zlib.crc32(
                ids_to_bytes(ids[segment.start :][: segment.length])
            )
    sequences = group_contiguous_segments(segments, "sequence_id", "offset").values()
    sequence_lengths = [
        sum(segment.length for segment in sequence) for sequence in sequences
    ]
    assert max(sequence_lengths) <= 4096 and np.mean(sequence_lengths) >= 0.98 * 4096
