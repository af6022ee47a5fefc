"""Encode documents, instructions and dialogues as training examples for ``packing``.

An example has a ``doc_id``, token ``ids`` and a ``loss_mask`` marking the tokens that contribute to
the loss: all tokens of a document, but only the responses in an instruction or dialogue.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.llm.batches import (
    to_binary_array,
    map_batches,
    map_texts,
    fill_null_texts,
    lengths_to_offsets,
)
from termsieve.llm.segments import ENCODING_SLICE_BYTES, append_end_id
from termsieve.llm.tokenizer_files import broadcast_encoder

EXAMPLE_SCHEMA = "doc_id bigint, ids binary, loss_mask binary"


def encode_examples(
    docs: DataFrame, tokenizer_file: str, end_id: int, *, prompt: str | None = None
) -> DataFrame:
    """Encode each row as its optional ``prompt`` column, followed by its text and ``end_id``.

    Prompt tokens are masked out of the loss. A null prompt or text is treated as empty, so every
    example contains at least ``end_id``.
    """
    if prompt:
        prompt_part = _make_part(F.col(prompt), F.lit(False), is_closed=False)
        response_part = _make_part(F.col("text"), F.lit(True), is_closed=True)
        return _encode_parts(
            docs, F.array(prompt_part, response_part), tokenizer_file, end_id
        )

    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def encode(texts: pa.StringArray) -> list[pa.BinaryArray]:
        ids = append_end_id(get_encoder().encode(texts), end_id)
        return [
            to_binary_array(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy())
        ]

    return map_texts(
        docs, encode, "ids binary", slice_bytes=ENCODING_SLICE_BYTES
    ).select(
        F.col("doc_id").cast("bigint"),
        "ids",
        F.lit(None).cast("binary").alias("loss_mask"),
    )


def encode_dialogues(
    dialogues: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Encode ``turns``, an array of ``role``/``text`` structs, appending ``end_id`` to each turn.

    Turns from ``trained_roles`` contribute to the loss, including their ``end_id``. Null text is
    treated as empty, a null role is masked out, and a null turn is both empty and masked out. A
    null or empty array produces an example with no tokens.
    """

    def turn_to_part(turn: Column) -> Column:
        is_trained = turn["role"].isin(*trained_roles).eqNullSafe(True)
        return _make_part(turn["text"], is_trained, is_closed=True)

    return _encode_parts(
        dialogues, F.transform("turns", turn_to_part), tokenizer_file, end_id
    )


def _make_part(text: Column, is_trained: Column, is_closed: bool) -> Column:
    fields = {"text": text, "bears_loss": is_trained, "is_closed": F.lit(is_closed)}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _encode_parts(
    df: DataFrame, parts: Column, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Encode each part separately so that no token spans a prompt/response boundary."""
    get_encoder = broadcast_encoder(df.sparkSession, tokenizer_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, *flags = batch["parts"].flatten().flatten()
            is_trained, is_closed = (
                flag.to_numpy(zero_copy_only=False) for flag in flags
            )
            encoded = get_encoder().encode(fill_null_texts(texts))
            bounds = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy(), bounds[1:][is_closed], end_id
            ).astype("<u4")
            lengths = np.diff(bounds) + is_closed
            offsets = lengths_to_offsets(lengths)[
                lengths_to_offsets(batch["parts"].value_lengths().fill_null(0))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(ids, offsets),
                    "loss_mask": to_binary_array(
                        np.repeat(is_trained, lengths), offsets
                    ),
                }
            )

    df = df.select(F.col("doc_id").cast("bigint"), parts.alias("parts"))
    return map_batches(df, encode, EXAMPLE_SCHEMA)
