"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

A text starts as single characters. A priority queue holds every adjacent symbol pair that forms a
piece, highest score first with ties broken by leftmost position. The top pair is merged and the new
adjacent pairs are enqueued, until the queue is empty (Kudo and Richardson, 2018).

The sentencepiece library loads the model file and normalizes text. Every Arrow batch is also
validated against it: each newly encoded segment, plus one full text for both encoding and decoding.
A mismatch fails the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from termsieve.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    map_texts,
    cache_per_worker,
    chunk_by_weight,
)
from termsieve.llm.segments import ENCODING_SLICE_BYTES, SegmentEncoder, append_end_id

_SPACE_MARK = "▁"
_IDS_PER_SLICE = 2**20

# Segments are expensive to merge and validate, so use a large cache.
_MEMORY_BYTES = 48 * 2**20

# Appending this protobuf field to a model file disables normalization: it sets an empty character
# map, no dummy prefix and no whitespace removal.
_WITHOUT_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame, model_file: str, *, add_end: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, matching the library's ``encode`` on the full text.

    A null or empty text yields no ids except the optional end id. Non-BPE models, and models with
    user-defined symbols that merges cannot produce, fail validation against the library.
    """
    get_model = cache_per_worker(
        docs.sparkSession, Path(model_file).read_bytes(), SentencePieceModel
    )
    return map_texts(
        docs,
        lambda texts: [get_model().encode(texts, add_end)],
        "ids array<int>",
        slice_bytes=ENCODING_SLICE_BYTES,
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, which is empty for null or empty ids."""
    get_model = cache_per_worker(
        encoded_df.sparkSession, Path(model_file).read_bytes(), SentencePieceModel
    )
    ids_df = encoded_df.select("doc_id", "ids")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = (
                batch["ids"].fill_null([]) if batch["ids"].null_count else batch["ids"]
            )
            for start, stop in chunk_by_weight(
                ids.value_lengths().to_numpy(), _IDS_PER_SLICE
            ):
                yield batch[start:stop].append_column(
                    "text", get_model().decode(ids[start:stop])
                )

    return ids_df.mapInArrow(
        decode_batches, StructType([*ids_df.schema, StructField("text", StringType())])
    )


def round_trip_pieces(
    docs: DataFrame, model_file: str, *, add_end: bool = False
) -> DataFrame:
    """Fuse ``encode_pieces`` and ``decode_pieces`` to use one Python worker per task, not two."""
    get_model = cache_per_worker(
        docs.sparkSession, Path(model_file).read_bytes(), SentencePieceModel
    )

    def encode_and_decode(texts: pa.StringArray) -> list[pa.Array]:
        ids = get_model().encode(texts, add_end)
        return [ids, get_model().decode(ids)]

    output_schema = "ids array<int>, text string"
    return map_texts(
        docs, encode_and_decode, output_schema, slice_bytes=ENCODING_SLICE_BYTES
    )


def merge_by_agenda(text: str, ranks: dict[str, int]) -> list[str]:
    """Apply BPE merges to ``text`` in ``ranks`` order and return the resulting symbols."""
    get_rank, text_length = ranks.get, len(text)
    heap = [
        (rank, left, left + 2)
        for left, rank in enumerate(map(get_rank, map(add, text, text[1:])))
        if rank is not None
    ]
    heapify(heap)
    # Symbols are indexed by start offset. A stop offset of 0 marks a symbol removed by a merge.
    stops = [*range(1, text_length + 1), 0]
    prev_starts = list(range(-1, text_length))
    while heap:
        _, left, stop = heappop(heap)
        right = stops[left]
        if not right or stops[right] != stop:
            continue
        stops[left], stops[right], prev_starts[stop] = stop, 0, left
        if left and (rank := get_rank(text[prev_starts[left] : stop])) is not None:
            heappush(heap, (rank, prev_starts[left], stop))
        if (
            stop < text_length
            and (rank := get_rank(text[left : stops[stop]])) is not None
        ):
            heappush(heap, (rank, left, stops[stop]))
    return [text[start:stop] for start, stop in enumerate(stops) if stop]


class SentencePieceModel:
    """Lookup tables for one model file. Pieces are stored with space markers replaced by spaces."""

    def __init__(self, source: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=source)
        self._bare_library = SentencePieceProcessor(
            model_proto=source + _WITHOUT_NORMALIZATION
        )
        self._piece_ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._piece_ids[piece] = token_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_silent = np.array([not surface for surface in surfaces])

        scores = np.array(processor.get_score(list(self._piece_ids.values())))
        ranks = np.unique(-scores, return_inverse=True)[1]
        self._ranks = dict(zip(self._piece_ids, ranks.tolist()))
        may_cut = np.ones((256, 256), bool)
        for pair in {
            pair for piece in self._piece_ids for pair in pairwise(piece.encode())
        }:
            may_cut[pair] = False
        # Without byte fallback, a run of unknown characters maps to one id and must not be split.
        may_cut &= bool(self._byte_ids)
        self._encoder = SegmentEncoder(may_cut, self._encode_segments, _MEMORY_BYTES)

    def encode(self, texts: pa.StringArray, add_end: bool = False) -> pa.ListArray:
        """Encode a non-empty batch of texts into token ids."""
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        ids = self._encoder.encode(pa.array(normalized, pa.string()))
        _check_matches_library(
            ids[0].as_py(), self._library.encode(texts[0].as_py()), "encoding of a text"
        )
        return append_end_id(ids, self._library.eos_id() if add_end else None)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode a non-empty batch of token id lists into texts."""
        flat_ids = ids.flatten().to_numpy()
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        data, piece_offsets = get_bytes_and_offsets(self._surfaces.take(flat_ids))
        byte_strings = to_binary_array(data, piece_offsets[offsets]).to_pylist()
        texts = [
            self._text_of(flat_ids[start:stop], text_bytes)
            for (start, stop), text_bytes in zip(pairwise(offsets), byte_strings)
        ]
        _check_matches_library(
            texts[0], self._library_text(flat_ids[: offsets[1]]), "decoding of a text"
        )
        return pa.array(texts, pa.string())

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        encoded = []
        for segment in segments:
            symbols = merge_by_agenda(segment, self._ranks)
            ids = list(map(self._piece_ids.get, symbols))
            encoded.append(self._with_fallback(symbols) if None in ids else ids)
        _check_matches_library(
            encoded,
            self._bare_library.encode(segments, num_threads=1),
            "encoding of a word",
        )
        return encoded

    def _with_fallback(self, symbols: list[str]) -> list[int]:
        """Map symbols to ids, using byte fallback or else the unknown id when out of vocabulary."""
        ids, unk_id = [], self._library.unk_id()
        for symbol in symbols:
            if symbol in self._piece_ids:
                ids.append(self._piece_ids[symbol])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            elif ids[-1:] != [unk_id]:
                ids.append(unk_id)
        return ids

    def _text_of(self, ids: np.ndarray, text_bytes: bytes) -> str:
        """Decode and strip the dummy prefix, deferring to the library for irregular id sequences."""
        if (
            not text_bytes
            or self._is_silent[ids[:-1]].any()
            or self._library.is_byte(int(ids[0]))
        ):
            return self._library_text(ids)
        try:
            suffix = text_bytes[len(self._surfaces[ids[0]].as_py()) :].decode()
        except UnicodeDecodeError:
            return self._library_text(ids)
        return self._library_text(ids[:1]) + suffix

    def _library_text(self, ids: np.ndarray) -> str:
        return self._library.decode(ids.tolist()) if len(ids) else ""


def _check_matches_library(own: object, expected: object, operation: str) -> None:
    if own != expected:
        raise ValueError(f"The {operation} differs from the sentencepiece library's.")
