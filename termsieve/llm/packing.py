"""Pack examples into training sequences using vector bin packing.

Each sequence has three limits: tokens, segments and loss tokens (tokens that contribute to the
loss). Sequences are filled with the dot-product heuristic: among the pieces that fit, pick the one
whose demand vector has the largest dot product with the remaining capacity, both normalized by the
limits. See Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).

Examples and pieces store their token ``ids`` as little-endian uint32. ``loss_mask`` has one byte
per token, 1 for a loss token and 0 otherwise. A null mask means every token is a loss token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termsieve.llm.batches import map_batches

POOL_SIZE = 1024

_ID_BYTES = 4
_EXAMPLE_COLUMNS = ("doc_id", "ids", "loss_mask")
_PIECES_PER_BATCH = 1024

# Low bits of a sequence id that hold the per-partition counter; the high bits are the partition id.
_SEQUENCE_NUMBER_BITS = 32


@dataclass(frozen=True)
class Limits:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"Limits must be positive: {self}")


class Piece(NamedTuple):
    """A slice of an example: ``length`` tokens from ``start``, including ``n_loss`` loss tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    n_loss: int
    ids: bytes
    loss_mask: bytes | None

    def part(self, start: int, stop: int) -> Piece:
        """Return the tokens in ``[start, stop)`` as a new piece."""
        mask = self.loss_mask and self.loss_mask[start:stop]
        return self._replace(
            start=self.start + start,
            length=stop - start,
            n_loss=mask.count(1) if mask else stop - start,
            ids=self.ids[start * _ID_BYTES : stop * _ID_BYTES],
            loss_mask=mask,
        )

    def furthest_stop(self, start: int, token_budget: int, loss_budget: int) -> int:
        """Return the exclusive end of the longest slice from ``start`` that fits both budgets."""
        if self.loss_mask is None:
            return min(self.length, start + min(token_budget, loss_budget))
        mask_cumsum = np.frombuffer(self.loss_mask, np.uint8)[
            start : start + token_budget
        ].cumsum()
        return start + int(mask_cumsum.searchsorted(loss_budget, "right"))


_PACKED_PIECE_SCHEMA = pa.schema(
    (name, pa.binary() if name in ("ids", "loss_mask") else pa.int64())
    for name in (*Piece._fields, "sequence_id", "offset")
)


def pack_examples(
    examples: DataFrame,
    limits: Limits = Limits(),
    *,
    most_padding: int | None = None,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack examples, returning one row per ``Piece`` with its ``sequence_id`` and ``offset``.

    Pieces in a sequence are contiguous from offset 0. By default, an example is split only if it
    exceeds a limit on its own. If ``most_padding`` is set, a sequence that would need more padding
    than that is filled with a prefix of another example. Every token belongs to exactly one piece,
    so empty examples produce no rows. A loss mask that does not match its ids raises an error.

    Examples are partitioned and sorted by content hash, which mixes the sources and makes task
    retries deterministic. Each task selects from ``pool_size`` candidate pieces at a time, breaking
    ties by lowest slot index. The layout depends on the number of shuffle partitions.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = fill_sequences(
            _pieces(batches, limits), limits, most_padding, pool_size
        )
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_NUMBER_BITS)
        rows = (
            row
            for seq, seq_id in zip(sequences, sequence_ids)
            for row in _assign_offsets(seq, seq_id)
        )
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch_rows)], _PACKED_PIECE_SCHEMA
            )

    return (
        examples.where(F.length("ids") > 0)
        .select(F.xxhash64(*_EXAMPLE_COLUMNS).alias("draw"), *_EXAMPLE_COLUMNS)
        .repartition("draw")
        .sortWithinPartitions("draw", "doc_id")
        .drop("draw")
        .transform(map_batches, pack_partition, from_arrow_schema(_PACKED_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, limits: Limits = Limits(), pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with ``n_tokens``, ``ids``, ``loss_mask`` and ``segments``.

    Sequences are padded to the token limit with ``pad_id``, unless their length is already a power
    of two. The mask is never null, and padding is excluded from the loss.
    """
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        limits.tokens - F.col("n_tokens")
    )

    def concat_and_pad(field: str, pad_value: bytes) -> Column:
        values = F.aggregate(
            F.col("pieces")[field], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.concat(values, _repeated(pad_value, n_padding)).alias(field)

    mask = F.coalesce("loss_mask", _repeated(b"\1", F.col("length"))).alias("loss_mask")
    piece_struct = F.struct("offset", "length", "n_loss", "doc_id", "ids", mask)
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            concat_and_pad("ids", pad_id.to_bytes(_ID_BYTES, "little")),
            concat_and_pad("loss_mask", b"\0"),
            F.transform(
                "pieces", lambda piece: piece.dropFields("ids", "loss_mask")
            ).alias("segments"),
        )
    )


def fill_sequences(
    pieces: Iterator[Piece], limits: Limits, most_padding: int | None, pool_size: int
) -> Iterator[list[Piece]]:
    """Greedily fill sequences from a pool of pieces. Each piece must fit in an empty sequence."""
    pool = _PiecePool(pieces, limits, pool_size)
    while True:
        sequence = []
        token_budget = limits.tokens
        loss_budget = limits.loss_tokens
        while token_budget and (segment_budget := limits.segments - len(sequence)):
            piece = pool.take_best(token_budget, segment_budget, loss_budget)
            if (
                piece is None
                and most_padding is not None
                and min(token_budget, loss_budget) > most_padding
            ):
                piece = pool.take_start(token_budget, loss_budget)
            if piece is None:
                break
            sequence.append(piece)
            token_budget = token_budget - piece.length
            loss_budget = loss_budget - piece.n_loss
        if not sequence:
            return
        yield sequence


class _PiecePool:
    """Fixed-size pool of candidate pieces. A slot is refilled as soon as its piece is removed."""

    def __init__(self, pieces: Iterator[Piece], limits: Limits, size: int) -> None:
        self._coming = pieces
        self._scales = (
            np.array([limits.tokens, limits.segments, limits.loss_tokens], float) ** -2
        )
        self._pieces: list[Piece | None] = [None] * size
        self._demands = np.zeros((3, size))
        for slot in range(size):
            self._put(slot, next(pieces, None))

    def take_best(
        self, token_budget: int, segment_budget: int, loss_budget: int
    ) -> Piece | None:
        """Remove and return the piece with the largest dot product that fits the budgets, if any."""
        dot_products = (
            self._scales * (token_budget, segment_budget, loss_budget)
        ) @ self._demands
        dot_products *= (self._demands[0] <= token_budget) & (
            self._demands[2] <= loss_budget
        )
        slot = dot_products.argmax()
        if not dot_products[slot]:
            return None
        piece = self._pieces[slot]
        self._put(slot, next(self._coming, None))
        return piece

    def take_start(self, token_budget: int, loss_budget: int) -> Piece | None:
        """Split the longest piece and return the prefix that fits. Use when no whole piece fits."""
        slot = self._demands[0].argmax()
        if (piece := self._pieces[slot]) is None:
            return None
        prefix_length = piece.furthest_stop(0, token_budget, loss_budget)
        self._put(slot, piece.part(prefix_length, piece.length))
        return piece.part(0, prefix_length)

    def _put(self, slot: int, piece: Piece | None) -> None:
        self._pieces[slot] = piece
        self._demands[:, slot] = (piece.length, 1, piece.n_loss) if piece else 0


def _pieces(batches: Iterable[pa.RecordBatch], limits: Limits) -> Iterator[Piece]:
    """Split each example into the fewest pieces that each fit in an empty sequence."""
    for batch in batches:
        for doc_id, ids, mask in zip(
            *(batch[name].to_pylist() for name in _EXAMPLE_COLUMNS)
        ):
            start, length = 0, len(ids) // _ID_BYTES
            if mask is not None and (len(mask) != length or mask.strip(b"\0\1")):
                raise ValueError(
                    f"The loss mask of example {doc_id} needs a 0 or 1 for each id."
                )
            example = Piece(
                doc_id, 0, length, length, mask.count(1) if mask else length, ids, mask
            )
            while start < length:
                stop = example.furthest_stop(start, limits.tokens, limits.loss_tokens)
                yield example.part(start, stop)
                start = stop


def _repeated(value: bytes, times: Column) -> Column:
    return F.unhex(F.repeat(F.lit(value.hex()), times.cast("int")))


def _assign_offsets(sequence: list[Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        yield *piece, sequence_id, offset
        offset += piece.length
