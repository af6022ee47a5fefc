"""Binary shard format: the token ids of consecutive documents, compressed with rANS.

A shard consists of the magic bytes, four counts, the sections defined by ``_get_section_layout``,
and a CRC-32 of all preceding bytes. Numbers are little-endian. Each span also has a CRC-32 of its
token ids, which is verified after decoding.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from termsieve.llm import rans
from termsieve.llm.batches import lengths_to_offsets

_MAGIC = b"TSRANS01"
_HEADER_FORMAT = "<8s4Q"
_TRAILER_BYTES = 4


class CorruptShardError(ValueError):
    """Raised when a shard fails an integrity check."""


def encode_shard(
    doc_ids: pa.Int64Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize documents with token counts ``lengths``. Requires at least one token in total."""
    token_ids = token_ids.astype("<u4", copy=False)
    frequency_table = rans.build_frequency_table(token_ids)
    stream = rans.encode(token_ids, frequency_table)
    values = {
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "lengths": lengths,
        "checksums": _compute_span_checksums(token_ids),
        "id_is_null": doc_ids.is_null().to_numpy(zero_copy_only=False),
        **frequency_table._asdict(),
        **stream._asdict(),
    }
    counts = (
        len(doc_ids),
        len(frequency_table.symbols),
        len(stream.positions),
        len(stream.words),
    )
    sections = (
        np.asarray(values[name], dtype).tobytes()
        for name, dtype, _ in _get_section_layout(*counts)
    )
    body = b"".join([struct.pack(_HEADER_FORMAT, _MAGIC, *counts), *sections])
    return body + _build_trailer(body)


class ShardReader:
    """Reads a shard. Document ``i`` has id ``doc_ids[i]`` and tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, data: bytes) -> None:
        body = memoryview(data)[:-_TRAILER_BYTES]
        trailer = data[-_TRAILER_BYTES:]
        if not data.startswith(_MAGIC) or trailer != _build_trailer(body):
            raise CorruptShardError("The shard's checksum is wrong.")
        sections = {}
        byte_offset = struct.calcsize(_HEADER_FORMAT)
        for name, dtype, length in _get_section_layout(
            *struct.unpack_from(_HEADER_FORMAT, body)[1:]
        ):
            sections[name] = np.frombuffer(body, dtype, length, byte_offset)
            byte_offset += sections[name].nbytes

        self.doc_ids = pa.array(sections["doc_ids"], mask=sections["id_is_null"])
        self.offsets = lengths_to_offsets(sections["lengths"])
        self._checksums = sections["checksums"]
        self._table = rans.FrequencyTable(sections["symbols"], sections["frequencies"])
        self._stream = rans.EncodedStream(
            sections["states"].reshape(-1, rans.LANES),
            sections["positions"],
            sections["words"],
        )

    def places_of(self, first_id: int, last_id: int) -> tuple[int, int]:
        """Return the start and stop indices for an inclusive ``doc_id`` range. Nulls sort first."""
        non_null_ids = self.doc_ids.drop_null().to_numpy()
        n_nulls = self.doc_ids.null_count
        start = non_null_ids.searchsorted(first_id)
        stop = non_null_ids.searchsorted(last_id, "right")
        return n_nulls + int(start), n_nulls + int(stop)

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in ``start:stop``, decoding only the spans that contain them."""
        n_tokens = int(self.offsets[-1])
        stop = n_tokens if stop is None else stop
        spans = slice(start // rans.SPAN_LENGTH, -(-stop // rans.SPAN_LENGTH))
        base_offset = spans.start * rans.SPAN_LENGTH
        decoded = rans.decode(self._stream, self._table, spans).astype(
            "<u4", copy=False
        )
        decoded = decoded.ravel()[: n_tokens - base_offset]
        if _compute_span_checksums(decoded) != self._checksums[spans].tolist():
            raise CorruptShardError("The decoded ids do not match their checksums.")
        return decoded[start - base_offset : stop - base_offset]


def _get_section_layout(
    n_docs: int, n_symbols: int, n_spans: int, n_words: int
) -> list[tuple[str, str, int]]:
    """Return each section's name, dtype and length, widest dtype first to keep them aligned."""
    return [
        ("doc_ids", "<i8", n_docs),
        ("states", "<u8", n_spans * rans.LANES),
        ("lengths", "<u4", n_docs),
        ("symbols", "<u4", n_symbols),
        ("frequencies", "<u4", n_symbols),
        ("positions", "<u4", n_spans),
        ("checksums", "<u4", n_spans),
        ("words", "<u4", n_words),
        ("id_is_null", "?", n_docs),
    ]


def _compute_span_checksums(token_ids: np.ndarray) -> list[int]:
    starts = range(0, len(token_ids), rans.SPAN_LENGTH)
    return [zlib.crc32(token_ids[start : start + rans.SPAN_LENGTH]) for start in starts]


def _build_trailer(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")
