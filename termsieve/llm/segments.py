"""Tokenization with a cache of encoded text segments.

Tokens never span certain character pairs, such as a letter followed by a space. Splitting at these
boundaries yields segments, mostly words, that can be encoded independently. A small set of segments
accounts for most of any corpus, so each is encoded once and cached.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termsieve.llm.batches import to_binary_array, get_bytes_and_offsets, to_list_array

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Larger slices contain more duplicate segments, which need no separate cache lookup.
ENCODING_SLICE_BYTES = 2 * 2**20

_CACHE_BYTES = 16 * 2**20
_SEGMENTS_PER_CALL = 4096


class SegmentEncoder:
    """Encodes texts segment by segment, calling ``encode_new`` only for cache misses.

    ``may_cut[a, b]`` indicates whether a text can be split between a character ending in UTF-8
    byte ``a`` and one starting with ``b``. When the cache exceeds ``memory_bytes``, the newest
    entries, which tend to be rarer, are evicted. Eviction costs time but does not affect results.
    """

    def __init__(
        self,
        may_cut: np.ndarray,
        encode_new: Callable[[list[str]], list[list[int]]],
        memory_bytes: int = _CACHE_BYTES,
    ) -> None:
        is_leading_byte = (np.arange(256) & 0xC0) != 0x80
        self._may_cut = (may_cut & is_leading_byte).ravel()
        self._encode_new = encode_new
        self._memory_bytes = memory_bytes
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        # Arrow's memory pool would otherwise retain old cache buffers that are too small to reuse.
        pa.default_memory_pool().release_unused()
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(segments.dictionary).take(segments.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, distinct_segments: pa.BinaryArray) -> pa.ListArray:
        while (
            len(self._segments)
            and self._segments.nbytes + self._ids.nbytes > self._memory_bytes
        ):
            n_retained = len(self._segments) * 3 // 4
            self._segments, self._ids = (
                self._segments[:n_retained],
                self._ids[:n_retained],
            )

        input_indices = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._segments) + np.arange(len(cache_misses))
        new_segments = distinct_segments.take(cache_misses)
        strings = new_segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = [
            pa.array(
                self._encode_new(strings[start : start + _SEGMENTS_PER_CALL]),
                TOKEN_IDS_TYPE,
            )
            for start in range(0, len(strings), _SEGMENTS_PER_CALL)
        ]
        self._segments = pa.concat_arrays([self._segments, new_segments])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)


def append_end_id(ids: pa.ListArray, end_id: int | None) -> pa.ListArray:
    """Append ``end_id``, if provided, to each id list returned by ``SegmentEncoder``."""
    if end_id is None:
        return ids
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return to_list_array(values, offsets + np.arange(len(offsets)))
