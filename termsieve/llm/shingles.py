"""Build shingle sets from texts and count the shingles exclusive to each set."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from termsieve.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
    find_run_starts,
    iter_text_slices,
)
from termsieve.llm.words import hash_words, hash_word_ngrams

_SHINGLES_PER_BUCKET = 2_000_000
_SLICE_BYTES = 2 * 2**20
_REMEMBERED_SHINGLES = 2**17

_HALF = np.uint64(32)


class ShingleSets(NamedTuple):
    """Flattened shingle sets: set ``i`` is the sorted hashes ``shingles[offsets[i]:offsets[i + 1]]``.

    Each set has a 128-bit digest, whose first 64 bits serve as its ``owner`` id.
    """

    shingles: np.ndarray
    offsets: np.ndarray
    digests: list[bytes]

    @property
    def owners(self) -> np.ndarray:
        """The 64-bit owner id of each set."""
        return np.frombuffer(b"".join(self.digests), np.int64)[::2]


def build_shingle_sets(texts: pa.StringArray, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles; a shorter text becomes a single shingle."""
    words = hash_words(texts)
    ngram_hashes = hash_word_ngrams(words.hashes, width).view(np.int64)
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            sorted_hashes = np.sort(ngram_hashes[start : stop - width + 1])
            sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
        elif stop > start:
            sets.append(
                hash_word_ngrams(words.hashes[start:stop], stop - start).view(np.int64)
            )
        else:
            sets.append(ngram_hashes[:0])
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return ShingleSets(
        np.concatenate(sets),
        lengths_to_offsets([len(shingles) for shingles in sets]),
        digests,
    )


def count_exclusive_shingles(docs: DataFrame, width: int, n_shingles: int) -> DataFrame:
    """Return ``n_private``, a lower bound on the number of shingles exclusive to each ``owner``.

    This is the only step that shuffles every shingle in the corpus (about ``n_shingles``), so they
    are packed into binary columns: half of each hash selects a bounded-size bucket, and the other
    half is the key within it. Key collisions can only lower the bound. Two owners prove that a
    shingle is shared, so a task then stops emitting it, which prevents skew from common shingles.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, -(-n_shingles // _SHINGLES_PER_BUCKET))

    def partition_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Initialize each slot with a value that hashes to a different slot, so it never matches.
        common_shingles = np.arange(_REMEMBERED_SHINGLES) + 1
        for _, texts in iter_text_slices(batches, _SLICE_BYTES):
            shingles, owners = _keep_first_two_owners(
                build_shingle_sets(texts, width), common_shingles
            )
            yield _pack_buckets(
                _assign_buckets(shingles, n_buckets),
                keys=shingles.astype(np.uint32),
                owners=owners,
            )

    def count_exclusive_in_bucket(bucket: pa.Table) -> pa.Table:
        owners, counts = np.unique(_find_exclusive_owners(bucket), return_counts=True)
        counts = counts.astype(np.uint32)
        return pa.table(
            _pack_buckets(
                _assign_buckets(owners, n_buckets), owners=owners, counts=counts
            )
        )

    def sum_counts_by_owner(bucket: pa.Table) -> pa.Table:
        owners = _unpack_column(bucket["owners"], np.int64)
        counts = _unpack_column(bucket["counts"], np.uint32)
        partial_counts = pa.table({"owner": owners, "n": counts.astype(np.int64)})
        totals = partial_counts.group_by("owner", use_threads=False).aggregate(
            [("n", "sum")]
        )
        return pa.table({"owner": totals["owner"], "n_private": totals["n_sum"]})

    return (
        docs.select("text")
        .transform(
            map_batches, partition_shingles, "bucket bigint, keys binary, owners binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            count_exclusive_in_bucket, "bucket bigint, owners binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(sum_counts_by_owner, "owner bigint, n_private bigint")
    )


def _keep_first_two_owners(
    sets: ShingleSets, common_shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles and owners of the distinct sets, dropping third and later occurrences.

    ``common_shingles`` is a hash table of frequent shingles from earlier slices, updated in place.
    """
    sizes = np.diff(sets.offsets)
    is_first = np.zeros(len(sizes), bool)
    is_first[np.unique(sets.owners, return_index=True)[1]] = True
    shingles = sets.shingles[np.repeat(is_first, sizes)]
    owners = np.repeat(sets.owners[is_first], sizes[is_first])

    _, order = _sort_with_indices(shingles.astype(np.uint32))
    grouped_shingles = shingles[order]
    is_duplicate = grouped_shingles[1:] == grouped_shingles[:-1]
    excess_indices = order[2:][is_duplicate[1:] & is_duplicate[:-1]]
    slots = shingles & len(common_shingles) - 1
    should_emit = common_shingles[slots] != shingles
    should_emit[excess_indices], common_shingles[slots[excess_indices]] = (
        False,
        shingles[excess_indices],
    )
    return shingles[should_emit], owners[should_emit]


def _find_exclusive_owners(bucket: pa.Table) -> np.ndarray:
    """Return the owner of each key that has exactly one distinct owner."""
    keys, order = _sort_with_indices(_unpack_column(bucket["keys"], np.uint32))
    owners = _unpack_column(bucket["owners"], np.int64)[order]
    is_duplicate = keys[1:] == keys[:-1]
    is_exclusive = np.append(True, ~is_duplicate)
    is_exclusive[
        keys.searchsorted(keys[1:][is_duplicate & (owners[1:] != owners[:-1])])
    ] = False
    return owners[is_exclusive]


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes.view(np.uint64) >> _HALF) * np.uint64(n_buckets) >> _HALF


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort 32-bit keys. Packing indices into the low bits is faster than ``argsort``."""
    packed = np.empty((len(keys), 2), "<u4")
    packed[:, 0], packed[:, 1] = np.arange(len(keys), dtype=np.uint32), keys
    packed.view("<u8").ravel().sort()
    return packed[:, 1], packed[:, 0]


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with the bucket's values for each column packed as binary."""
    buckets, order = _sort_with_indices(buckets)
    starts = find_run_starts(buckets)
    offsets = np.append(starts, len(buckets))
    packed = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[starts].astype(np.int64), **packed})


def _unpack_column(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate(
        [get_bytes_and_offsets(chunk)[0] for chunk in column.chunks]
    ).view(kind)
