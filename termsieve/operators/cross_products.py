"""Compute the Gram matrix X'X of sparse vectors without exploding rows into feature pairs.

A self-join would produce half a million rows for a review with a thousand dictionary terms.
Instead each task multiplies its own block of vectors in memory, one stripe (matrix row) at a time,
and emits only the block's non-zero partial sums for the final aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate number of vector entries, and of output sums, that a task buffers at a time.
_ENTRIES_PER_BLOCK = 2_000_000
_SUMS_PER_BATCH = 100_000

_SUM_COLUMNS = {"i": "int", "j": "int", "n_both": "bigint", "dot": "double"}


def compute_cross_products(
    vectors: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Return each co-occurring feature pair ``i <= j`` with its co-occurrence count ``n_both``.

    ``vectors`` has the ascending array ``indices``. If it also has ``values``, the result includes
    ``dot``, the dot product of the two features. If ``groups`` maps each feature to an array of
    group names, pairs with no group in common are dropped before the final aggregation.
    """
    input_cols = [name for name in ("indices", "values") if name in vectors.columns]
    sum_cols = ["n_both", "dot"][: len(input_cols)]
    schema = ", ".join(f"{name} {_SUM_COLUMNS[name]}" for name in ["i", "j", *sum_cols])
    partial = vectors.select(input_cols).mapInArrow(_multiply_blocks, schema)
    if groups is not None:
        partial = partial.join(groups.toDF("i", "of_i"), "i").join(
            groups.toDF("j", "of_j"), "j"
        )
        partial = partial.where(F.arrays_overlap("of_i", "of_j"))
    return partial.groupBy("i", "j").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _multiply_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sized_batches = (
        (batch, len(batch) + len(batch["indices"].values)) for batch in batches
    )
    for block in _chunk_by_size(sized_batches, _ENTRIES_PER_BLOCK):
        sized_stripes = (
            (s, len(s[0])) for s in _compute_stripes(pa.Table.from_batches(block))
        )
        for stripes in _chunk_by_size(sized_stripes, _SUMS_PER_BATCH):
            columns = [np.concatenate(parts) for parts in zip(*stripes, strict=True)]
            yield pa.record_batch(columns, names=list(_SUM_COLUMNS)[: len(columns)])


def _compute_stripes(block: pa.Table) -> Iterator[list[np.ndarray]]:
    """For each feature ``i`` in the block, yield its partial sums for ``j >= i`` as columns."""
    vectors = block["indices"].combine_chunks()
    features, codes = np.unique(vectors.flatten().to_numpy(), return_inverse=True)
    lengths = vectors.value_lengths().to_numpy()
    vector_end = np.repeat(np.cumsum(lengths), lengths)
    has_values = "values" in block.column_names
    values = (
        block["values"].combine_chunks().flatten().to_numpy() if has_values else None
    )

    entries_per_feature = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
    )
    for feature, entries in zip(features, entries_per_feature, strict=False):
        tail_lengths = vector_end[entries] - entries
        # Concatenate the index ranges from each of the feature's entries to the end of its vector.
        tail_offsets = np.cumsum(tail_lengths) - tail_lengths
        tail_idx = np.repeat(entries - tail_offsets, tail_lengths) + np.arange(
            tail_lengths.sum()
        )
        # For a short stripe, sorting is cheaper than allocating one bin per feature.
        paired_features, bins = features, codes[tail_idx]
        if len(tail_idx) * 16 < len(features):
            paired_features, bins = np.unique(features[bins], return_inverse=True)
        counts = np.bincount(bins)
        nonzero = np.flatnonzero(counts)
        stripe = [
            np.full(len(nonzero), feature),
            paired_features[nonzero],
            counts[nonzero],
        ]
        if has_values:
            products = np.repeat(values[entries], tail_lengths) * values[tail_idx]
            stripe.append(np.bincount(bins, products)[nonzero])
        yield stripe


def _chunk_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Yield chunks of consecutive items, closing each once its size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item, size in sized_items:
        chunk.append(item)
        chunk_size += size
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
