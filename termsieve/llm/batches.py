"""Utilities for running NumPy code over a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termsieve.session import set_defaults

# Intermediate arrays take tens of times more memory than the input slice.
SLICE_BYTES = 2**20

# Spark defaults to thousands of texts per batch, and the JVM and worker each hold multiple copies.
_BATCH_SIZE_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

T = TypeVar("T")


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.StringArray], Sequence],
    result_schema: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to ``text`` and return the ``keep`` columns followed by its results.

    ``function`` receives whole texts, about ``slice_bytes`` at a time, with nulls replaced by empty
    strings. It must return one array or list per column in ``result_schema``.
    """
    keep = list(keep)
    schema = StructType([*rows.select(keep).schema, *StructType.fromDDL(result_schema)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.select(keep).columns, *function(texts)], arrow_schema
            )

    return map_batches(
        rows.select(*dict.fromkeys([*keep, "text"])), process_batches, schema
    )


def map_batches(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with batches of a few megabytes, unless the session overrides the size."""
    set_defaults(rows.sparkSession, _BATCH_SIZE_CONFIG)
    return rows.mapInArrow(function, schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Split batches on row boundaries, yielding each slice and its null-filled ``text`` column."""
    for batch in batches:
        texts = fill_null_texts(batch["text"])
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        split_points = np.linspace(
            0, offsets[-1], round(offsets[-1] / slice_bytes) + 1
        )[1:-1]
        for start, stop in pairwise(
            sorted({0, *offsets.searchsorted(split_points), len(batch)})
        ):
            yield batch[start:stop], texts[start:stop]


def fill_null_texts(column: pa.Array) -> pa.StringArray:
    """Cast a column to string, replacing nulls with empty strings."""
    return column.cast(pa.string()).fill_null("")


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` ranges with a total weight of at most ``limit``.

    An item that exceeds the limit gets its own range.
    """
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def get_bytes_and_offsets(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and their offsets into it."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` into an Arrow binary array, zero-copy if contiguous."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def cache_per_worker(
    spark: SparkSession, source: bytes, build: Callable[[bytes], T]
) -> Callable[[], T]:
    """Return a getter that lazily computes ``build(source)`` once per Python worker in a job.

    ``source`` holds a fixed-size file, such as a vocabulary. It is broadcast, so executors need no
    local file. The result is cached on the worker's copy of the broadcast and released with it.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build
