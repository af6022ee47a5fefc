"""Entropy-coded storage for a tokenized corpus, sorted by ``doc_id``.

``shards`` holds one binary shard per row. Parquet is only a container, used for Spark's commit
protocol and file system support. ``manifest`` records each shard's document range and global token
offset. It is written last, and a store without it cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termsieve.llm.batches import to_binary_array, chunk_by_weight, iter_text_slices
from termsieve.llm.segments import ENCODING_SLICE_BYTES, append_end_id
from termsieve.llm.token_shards import ShardReader, encode_shard
from termsieve.llm.tokenizer_files import broadcast_encoder
from termsieve.operators.joins import SideTable

IDS_PER_SHARD = 4 * 2**20

_ENCODED_COLUMNS = ["doc_id", "ids"]
_SHARD_KEY_COLUMNS = ["range_no", "shard_no"]
_SUMMARY_COLUMNS = [
    *_SHARD_KEY_COLUMNS,
    "first_doc_id",
    "last_doc_id",
    "n_docs",
    "n_tokens",
]
_SHARD_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _SUMMARY_COLUMNS), ("shard", pa.binary())]
)
_MANIFEST_SCHEMA = pa.schema(
    (name, pa.int64()) for name in [*_SUMMARY_COLUMNS, "shard_start"]
)

# Rows are megabytes in size and already compressed; small row groups limit reader memory usage.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    ids_per_shard: int = IDS_PER_SHARD,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to the new directory ``path``.

    A null or empty text yields only ``end_id``. Null document ids sort first, and ties are broken by
    text hash, then text. Documents are never split across shards, so a very long one gets its own.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            pa.table(
                [batch["doc_id"], append_end_id(get_encoder().encode(texts), end_id)],
                _ENCODED_COLUMNS,
            )
            for batch, texts in iter_text_slices(batches, ENCODING_SLICE_BYTES)
        )
        for shard_no, table in enumerate(_rebatch_tables(encoded, ids_per_shard)):
            yield _build_shard_row(TaskContext.get().partitionId(), shard_no, table)

    # Sort before encoding, because range partitioning reads its input twice to find the bounds.
    partitioned = docs.select(F.col("doc_id").cast("bigint"), "text")
    tiebreaker = F.xxhash64("text")
    partitioned = partitioned.repartitionByRange("doc_id", tiebreaker)
    shards = partitioned.sortWithinPartitions("doc_id", tiebreaker, "text").mapInArrow(
        encode_partition, from_arrow_schema(_SHARD_SCHEMA)
    )
    shards.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{path}/shards")
    _with_start_offsets(
        _read_shards(spark, path).select(_SUMMARY_COLUMNS)
    ).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its document range, size and ``shard_start`` offset."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{path}/manifest"
    )


def read_token_store(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. A corrupt or missing shard raises an error.
    If ``between`` gives an inclusive ``doc_id`` range, only those documents' spans are decoded.
    """
    shards = _read_shards(spark, path)
    shard_offsets = SideTable(
        read_manifest(spark, path).select(*_SHARD_KEY_COLUMNS, "shard_start"),
        is_stored=True,
    )
    if shards.count() != shard_offsets.n_rows:
        raise ValueError(
            f"{path} does not hold the {shard_offsets.n_rows} shards of its manifest."
        )
    if between:
        within_upper_bound = F.col("first_doc_id").isNull() | (
            F.col("first_doc_id") <= between[1]
        )
        shards = shards.where(within_upper_bound & (F.col("last_doc_id") >= between[0]))
    decoded = shards.select(*_SHARD_KEY_COLUMNS, "shard").mapInArrow(
        lambda batches: _decode_shards(batches, between),
        "range_no long, shard_no long, doc_id long, offset long, n_tokens long, ids binary",
    )
    return decoded.join(shard_offsets.for_join(), _SHARD_KEY_COLUMNS).select(
        "doc_id",
        (F.col("shard_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add ``shard_start`` using running token totals within and across range partitions.

    The unpartitioned window is small, with only one row per write task.
    """
    n_tokens = F.col("n_tokens")
    range_offset = F.sum(n_tokens).over(Window.orderBy("range_no")) - n_tokens
    local_offset = (
        F.sum(n_tokens).over(Window.partitionBy("range_no").orderBy("shard_no"))
        - n_tokens
    )
    range_totals = shards.groupBy("range_no").agg(F.sum(n_tokens).alias("n_tokens"))
    return shards.join(
        range_totals.select("range_no", range_offset.alias("before")), "range_no"
    ).select(*_SUMMARY_COLUMNS, (F.col("before") + local_offset).alias("shard_start"))


def _rebatch_tables(tables: Iterable[pa.Table], max_tokens: int) -> Iterator[pa.Table]:
    """Rebatch whole rows into tables of up to ``max_tokens`` tokens, preserving order."""
    pending = []
    for table in tables:
        combined = pa.concat_tables([*pending, table])
        *full_chunks, (remainder_start, _) = chunk_by_weight(
            _get_token_counts(combined), max_tokens
        )
        yield from (combined[start:stop] for start, stop in full_chunks)
        pending = [combined[remainder_start:]]
    yield from pending


def _get_token_counts(table: pa.Table) -> np.ndarray:
    return np.concatenate([chunk.value_lengths() for chunk in table["ids"].chunks])


def _build_shard_row(range_no: int, shard_no: int, table: pa.Table) -> pa.RecordBatch:
    doc_ids = table["doc_id"].combine_chunks()
    token_ids = np.concatenate([chunk.flatten() for chunk in table["ids"].chunks]).view(
        np.uint32
    )
    summary = (
        range_no,
        shard_no,
        doc_ids[0].as_py(),
        doc_ids[-1].as_py(),
        len(table),
        len(token_ids),
    )
    values = (*summary, encode_shard(doc_ids, _get_token_counts(table), token_ids))
    return pa.record_batch([[value] for value in values], _SHARD_SCHEMA)


def _decode_shards(
    batches: Iterable[pa.RecordBatch], between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for range_no, shard_no, data in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        reader = ShardReader(data.as_py())
        start, stop = (
            reader.places_of(*between) if between else (0, len(reader.doc_ids))
        )
        offsets = reader.offsets[start : stop + 1]
        if start < stop:
            yield pa.record_batch(
                {
                    "range_no": pa.repeat(range_no, stop - start),
                    "shard_no": pa.repeat(shard_no, stop - start),
                    "doc_id": reader.doc_ids[start:stop],
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )
