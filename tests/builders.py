"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termsieve import Corpus, Stopwords
from termsieve.operators.joins import MEMORY_LIMIT_SETTING, WINDOW_LIMIT_SETTING

# Spark settings that force every operator onto its large-data code path, even for small inputs.
FORCE_LARGE_DATA_CONF = {
    MEMORY_LIMIT_SETTING: "0",
    WINDOW_LIMIT_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame with three partitions, so Spark actually executes operations on it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, arrow_schema)
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def make_corpus(
    spark: SparkSession, reviews: Iterable[tuple], stopwords: Sequence[str] = ()
) -> Corpus:
    """Build a corpus from (category, text) pairs, numbering ``review_id`` from 0."""
    rows = [(review_id, *review) for review_id, review in enumerate(reviews)]
    reviews_df = make_df(
        spark, rows, "review_id bigint, category string, review_text string"
    )
    return Corpus.of(reviews_df, Stopwords.of(spark, stopwords) if stopwords else None)


def make_lines_df(
    spark: SparkSession, lines: Iterable[str], file_name: str = "a.jsonl"
) -> DataFrame:
    rows = [(line_id, file_name, line) for line_id, line in enumerate(lines, start=1)]
    return make_df(spark, rows, "line_id bigint, file_name string, raw_line string")


def write_text_file(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)
