"""Schemas and a reader for the Parquet tables in a review data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.sources.filesystem import FileSystem

# Timestamps are UTC values stored as timestamp_ntz, so no result depends on the session time zone.
SCHEMAS = {
    "reviews": (
        "review_id bigint, product_id bigint, reviewer_id bigint, category string, "
        "review_text string, summary string, rating int, "
        "reviewed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "review_lines": "line_id bigint, file_name string, raw_line string",
    "review_edits": (
        "edit_id bigint, review_id bigint, is_delete boolean, category string, "
        "review_text string, edited_at timestamp_ntz"
    ),
    "stopword_lines": "line_id bigint, list_name string, raw_line string",
    "saved_counts": "batch_id bigint, kind string, category string, term string, n bigint",
    "saved_scores": "category string, term string, chi2 double",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Tables whose rows are expensive to process, mapped to the unique column to repartition by.
_TEXT_TABLE_IDS = {
    "reviews": "review_id",
    "review_lines": "line_id",
    "documents": "doc_id",
}

# Spark's file splits are at least 4 MB, although far less text justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_REPARTITION_BYTES = 2**20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``.

    A text table stored as a single file of a few megabytes would leave most cores idle, so it is
    repartitioned across them. Larger tables have enough splits and are not repartitioned.
    """
    path = get_table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if name in _TEXT_TABLE_IDS:
        n_cores = spark.sparkContext.defaultParallelism
        size = FileSystem(spark).file_size(path)
        if (
            size is not None
            and _MIN_REPARTITION_BYTES <= size < n_cores * _MIN_SPLIT_BYTES
        ):
            return df.repartition(n_cores, _TEXT_TABLE_IDS[name])
    return df
