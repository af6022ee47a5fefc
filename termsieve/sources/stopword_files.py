"""Read stopword files: UTF-8 text with one entry per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.stopwords import Stopwords, normalize_stopword_entries
from termsieve.session import create_empty_df
from termsieve.sources.lines import read_lines


def read_stopwords(spark: SparkSession, path: str | None) -> Stopwords:
    """Read stopwords from a file or directory. The result is empty if ``path`` is None."""
    if path is None:
        return Stopwords()
    return Stopwords(
        normalize_stopword_entries(read_lines(spark, path).select("raw_line"))
    )


def read_stopword_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``list_name`` and ``word`` from a directory partitioned as ``list_name=<name>``."""
    lines = spark.read.schema("raw_line string, list_name string").text(input_dir)
    if not lines.inputFiles():
        return create_empty_df(spark, "list_name string, word string")
    # Spark reads an empty partition value as null.
    return normalize_stopword_entries(lines.fillna({"list_name": ""}))
