"""Helpers for loading shared query inputs from a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import Counts, count_terms
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.selection import select_terms
from termsieve.operators.stopwords import Stopwords, normalize_stopword_entries
from termsieve.sources.filesystem import temporary_folder
from termsieve.sources.lines import write_lines
from termsieve.sources.tables import read_table

STANDARD_LIST_NAME = "standard"


def load_standard_stopwords(spark: SparkSession, data_dir: str) -> Stopwords:
    """Load the default stopword list for queries."""
    return Stopwords(
        normalize_stopword_entries(_read_standard_stopword_lines(spark, data_dir))
    )


def load_review_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Load the ``reviews`` table as a corpus with the standard stopwords."""
    return Corpus.of(
        read_table(spark, data_dir, "reviews"), load_standard_stopwords(spark, data_dir)
    )


def load_review_counts(spark: SparkSession, data_dir: str) -> Counts:
    """Load the review corpus and count its terms by category."""
    return count_terms(load_review_corpus(spark, data_dir))


def load_corpus_and_selection(
    spark: SparkSession, data_dir: str
) -> tuple[Corpus, DataFrame]:
    """Return the review corpus and its selected terms."""
    corpus = load_review_corpus(spark, data_dir)
    return corpus, select_terms(count_terms(corpus))


def load_corpus_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[Corpus, Dictionary]:
    """Return the review corpus and the dictionary built from its selected terms."""
    corpus, selection = load_corpus_and_selection(spark, data_dir)
    return corpus, Dictionary.of_selection(selection)


def temp_review_files(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[str]:
    """Export the ``review_lines`` table as JSON Lines files in a temporary directory."""
    return _write_temp_files(read_table(spark, data_dir, "review_lines"), "dumps")


def temp_stopword_file(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[str]:
    """Export the standard stopword list as text in a temporary directory."""
    return _write_temp_files(
        _read_standard_stopword_lines(spark, data_dir), "stopwords"
    )


def _read_standard_stopword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "stopword_lines")
    return lines.where(F.col("list_name") == STANDARD_LIST_NAME).select("raw_line")


@contextmanager
def _write_temp_files(lines: DataFrame, purpose: str) -> Iterator[str]:
    with temporary_folder(lines.sparkSession, purpose) as temp_dir:
        write_lines(lines, temp_dir)
        yield temp_dir
