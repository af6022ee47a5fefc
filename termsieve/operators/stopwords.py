"""Stopword lists and stopword filtering for term rows and token arrays."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.text import casefold, strip
from termsieve.operators.joins import fits_in_memory, with_row_ids

# Longer lists are joined instead of being inlined as literals in the query plan.
_MAX_INLINE_WORDS = 20_000


def normalize_stopword_entries(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with a trimmed, case-folded ``word``; drop blanks and duplicate rows.

    Entries are not tokenized, so an entry like ``don't`` is retained but never matches a token.
    """
    words = lines.withColumn("word", casefold(strip(F.col("raw_line")))).drop(
        "raw_line"
    )
    return words.where(F.col("word") != "").distinct()


class Stopwords:
    """A set of words to exclude from the vocabulary. ``Stopwords()`` is the empty set.

    ``words`` has one row per normalized ``word``; see ``normalize_stopword_entries``.
    """

    def __init__(self, words: DataFrame | None = None) -> None:
        self._words = (
            None if words is None else words.select(F.col("word").alias("_stopword"))
        )

    @classmethod
    def of(cls, spark: SparkSession, entries: Iterable[str]) -> Stopwords:
        """Create stopwords from Python strings, normalized the same way as file entries."""
        lines = pa.table({"raw_line": pa.array(list(entries), pa.string())})
        return cls(normalize_stopword_entries(spark.createDataFrame(lines)))

    def drop_rows(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``term`` is a stopword.

        Intended for aggregated term counts, where it costs one lookup per distinct term. An anti
        join would be pushed below the aggregation and cost one lookup per token instead.
        """
        if self._words is None:
            return df
        return self._marked(df).where(F.col("_stopword").isNull()).drop("_stopword")

    def drop_elements(self, df: DataFrame, column: str) -> DataFrame:
        """Remove stopwords from the arrays in ``column``, preserving token order."""
        if self._words is None:
            return df
        return self.mask_elements(df, column).withColumn(
            column, F.array_compact(column)
        )

    def mask_elements(self, df: DataFrame, column: str) -> DataFrame:
        """Replace stopwords in the arrays in ``column`` with nulls, preserving token positions."""
        if self._words is None:
            return df
        if self._inline_words is None:
            return self._mask_by_join(df, column)
        # One SQL string is much faster to build than a Column per word; hex needs no escaping.
        literals = ", ".join(
            f"string(X'{word.encode().hex()}')" for word in self._inline_words
        )
        masked = F.expr(
            f"transform(`{column}`, t -> if(t IN ({literals or 'NULL'}), NULL, t))"
        )
        return df.withColumn(column, masked)

    @cached_property
    def _inline_words(self) -> list[str] | None:
        """The stopwords collected to the driver, or None if the list is too large to inline."""
        words = [word for (word,) in self._words.take(_MAX_INLINE_WORDS + 1)]
        n_bytes = sum(len(word.encode()) for word in words)
        within_limit = len(words) <= _MAX_INLINE_WORDS
        return (
            words
            if within_limit and fits_in_memory(self._words.sparkSession, n_bytes)
            else None
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        return df.join(self._words, F.col("term") == F.col("_stopword"), "left")

    def _mask_by_join(self, df: DataFrame, column: str) -> DataFrame:
        with_ids = with_row_ids(df, "_row")
        tokens = self._marked(
            with_ids.select("_row", F.posexplode(column).alias("pos", "term"))
        )
        entry = F.struct(
            "pos", F.when(F.col("_stopword").isNull(), F.col("term")).alias("term")
        )
        arrays = tokens.groupBy("_row").agg(
            F.sort_array(F.collect_list(entry)).alias("_entries")
        )
        masked = F.coalesce(F.col("_entries.term"), F.array())
        result = with_ids.join(arrays, "_row", "left").withColumn(column, masked)
        return result.select(df.columns)
