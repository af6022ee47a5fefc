"""A DataFrame of labelled texts together with its tokenization settings."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.functions.text import (
    MIN_TERM_LENGTH,
    UNKNOWN_CATEGORY,
    casefold,
    clean_category,
    split_tokens,
    text_or_empty,
)
from termsieve.operators.stopwords import Stopwords


@dataclass(frozen=True)
class Corpus:
    """Reviews with a cleaned ``category`` and a non-null ``text``; other columns pass through.

    A review's *tokens* come from splitting its case-folded text. Its *words* are the distinct
    tokens of at least ``min_length`` code points, and its *terms* are the words that are not
    stopwords. Jobs that aggregate or match against a dictionary start from words, because
    stopwords are cheaper to filter out afterwards.
    """

    reviews: DataFrame
    stopwords: Stopwords = field(default_factory=Stopwords)
    min_length: int = MIN_TERM_LENGTH

    @classmethod
    def of(
        cls,
        df: DataFrame,
        stopwords: Stopwords | None = None,
        *,
        text: str = "review_text",
        category: str = "category",
        default_category: str = UNKNOWN_CATEGORY,
        min_length: int = MIN_TERM_LENGTH,
    ) -> Corpus:
        """Create a corpus from a DataFrame, given the names of its text and label columns."""
        cleaned_cols = {
            "category": clean_category(F.col(category), default_category),
            "text": text_or_empty(F.col(text)),
        }
        return cls(df.withColumns(cleaned_cols), stopwords or Stopwords(), min_length)

    def where(self, condition: Column) -> Corpus:
        """Filter the reviews by ``condition``, keeping the same tokenization settings."""
        return replace(self, reviews=self.reviews.where(condition))

    def with_columns(self, **columns: Column) -> Corpus:
        """Return a corpus with added or replaced columns, such as a label or period to group by."""
        return replace(self, reviews=self.reviews.withColumns(columns))

    def folded(self) -> DataFrame:
        """Return the reviews with their case-folded text in ``folded_text``."""
        return self.reviews.withColumn("folded_text", casefold(F.col("text")))

    def tokens(self, min_length: int = 1) -> DataFrame:
        """Return the reviews with ``tokens`` in text order, including duplicates and stopwords."""
        tokens = split_tokens(F.col("folded_text"), min_length)
        return self.folded().withColumn("tokens", tokens).drop("folded_text")

    def words(self, output_col: str = "words") -> DataFrame:
        """Return the reviews with an array of their words, in order of first occurrence."""
        return self.folded().withColumn(output_col, self._words()).drop("folded_text")

    def terms(self) -> DataFrame:
        """Return the reviews with a ``terms`` array, in order of first occurrence."""
        return self.stopwords.drop_elements(self.words("terms"), "terms")

    def word_rows(self, *columns: str, review_marker: bool = False) -> DataFrame:
        """Explode to one row per review and word, with ``columns`` and the word in ``term``.

        With ``review_marker``, each review also gets a sentinel row with a null ``term``, so a
        single aggregation can count both reviews and terms.
        """
        words = self._words()
        if review_marker:
            words = F.concat(words, F.array(F.lit(None).cast("string")))
        return self.folded().select(*columns, F.explode(words).alias("term"))

    def term_rows(self, *columns: str) -> DataFrame:
        """Explode to one row per review and ``term``, with its 1-based position in ``pos``."""
        # Spark adds a filter for a non-outer explode of a column, which would tokenize texts twice.
        df = self.terms().select(
            *columns, F.posexplode_outer("terms").alias("pos", "term")
        )
        return df.where(F.col("term").isNotNull()).withColumn("pos", F.col("pos") + 1)

    def _words(self) -> Column:
        return F.array_distinct(split_tokens(F.col("folded_text"), self.min_length))
