"""Corpus profiling: token counts per preprocessing step and vocabulary growth over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.operators.corpus import Corpus


def compute_filter_funnel(corpus: Corpus) -> DataFrame:
    """Count tokens per category that are too short, stopwords, duplicates in a review, or kept."""
    long_tokens = F.filter("tokens", lambda token: F.length(token) >= corpus.min_length)
    length_filtered = (
        corpus.tokens()
        .select("category", F.size("tokens").alias("all"), long_tokens.alias("tokens"))
        .withColumn("long", F.size("tokens"))
    )
    counts_per_review = corpus.stopwords.drop_elements(
        length_filtered, "tokens"
    ).withColumns(
        {"allowed": F.size("tokens"), "kept": F.size(F.array_distinct("tokens"))}
    )
    return counts_per_review.groupBy("category").agg(
        F.count("*").alias("n_reviews"),
        F.sum("all").alias("n_tokens"),
        (F.sum("all") - F.sum("long")).alias("n_short"),
        (F.sum("long") - F.sum("allowed")).alias("n_stopword"),
        (F.sum("allowed") - F.sum("kept")).alias("n_repeat"),
        F.sum("kept").alias("n_kept"),
        F.count_if(F.col("kept") == 0).alias("n_without_terms"),
    )


def compute_vocabulary_growth(
    corpus: Corpus, timestamp_col: str = "reviewed_at"
) -> DataFrame:
    """Count reviews and terms per ``review_month``, with cumulative distinct terms and pairs."""
    dated_corpus = corpus.where(F.col(timestamp_col).isNotNull())
    dated_corpus = dated_corpus.with_columns(month=F.trunc(timestamp_col, "month"))
    words = dated_corpus.word_rows("month", "category", review_marker=True)
    keys = ["term", "month", "category"]
    term_counts = corpus.stopwords.drop_rows(words.groupBy(keys).count())

    # One aggregation finds each term's months, each term's first month and each pair's first month.
    occurrences = (
        term_counts.withColumn("review_month", F.col("month"))
        .groupingSets([["term", "month"], ["term"], ["term", "category"]], *keys)
        .agg(F.min("review_month").alias("review_month"), F.sum("count").alias("count"))
    )
    is_term, by_month, by_category = (F.col(key).isNotNull() for key in keys)
    monthly_counts = occurrences.groupBy("review_month").agg(
        F.sum(F.when(~is_term & by_month, F.col("count"))).alias("n_reviews"),
        F.count_if(is_term & by_month).alias("n_terms"),
        F.count_if(is_term & ~by_month & ~by_category).alias("new_terms"),
        F.count_if(is_term & by_category).alias("new_pairs"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    running_window = Window.orderBy("review_month")
    running_totals = {
        "total_terms": F.sum("new_terms").over(running_window),
        "total_pairs": F.sum("new_pairs").over(running_window),
    }
    return monthly_counts.withColumns(running_totals).drop("new_pairs")
