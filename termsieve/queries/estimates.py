"""Approximate queries with documented error bounds, for low-cost planning ahead of a full run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.analysis import estimates
from termsieve.operators.scoring import score
from termsieve.queries.inputs import load_review_corpus, load_review_counts


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts by category, arrival year, both and overall, to within 5%."""
    corpus = load_review_corpus(spark, data_dir).with_columns(
        arrival_year=F.year("arrived_at")
    )
    return estimates.estimate_vocabulary(corpus, "arrival_year")


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent terms per category, with counts accurate to within 1%.

    Includes every term in at least 5% of a category's reviews and none in fewer than 4%.
    """
    return estimates.estimate_frequent_terms(load_review_corpus(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper score quantiles per category, to help choose a threshold."""
    return estimates.estimate_score_quantiles(
        score(load_review_counts(spark, data_dir).with_totals())
    )


def sampled_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the term selection from a reproducible 20% random sample of the reviews."""
    return estimates.estimate_selection(load_review_corpus(spark, data_dir))
