"""Score label-term pairs from the four counts ``n_tc``, ``n_t``, ``n_c`` and ``n_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.functions.statistics import ContingencyTable

SCORE_SCHEMA = "category string, term string, chi2 double"


def with_contingency_cells(pairs: DataFrame) -> DataFrame:
    """Add each pair's one-vs-rest contingency table as columns ``a``, ``b``, ``c`` and ``d``."""
    return pairs.withColumns(ContingencyTable().cells)


def filter_scorable_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose term or label occurs in every review, or whose totals are missing."""
    return pairs.where(ContingencyTable().is_scorable)


def get_unscorable_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that ``filter_scorable_pairs`` drops, with the first matching ``reason``."""
    n_t = F.col("n_t")
    n_c = F.col("n_c")
    n_docs = F.col("n_docs")
    reason = (
        F.when(n_t <= 0, "no_term_total")
        .when(n_c <= 0, "no_category_total")
        .when(n_docs <= 0, "no_corpus_total")
        .when(n_t >= n_docs, "term_everywhere")
        .otherwise("single_category")
    )
    return pairs.where(~ContingencyTable().is_scorable).withColumn("reason", reason)


def score(pairs: DataFrame) -> DataFrame:
    """Return scorable pairs with a two-sided ``chi2``: under-represented terms also score high."""
    return filter_scorable_pairs(pairs).withColumn("chi2", ContingencyTable().chi2)


def with_association_measures(pairs: DataFrame) -> DataFrame:
    """Return scorable pairs with ``phi``, ``pmi``, ``log_odds`` and ``information_gain``."""
    table = ContingencyTable()
    return filter_scorable_pairs(pairs).withColumns(
        {
            "phi": table.phi,
            "pmi": table.pmi,
            "log_odds": table.log_odds,
            "information_gain": table.information_gain,
        }
    )


def score_multiclass_chi2(pairs: DataFrame) -> DataFrame:
    """Return one row per ``term`` with ``n_t``, ``n_docs`` and its ``chi2`` across all labels.

    Labels without the term need no input rows: their combined contribution depends only on their
    total review count. A term that occurs in every review scores 0.
    """
    n_t = F.col("n_t").cast("double")
    n_docs = F.col("n_docs")
    present_contribution = (
        F.sum(F.pow(ContingencyTable().excess, 2) / F.col("n_c")) / n_t
    )
    absent_contribution = (n_docs - F.sum("n_c")) * n_t
    chi2 = F.try_divide(present_contribution + absent_contribution, n_docs - n_t)
    return pairs.groupBy("term", "n_t", "n_docs").agg(
        F.coalesce(chi2, F.lit(0.0)).alias("chi2")
    )
