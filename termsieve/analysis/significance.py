"""Statistical significance tests for term-category associations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.functions.statistics import chi_square_p_value
from termsieve.operators.counting import Counts
from termsieve.operators.ranking import (
    with_global_row_number,
    with_reverse_cumulative_min,
)
from termsieve.operators.scoring import score
from termsieve.session import checkpoint

# The conventional minimum for the chi-square approximation to be valid.
MIN_EXPECTED_CELL_COUNT = 5

# Smaller p-values are reported as 0 because they are too close to double-precision underflow.
MIN_P_VALUE = 1e-250


def compute_pair_significance(
    counts: Counts, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Compute ``p_value`` and ``q_value`` for every pair with large enough expected cell counts.

    ``is_significant`` limits the expected share of false discoveries to ``false_discovery_rate``.
    """
    n_docs = F.col("n_docs")

    def min_marginal(count_col: str) -> Column:
        return F.least(count_col, n_docs - F.col(count_col)).cast("double")

    is_testable = (
        min_marginal("n_t") * min_marginal("n_c") >= MIN_EXPECTED_CELL_COUNT * n_docs
    )
    p_value = F.col("p_value")
    test_results = (
        score(counts.with_totals().where(is_testable))
        .select(*counts.keys, "term", "chi2")
        .withColumn("p_value", chi_square_p_value(F.col("chi2")))
        .withColumn("p_value", F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value))
    )
    adjusted = with_q_values(checkpoint(test_results))
    return adjusted.withColumn(
        "is_significant", F.col("q_value") <= false_discovery_rate
    )


def with_q_values(test_results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` to rows with a ``p_value``.

    The other columns break ties, which avoids partition skew when many p-values are equal. Tied
    rows still get the same q-value, because the last of them has the smallest scaled p-value.
    """
    tiebreakers = [name for name in test_results.columns if name != "p_value"]
    ranked = with_global_row_number(
        test_results, ["p_value", *tiebreakers], "_position", start=1
    )
    scaled_p = F.col("p_value") * (ranked.count() / F.col("_position"))
    return with_reverse_cumulative_min(ranked, "_position", scaled_p, "q_value").drop(
        "_position"
    )
