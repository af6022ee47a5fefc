"""Select the top-scoring terms per label and merge them into a dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.operators.counting import Counts
from termsieve.operators.ranking import with_global_row_number, top_k_per_group
from termsieve.operators.scoring import score

TERMS_PER_CATEGORY = 75

# Candidate values for tuning the number of terms per category.
SELECTION_SIZES = (10, 25, 75, 200)

SELECTION_COLUMNS = ["category", "rank", "term", "chi2"]
SELECTION_SCHEMA = "category string, rank int, term string, chi2 double"


def select_top_terms(
    scores: DataFrame,
    k: int = TERMS_PER_CATEGORY,
    group_cols: Sequence[str] = ("category",),
) -> DataFrame:
    """Return the top ``k`` terms per group by ``chi2``, with ``rank``; ties are sorted by term."""
    return top_k_per_group(scores, group_cols, [F.desc("chi2"), "term"], k)


def select_terms(counts: Counts, k: int = TERMS_PER_CATEGORY) -> DataFrame:
    """Score the pairs and return each label's top ``k``, with ``rank``, ``chi2`` and counts."""
    return select_top_terms(score(counts.with_totals()), k, counts.keys)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop stored rows with a null category or term, or a score that is not a finite number."""
    return scores.dropna(subset=["category", "term"]).where(
        F.abs("chi2") < float("inf")
    )


def merge_selections(selection: DataFrame) -> DataFrame:
    """Build the dictionary: one row per ``term``, with the ``n_categories`` that selected it.

    ``term_index`` is a zero-based index in code-point order. ``n_t`` and ``n_docs`` are kept if
    the selection has them.
    """
    totals = [
        F.max(name).alias(name)
        for name in ("n_t", "n_docs")
        if name in selection.columns
    ]
    terms = selection.groupBy("term").agg(F.count("*").alias("n_categories"), *totals)
    indexed = with_global_row_number(terms, ["term"], "term_index")
    return indexed.withColumn("term_index", F.col("term_index").cast("int"))
