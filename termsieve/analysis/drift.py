"""Changes in term selection over time, after edits, and across held-out folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.functions.statistics import ContingencyTable
from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import (
    count_labels,
    count_pairs,
    count_subsets,
    count_terms,
)
from termsieve.operators.edits import build_before_after_table
from termsieve.operators.joins import SideTable
from termsieve.operators.scoring import score
from termsieve.operators.selection import (
    TERMS_PER_CATEGORY,
    select_top_terms,
    select_terms,
)
from termsieve.operators.stopwords import Stopwords

_NO_FOLD = -1


def compute_yearly_drift(
    corpus: Corpus, timestamp_col: str = "reviewed_at", k: int = TERMS_PER_CATEGORY
) -> DataFrame:
    """Select terms per ``review_year`` and add ``previous_rank`` from the preceding calendar year.

    ``n_years`` is the total number of years in which the term was selected for the category.
    """
    counts = count_terms(
        corpus.with_columns(review_year=F.year(timestamp_col)), within=["review_year"]
    )
    pair_window = Window.partitionBy("category", "term")
    prior_year_window = pair_window.orderBy("review_year").rangeBetween(-1, -1)
    return select_terms(counts, k).withColumns(
        {
            "previous_rank": F.min("rank").over(prior_year_window),
            "n_years": F.count("*").over(pair_window),
        }
    )


def trending_terms(
    corpus: Corpus,
    timestamp_col: str = "reviewed_at",
    lookback: int = 4,
    k: int = TERMS_PER_CATEGORY,
) -> DataFrame:
    """Find the top rising terms per category and quarter versus the prior ``lookback`` quarters.

    ``n_now`` and ``n_before`` count the reviews containing the term in each period.
    """
    keys = ["category", "quarter_start"]
    dated = corpus.where(F.col(timestamp_col).isNotNull())
    dated = dated.with_columns(quarter_start=F.trunc(timestamp_col, "quarter"))

    def with_lookback_sum(
        df: DataFrame, count_col: str, output_col: str, *partition_cols: str
    ) -> DataFrame:
        quarter_index = F.year("quarter_start") * 4 + F.quarter("quarter_start")
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(quarter_index)
            .rangeBetween(-lookback, -1)
        )
        return df.withColumn(
            output_col, F.coalesce(F.sum(count_col).over(window), F.lit(0))
        )

    label_counts = SideTable(
        with_lookback_sum(count_labels(dated, keys), "n_c", "n_c_before", "category")
    )
    contingency = (
        with_lookback_sum(
            count_pairs(dated, keys), "n_tc", "n_before", "category", "term"
        )
        .join(label_counts.for_join(), keys)
        .withColumn("n_t", F.col("n_tc") + F.col("n_before"))
        .withColumn("n_docs", F.col("n_c") + F.col("n_c_before"))
    )
    trending = score(contingency.where(ContingencyTable().excess > 0))
    return select_top_terms(trending, k, keys).withColumnRenamed("n_tc", "n_now")


def compute_selection_stability(
    corpus: Corpus, n_folds: int = 5, k: int = TERMS_PER_CATEGORY
) -> DataFrame:
    """Compute each pair's selection count and rank range when holding out one fold at a time.

    A review's fold is its ``review_id`` modulo ``n_folds``. ``full_rank`` is the pair's rank with
    no fold held out.
    """
    fold = F.pmod("review_id", n_folds)
    subsets = {held_out: fold != held_out for held_out in [_NO_FOLD, *range(n_folds)]}
    is_full_corpus = F.col("left_out") == _NO_FOLD
    subset_rank = F.when(~is_full_corpus, F.col("rank"))
    return (
        select_terms(count_subsets(corpus, "left_out", subsets), k)
        .groupBy("category", "term")
        .agg(
            F.min(F.when(is_full_corpus, F.col("rank"))).alias("full_rank"),
            F.count(subset_rank).cast("int").alias("n_selected"),
            F.min(subset_rank).alias("best_rank"),
            F.max(subset_rank).alias("worst_rank"),
        )
    )


def selection_changes(
    reviews: DataFrame,
    edits: DataFrame,
    stopwords: Stopwords,
    k: int = TERMS_PER_CATEGORY,
) -> DataFrame:
    """Compare the term selections before and after applying ``edits``.

    Each pair in either selection gets its old and new rank and score, and a ``movement`` label.
    """
    corpus = Corpus.of(build_before_after_table(reviews, edits), stopwords)
    states = {"old": F.col("is_before"), "new": F.col("is_after")}
    pivot_exprs = [
        F.min(F.when(F.col("state") == state, F.col(metric))).alias(f"{state}_{metric}")
        for metric in ("rank", "chi2")
        for state in states
    ]
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(old_rank != new_rank, "moved")
        .otherwise("same")
    )
    selections = select_terms(count_subsets(corpus, "state", states), k)
    pivoted = selections.groupBy("category", "term").agg(*pivot_exprs)
    return pivoted.withColumn("movement", movement)
