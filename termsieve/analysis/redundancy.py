"""Find redundant dictionary terms based on their co-occurrence in reviews."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.functions.statistics import ContingencyTable, share_at_least
from termsieve.operators.components import find_connected_components
from termsieve.operators.corpus import Corpus
from termsieve.operators.cross_products import compute_cross_products
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.joins import SideTable, with_group_total

# mRMR scores that are equal at this precision are treated as tied.
_MERIT_DECIMALS = 9


def compute_term_cooccurrence(
    corpus: Corpus, dictionary: Dictionary, min_reviews: int = 3
) -> DataFrame:
    """Return term pairs ``term_a < term_b`` that co-occur in at least ``min_reviews`` reviews.

    ``n_both`` and ``n_either`` are review counts; ``jaccard`` and ``lift`` measure the association.
    Only dictionary terms are included, and the dictionary must have been selected from ``corpus``.
    """
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    is_frequent_pair = (F.col("term_a") != F.col("term_b")) & (n_both >= min_reviews)
    return (
        _count_cooccurrences(corpus, dictionary)
        .where(is_frequent_pair)
        .select(
            "term_a",
            "term_b",
            "n_both",
            (n_a + n_b - n_both).alias("n_either"),
            (n_both / (n_a + n_b - n_both)).alias("jaccard"),
            (
                n_both.cast("double") * F.col("n_docs") / (n_a.cast("double") * n_b)
            ).alias("lift"),
        )
    )


def term_groups(
    corpus: Corpus, dictionary: Dictionary, min_jaccard: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Assign each dictionary ``term`` to its connected component in the co-occurrence graph.

    ``group_term`` is the component's first term in sort order and ``group_size`` its term count.
    """
    pairs = compute_term_cooccurrence(corpus, dictionary)
    edges = pairs.where(share_at_least("n_both", "n_either", min_jaccard))
    roots = find_connected_components(edges, "term_a", "term_b").withColumnRenamed(
        "node", "term"
    )
    members = dictionary.terms.rows.join(roots, "term", "left").select(
        "term", F.coalesce("root", "term").alias("group_term"), F.lit(1).alias("one")
    )
    members_with_size = with_group_total(
        members, ["group_term"], "one", "group_size", largest_group=dictionary.size
    )
    return members_with_size.drop("one")


def low_redundancy_terms(
    corpus: Corpus, selection: DataFrame, n_terms: int = 15
) -> DataFrame:
    """Greedily reduce each category's selection by minimum redundancy, maximum relevance (mRMR).

    ``relevance`` is the term's absolute correlation with the category, and ``redundancy`` its mean
    absolute correlation with the terms already selected (Peng, Long and Ding, 2005). The pandas
    function loads only one category's correlations at a time, at most k squared values.
    """
    candidates = SideTable(selection)
    n_t, n_docs = F.col("n_t"), F.col("n_docs")
    left_terms = candidates.for_join(
        "category",
        F.col("term").alias("term_a"),
        F.col("rank").alias("rank_a"),
        F.sqrt(F.col("chi2") / n_docs).alias("relevance"),
        F.sqrt(n_t / (n_docs - n_t)).alias("root_odds"),
    )
    right_terms = candidates.for_join("category", "term", "rank").toDF(
        "category", "term_b", "rank_b"
    )
    abs_correlation = F.abs(ContingencyTable("n_both", "n_a", "n_b").phi)
    dictionary = Dictionary.of_selection(candidates.rows)
    indexed_terms = candidates.rows.join(
        dictionary.terms.for_join("term", "term_index"), "term"
    )
    categories_by_term = indexed_terms.groupBy("term_index").agg(
        F.collect_list("category")
    )
    return (
        _count_cooccurrences(corpus, dictionary, candidates.hint(categories_by_term))
        .select("term_a", "term_b", abs_correlation.alias("overlap"))
        .join(left_terms, "term_a")
        .join(right_terms, ["category", "term_b"])
        .groupBy("category")
        .applyInPandas(
            lambda pairs: _select_greedy_mrmr(pairs, n_terms),
            "category string, pick_no int, term string, relevance double, redundancy double",
        )
    )


def _count_cooccurrences(
    corpus: Corpus, dictionary: Dictionary, groups: DataFrame | None = None
) -> DataFrame:
    """Return ``n_both``, ``n_a``, ``n_b`` and ``n_docs`` for co-occurring ``term_a <= term_b``."""
    vectors = dictionary.encode(corpus.words().select("words"), "words").select(
        "indices"
    )
    terms = dictionary.terms.for_join("term_index", "term", "n_t", "n_docs")
    return (
        compute_cross_products(vectors, groups)
        .join(terms.toDF("i", "term_a", "n_a", "n_docs"), "i")
        .join(terms.drop("n_docs").toDF("j", "term_b", "n_b"), "j")
    )


def _select_greedy_mrmr(pairs: pd.DataFrame, n_terms: int) -> pd.DataFrame:
    candidates = pairs[pairs.rank_a == pairs.rank_b].sort_values("rank_a")
    relevance = candidates.relevance.to_numpy()
    # The correlation of two terms that never co-occur depends only on their frequencies.
    abs_correlations = np.outer(candidates.root_odds, candidates.root_odds)
    a, b = (
        np.searchsorted(candidates.rank_a, ranks)
        for ranks in (pairs.rank_a, pairs.rank_b)
    )
    abs_correlations[a, b] = abs_correlations[b, a] = pairs.overlap

    selected_indices: list[int] = []
    redundancies = []
    for _ in range(min(n_terms, len(candidates))):
        redundancy = abs_correlations[selected_indices].sum(axis=0) / max(
            len(selected_indices), 1
        )
        mrmr_scores = np.round(relevance - redundancy, _MERIT_DECIMALS)
        mrmr_scores[selected_indices] = -np.inf
        selected_indices.append(int(mrmr_scores.argmax()))
        redundancies.append(redundancy[selected_indices[-1]])

    selected_terms = candidates.iloc[selected_indices][
        ["category", "term_a", "relevance"]
    ]
    return selected_terms.rename(columns={"term_a": "term"}).assign(
        pick_no=range(1, len(selected_indices) + 1), redundancy=redundancies
    )
