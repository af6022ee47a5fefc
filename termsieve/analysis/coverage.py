"""Review coverage of the selected terms, and greedy maximum coverage selection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import count_terms
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.joins import SideTable
from termsieve.operators.ranking import with_global_row_number, top_k_per_group
from termsieve.operators.selection import SELECTION_SIZES, select_terms
from termsieve.session import checkpoint


def dictionary_coverage(
    corpus: Corpus, sizes: Sequence[int] = SELECTION_SIZES
) -> DataFrame:
    """Count the reviews containing a selected term, per selection size ``k`` and category.

    ``n_own`` counts reviews with a term selected for their own category; ``n_any`` counts reviews
    with any dictionary term. Smaller selections are prefixes of the largest, so all sizes are
    evaluated on a single row per review.
    """
    counts = count_terms(corpus)
    selection = checkpoint(
        select_terms(counts, max(sizes)).select("category", "term", "rank")
    )
    best_ranks = selection.groupBy("term").agg(F.min("rank").alias("any_rank"))
    terms = with_global_row_number(best_ranks, ["any_rank", "term"], "term_index")
    terms = terms.withColumn("term_index", F.col("term_index").cast("int"))
    dictionary_sizes = list(
        terms.agg(*(F.count_if(F.col("any_rank") <= k) for k in sizes)).first()
    )

    ranked_indices = F.sort_array(F.collect_list(F.struct("rank", "term_index")))[
        "term_index"
    ]
    category_terms = (
        selection.join(terms, "term")
        .groupBy("category")
        .agg(ranked_indices.alias("own"))
    )
    has_own = (F.arrays_overlap("indices", F.slice("own", 1, k)) for k in sizes)
    has_any = (F.get("indices", 0) < size for size in dictionary_sizes)
    coverage = (
        Dictionary(terms)
        .encode(corpus.words().select("category", "words"), "words")
        .join(
            SideTable(selection, is_stored=True).hint(category_terms),
            "category",
            "left",
        )
        .groupBy("category")
        .agg(
            F.array(*map(F.count_if, has_own)).alias("n_own"),
            F.array(*map(F.count_if, has_any)).alias("n_any"),
        )
    )
    size_index = F.col("size_no")
    return (
        counts.labels.rows.join(coverage, "category", "left")
        .select("*", F.posexplode(F.lit(list(sizes))).alias("size_no", "k"))
        .select(
            "k",
            "category",
            F.lit(dictionary_sizes)[size_index].cast("bigint").alias("dictionary_size"),
            F.col("n_c").alias("n_reviews"),
            F.coalesce(F.col("n_own")[size_index], F.lit(0)).alias("n_own"),
            F.coalesce(F.col("n_any")[size_index], F.lit(0)).alias("n_any"),
        )
    )


def select_greedy_cover(
    corpus: Corpus, selection: DataFrame, n_picks: int = 10
) -> DataFrame:
    """Repeatedly pick the selected term that occurs in the most uncovered reviews per category.

    Ties go to the better rank. The texts are scanned once and reduced to the distinct sets of
    selected terms in each review; each iteration aggregates those sets once for all categories.
    """
    if n_picks < 1:
        raise ValueError(f"n_picks must be at least 1, not {n_picks}")
    candidates = SideTable(selection.select("category", "term", "rank", "n_c"))
    patterns = checkpoint(_count_coverage_patterns(corpus, candidates))

    def select_best_candidates(uncovered: DataFrame) -> DataFrame:
        gains = (
            uncovered.withColumn("rank", F.explode("ranks"))
            .groupBy("category", "rank")
            .agg(F.sum("n").alias("n_new"))
        )
        sort_order = [F.desc("n_new"), "rank"]
        return top_k_per_group(gains, ["category"], sort_order, 1, "_place").drop(
            "_place"
        )

    # Each step has one row per category whose coverage still increases, with its cumulative picks.
    steps = [
        checkpoint(
            select_best_candidates(patterns).withColumn("picked", F.array("rank"))
        )
    ]
    while len(steps) < n_picks:
        prior_picks = candidates.hint(steps[-1].select("category", "picked"))
        uncovered = patterns.join(prior_picks, "category").where(
            ~F.arrays_overlap("ranks", "picked")
        )
        step = select_best_candidates(uncovered).join(prior_picks, "category")
        steps.append(
            checkpoint(
                step.withColumn("picked", F.array_append("picked", F.col("rank")))
            )
        )

    n_covered = F.sum("n_new").over(Window.partitionBy("category").orderBy("pick_no"))
    return (
        reduce(DataFrame.unionByName, steps)
        .join(candidates.for_join(), ["category", "rank"])
        .withColumn("pick_no", F.size("picked"))
        .select(
            "category", "pick_no", "term", "n_new", n_covered.alias("n_covered"), "n_c"
        )
        .withColumn("covered_share", F.col("n_covered") / F.col("n_c"))
        .drop("n_c")
    )


def _count_coverage_patterns(corpus: Corpus, candidates: SideTable) -> DataFrame:
    """Count reviews (``n``) by ``category`` and the exact set of candidate ``ranks`` they match."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "term")))
    ranked_terms = candidates.rows.groupBy("category").agg(
        entries["term"].alias("offered")
    )
    candidate_lookup = candidates.hint(checkpoint(ranked_terms))
    matched_terms = F.array_intersect("offered", "tokens").alias("held")
    ranks = F.transform(
        "held", lambda term: F.array_position("offered", term).cast("int")
    )
    return (
        corpus.tokens(corpus.min_length)
        .join(candidate_lookup, "category")
        .groupBy("category", matched_terms)
        .agg(F.count("*").alias("n"))
        .join(candidate_lookup, "category")
        .select("category", ranks.alias("ranks"), "n")
    )
