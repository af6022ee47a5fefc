"""Stopword list maintenance: measure usage, find missing entries and compare lists."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.functions.statistics import share_at_least
from termsieve.functions.text import is_single_token
from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import Counts
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.joins import SideTable, cross_join_summaries
from termsieve.operators.scoring import score_multiclass_chi2
from termsieve.operators.selection import (
    TERMS_PER_CATEGORY,
    select_top_terms,
    select_terms,
)
from termsieve.operators.stopwords import normalize_stopword_entries
from termsieve.session import checkpoint


def compute_stopword_usage(corpus: Corpus, stopword_lists: DataFrame) -> DataFrame:
    """Count token occurrences and matching reviews for each ``list_name`` and ``word``.

    ``can_remove`` is false for an entry that is too short or that tokenization can never produce.
    """
    entries = checkpoint(
        stopword_lists.select("list_name", F.col("word").alias("term"))
    )
    dictionary = Dictionary.of_selection(entries)
    usage = (
        dictionary.encode(corpus.tokens().select("tokens"), "tokens")
        .select(F.inline(F.arrays_zip("indices", "values")).alias("term_index", "n"))
        .groupBy("term_index")
        .agg(
            F.sum("n").cast("bigint").alias("n_occurrences"),
            F.count("*").alias("n_reviews"),
        )
    )
    return (
        entries.join(dictionary.terms.for_join("term", "term_index"), "term")
        .join(usage, "term_index", "left")
        .fillna(0)
        .select("list_name", F.col("term").alias("word"), "n_occurrences", "n_reviews")
        .withColumn("can_remove", is_single_token(F.col("word"), corpus.min_length))
    )


def stopword_candidates(
    counts: Counts, min_share: Fraction = Fraction(1, 50), max_association: float = 0.1
) -> DataFrame:
    """Compute Cramér's V against the category for terms in at least ``min_share`` of the reviews.

    ``is_candidate`` flags terms too weakly associated with the category to be worth keeping.
    """
    frequent_terms = counts.with_totals().where(
        share_at_least("n_t", "n_docs", min_share)
    )
    cramers_v = F.sqrt(F.least(F.col("chi2") / F.col("n_docs"), F.lit(1.0)))
    return (
        score_multiclass_chi2(frequent_terms)
        .select("term", "n_t", cramers_v.alias("cramers_v"))
        .withColumn("is_candidate", F.col("cramers_v") <= max_association)
    )


def compare_stopword_lists(
    counts: Counts, list_lines: DataFrame, baseline: str, k: int = TERMS_PER_CATEGORY
) -> DataFrame:
    """Select the top terms with each stopword list, and with no list (null ``list_name``).

    ``counts`` must be computed without stopword filtering; ``list_lines`` has ``list_name`` and
    ``raw_line``. ``in_baseline`` is true if the list named ``baseline`` also selects the pair.

    Stopwords do not affect scores, and a list can remove at most one term per line. The corpus is
    therefore scored once, and every list is applied to the same small candidate set.
    """
    list_sizes = list_lines.groupBy("list_name").count()
    no_list_row = list_lines.sparkSession.range(1).select(
        F.lit(None).cast("string"), F.lit(0)
    )
    stopword_lists = SideTable(list_sizes.union(no_list_row), longest=F.max("count"))
    ranked = select_terms(counts, k + stopword_lists.summary.longest)
    candidates = checkpoint(ranked.select("category", "term", "chi2"))

    entries = normalize_stopword_entries(
        list_lines.select("list_name", "raw_line")
    ).toDF("list_name", "term")
    candidates_per_list = cross_join_summaries(candidates, stopword_lists)
    filtered_candidates = candidates_per_list.join(
        entries, ["list_name", "term"], "left_anti"
    )
    baseline_entries = entries.where(F.col("list_name") == baseline)
    baseline_pairs = select_top_terms(
        candidates.join(baseline_entries, "term", "left_anti"), k
    ).select("category", "term", F.lit(True).alias("in_baseline"))
    return (
        select_top_terms(filtered_candidates, k, ["list_name", "category"])
        .join(baseline_pairs, ["category", "term"], "left")
        .fillna(False)
        .select("list_name", "category", "rank", "term", "chi2", "in_baseline")
    )
