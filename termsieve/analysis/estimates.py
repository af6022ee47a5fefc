"""Low-cost estimates for sizing and tuning a run without counting the full vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.functions.statistics import share_at_least
from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import count_labels, count_terms
from termsieve.operators.joins import SideTable
from termsieve.operators.sampling import is_sampled
from termsieve.operators.selection import TERMS_PER_CATEGORY, select_terms

# A sketch with 2**14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def estimate_vocabulary(corpus: Corpus, period_col: str) -> DataFrame:
    """Estimate distinct terms (``approx_terms``) over a cube of category and ``period_col``.

    Rolled-up keys are null. Tasks shuffle only one HyperLogLog sketch per category and period;
    the subtotals and grand total are unions of those sketches.
    """
    return (
        corpus.term_rows("category", period_col)
        .groupBy("category", period_col)
        .agg(F.hll_sketch_agg("term", _HLL_LG_CONFIG_K).alias("sketch"))
        .cube("category", period_col)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_terms"))
    )


def estimate_frequent_terms(
    corpus: Corpus,
    support: Fraction = Fraction(5, 100),
    error: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Find the terms that occur in at least a ``support`` fraction of a category's reviews.

    Uses lossy counting (Manku and Motwani, 2002), so terms just below the threshold may also be
    returned. Each batch prunes terms found in less than an ``error`` fraction of a category's
    reviews in that batch. Regardless of row order, ``approx_n_tc`` therefore undercounts by less
    than ``error * n_c``, and rare terms are never shuffled.
    """
    if not 0 <= error < support:
        raise ValueError(f"error must be at least 0 and below the support, not {error}")
    candidates = corpus.words().select("category", "words")
    candidates = candidates.mapInArrow(
        lambda batches: _count_frequent_terms(batches, error),
        "category string, term string, n bigint",
    )
    estimates = candidates.groupBy("category", "term").agg(
        F.sum("n").alias("approx_n_tc")
    )
    return (
        corpus.stopwords.drop_rows(estimates)
        .join(SideTable(count_labels(corpus)).for_join(), "category")
        .where(share_at_least("approx_n_tc", "n_c", support - error))
    )


def estimate_score_quantiles(
    scores: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate the score quantile (``approx_chi2``) for each category and ``permille``."""
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = F.percentile_approx("chi2", probabilities, _QUANTILE_ACCURACY)
    by_permille = F.map_from_arrays(F.lit(list(permilles)), "quantiles")
    return (
        scores.groupBy("category")
        .agg(quantiles.alias("quantiles"), F.count("*").alias("n_scores"))
        .select(
            "category",
            F.explode(by_permille).alias("permille", "approx_chi2"),
            "n_scores",
        )
    )


def estimate_selection(
    corpus: Corpus,
    downsample_factor: int = 5,
    seed: int = 0,
    k: int = TERMS_PER_CATEGORY,
) -> DataFrame:
    """Select terms from a random sample, with ``sample_chi2`` and extrapolated ``approx_n_tc``."""
    sample = corpus.where(is_sampled("review_id", 1 / downsample_factor, seed))
    return select_terms(count_terms(sample), k).select(
        "category",
        "term",
        "rank",
        F.col("chi2").alias("sample_chi2"),
        (F.col("n_tc") * downsample_factor).alias("approx_n_tc"),
    )


def _count_frequent_terms(
    batches: Iterable[pa.RecordBatch], error: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        categories = batch["category"].dictionary_encode()
        words = batch["words"]
        n_reviews = pc.value_counts(categories.indices).field("counts")
        codes = categories.indices.take(words.value_parent_indices())
        occurrences = pa.table({"code": codes, "term": words.flatten()})
        pairs = occurrences.group_by(["code", "term"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        is_frequent = pc.greater_equal(
            pc.multiply(pairs["count_all"], error.denominator),
            pc.multiply(n_reviews.take(pairs["code"]), error.numerator),
        )
        frequent = pairs.filter(is_frequent)
        columns = [
            categories.dictionary.take(frequent["code"]),
            frequent["term"],
            frequent["count_all"],
        ]
        yield from pa.table(columns, names=["category", "term", "n"]).to_batches()
