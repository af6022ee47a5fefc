"""Topic modelling over dictionary terms with latent Dirichlet allocation (LDA).

Fitting uses batch variational Bayes (Blei et al., 2003). In each iteration, tasks infer topic
proportions for their partition's reviews and accumulate expected topic-term counts, which Spark
then aggregates by term. MLlib can neither monitor nor resume a fit, so detecting convergence with
it would require repeated refitting.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.functions.text import join_words
from termsieve.operators.corpus import Corpus
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.ranking import top_k_per_group
from termsieve.session import checkpoint, create_empty_df

TOPIC_SCHEMA = "topic_no int, leading_terms string, category string, weight double, n_reviews bigint"

# Top terms are ranked by their probability in the topic divided by their frequency to this power,
# so that the most frequent words do not dominate every topic (Sievert and Shirley, 2014).
_FREQUENCY_DISCOUNT_FACTOR = 0.4

# A review has converged once the fraction of its words reassigned between topics over one check
# interval (in iterations) is below the threshold.
_CONVERGENCE_CHECK_INTERVAL = 5
_CONVERGENCE_THRESHOLD = 0.01

_REVIEWS_PER_CHUNK = 2048


def fit_topic_model(
    corpus: Corpus,
    dictionary: Dictionary,
    n_topics: int = 10,
    n_leading: int = 10,
    *,
    min_iterations: int = 5,
    tolerance: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Fit LDA and return one row per topic and category, with ``leading_terms`` and ``weight``.

    The weight is the topic's mean proportion across the category's ``n_reviews`` reviews that
    contain a dictionary term, so a category's weights sum to 1. The dictionary must have been
    selected from ``corpus``.

    After at least ``min_iterations`` passes over all reviews, fitting stops once the improvement in
    log perplexity is within the relative ``tolerance`` and no larger than in the previous pass.
    """
    spark = corpus.reviews.sparkSession
    if dictionary.size == 0:
        return create_empty_df(spark, TOPIC_SCHEMA)

    tokens = corpus.tokens(corpus.min_length).select("category", "tokens")
    vectors = checkpoint(dictionary.encode(tokens, "tokens")).where(
        F.size("indices") > 0
    )
    initial_topics = np.random.default_rng(seed).gamma(
        100, 0.01, (n_topics, dictionary.size)
    )
    topics = _fit_topics(
        vectors.select("indices", "values"), initial_topics, min_iterations, tolerance
    )
    top_terms = _get_top_terms(topics, dictionary, n_leading)
    return top_terms.join(_compute_category_weights(vectors, topics), "topic_no")


def _fit_topics(
    vectors: DataFrame, topics: np.ndarray, min_iterations: int, tolerance: float
) -> np.ndarray:
    """Run EM to convergence from ``topics``, a topic-by-term matrix of Dirichlet parameters."""
    prev_loss, prev_improvement = math.inf, math.inf
    for iteration in count(1):
        topics, loss = _run_em_iteration(vectors, topics)
        improvement = prev_loss - loss
        # Similar initial topics separate slowly, so keep going while a small improvement grows.
        if iteration >= min_iterations and improvement <= min(
            tolerance * abs(loss), prev_improvement
        ):
            return topics
        prev_loss, prev_improvement = loss, improvement


def _run_em_iteration(
    vectors: DataFrame, topics: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the updated topics and the reviews' negative log likelihood under the input topics."""
    stat_cols = ["surprise", *(f"topic_{topic_no}" for topic_no in range(len(topics)))]
    topics_bc = vectors.sparkSession.sparkContext.broadcast(topics)

    def compute_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _compute_sufficient_stats(batches, topics_bc.value)
        observed_terms = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [observed_terms, *totals[:, observed_terms]], ["term", *stat_cols]
        )

    sums = (
        vectors.mapInArrow(
            compute_stats,
            ", ".join(["term bigint", *(f"{c} double" for c in stat_cols)]),
        )
        .groupBy("term")
        .sum(*stat_cols)
        .toArrow()
    )
    topics_bc.destroy()
    terms, losses, *expected_counts = (column.to_numpy() for column in sums.columns)
    updated_topics = np.full_like(topics, 1 / len(topics))
    updated_topics[:, terms] += expected_counts
    return updated_topics, losses.sum()


def _compute_category_weights(vectors: DataFrame, topics: np.ndarray) -> DataFrame:
    weights_bc = vectors.sparkSession.sparkContext.broadcast(
        _compute_term_topic_weights(topics)
    )

    def infer_proportions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for reviews in _split_batches(batches):
            mixtures = _infer_topic_mixtures(
                _BagOfWordsBatch.of(reviews), weights_bc.value
            )
            proportions = (mixtures / mixtures.sum(axis=0)).T
            yield pa.record_batch(
                {"category": reviews["category"], "shares": list(proportions)}
            )

    return (
        vectors.mapInArrow(infer_proportions, "category string, shares array<double>")
        .select("category", F.posexplode("shares").alias("topic_no", "share"))
        .groupBy("topic_no", "category")
        .agg(F.avg("share").alias("weight"), F.count("*").alias("n_reviews"))
    )


def _get_top_terms(
    topics: np.ndarray, dictionary: Dictionary, n_leading: int
) -> DataFrame:
    indices = np.indices(topics.shape, np.int32).reshape(2, -1)
    table = pa.table([*indices, topics.ravel()], ["topic_no", "term_index", "n_uses"])
    term_lookup = dictionary.terms.for_join("term_index", "term", "n_t")
    terms = term_lookup.sparkSession.createDataFrame(table).join(
        term_lookup, "term_index"
    )
    relevance = F.col("n_uses") / F.pow("n_t", _FREQUENCY_DISCOUNT_FACTOR)
    top_terms = top_k_per_group(
        terms, ["topic_no"], [relevance.desc(), "term"], n_leading
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy("topic_no").agg(
        join_words(sorted_terms).alias("leading_terms")
    )


class _BagOfWordsBatch(NamedTuple):
    """Flattened ``terms`` and ``counts`` for a batch, with each review's length in ``sizes``."""

    terms: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, reviews: pa.RecordBatch) -> _BagOfWordsBatch:
        terms, counts = (
            reviews[name].flatten().to_numpy() for name in ("indices", "values")
        )
        return cls(terms, counts, reviews["indices"].value_lengths().to_numpy())

    def only(self, mask: np.ndarray) -> _BagOfWordsBatch:
        term_mask = np.repeat(mask, self.sizes)
        return _BagOfWordsBatch(
            self.terms[term_mask], self.counts[term_mask], self.sizes[mask]
        )

    def apportion(self, mixtures: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
        """Split each count across topics using the review's mixture and the term's weights."""
        expected_counts = np.repeat(_exp_digamma(mixtures), self.sizes, axis=1)
        expected_counts *= term_weights
        expected_counts *= self.counts / expected_counts.sum(axis=0)
        return expected_counts


def _compute_sufficient_stats(
    batches: Iterable[pa.RecordBatch], topics: np.ndarray
) -> np.ndarray:
    """Return each term's negative log likelihood (row 0) and expected counts (a row per topic)."""
    weights = _compute_term_topic_weights(topics)
    term_probs = topics / topics.sum(axis=1, keepdims=True)
    totals = np.zeros((1 + len(topics), topics.shape[1]))
    for batch in map(_BagOfWordsBatch.of, _split_batches(batches)):
        mixtures = _infer_topic_mixtures(batch, weights)
        proportions = np.repeat(mixtures / mixtures.sum(axis=0), batch.sizes, axis=1)
        losses = -batch.counts * np.log(
            (proportions * term_probs[:, batch.terms]).sum(axis=0)
        )
        expected_counts = batch.apportion(mixtures, weights[:, batch.terms])
        for total, increments in zip(totals, [losses, *expected_counts]):
            np.add.at(total, batch.terms, increments)
    return totals


def _infer_topic_mixtures(batch: _BagOfWordsBatch, weights: np.ndarray) -> np.ndarray:
    """Infer a topic-by-review matrix of Dirichlet parameters, checking convergence per review."""
    prior = 1 / len(weights)
    active_indices = np.arange(len(batch.sizes))
    mixtures = np.ones((len(weights), len(active_indices)))
    while len(active_indices):
        term_weights = weights.take(batch.terms, 1)
        offsets = batch.sizes.cumsum() - batch.sizes
        prev = curr = mixtures.take(active_indices, 1)
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            curr = prior + np.add.reduceat(
                batch.apportion(curr, term_weights), offsets, axis=1
            )
        mixtures[:, active_indices] = curr
        not_converged = np.abs(curr - prev).sum(
            axis=0
        ) / 2 > _CONVERGENCE_THRESHOLD * curr.sum(axis=0)
        batch = batch.only(not_converged)
        active_indices = active_indices[not_converged]
    return mixtures


def _compute_term_topic_weights(topics: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each term's probability in each topic."""
    return _exp_digamma(topics) / _exp_digamma(topics.sum(axis=1, keepdims=True))


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to four digits using the asymptotic series at ``x + 2``.

    The exponent is clipped so that the result never underflows to zero.
    """
    shifted = values + 1.5
    return (shifted + 1 / (24 * shifted + 3.4 / shifted)) * np.exp(
        np.maximum(-1 / values - 1 / (values + 1), -200)
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _REVIEWS_PER_CHUNK):
            yield batch[start : start + _REVIEWS_PER_CHUNK]
