"""Logistic regression on term presence features, for category and polarity classification.

Adding a constant to all of a term's weights leaves the probabilities unchanged, so the minimum can
be fixed at zero. Categories that never use the term keep a zero weight, so only observed
(category, term) pairs are stored. With hundreds of categories, that is a small fraction of the
dense matrix that MLlib would need.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.models.classifier import Classifier, is_labelled
from termsieve.models.descent import minimize
from termsieve.models.features import build_presence_vectors
from termsieve.models.linear import COEFFICIENT_SCHEMA, LinearModels, for_single_model
from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import count_terms
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.selection import TERMS_PER_CATEGORY, select_terms
from termsieve.session import checkpoint, create_empty_df

POSITIVE = "positive"
NEGATIVE = "negative"

# A category's bias is stored as the weight of a constant feature present in every review.
_BIAS_TERM_INDEX = -1
_SCORES_PER_CHUNK = 2**16


def fit_logistic(
    corpus: Corpus,
    k: int = TERMS_PER_CATEGORY,
    penalty: float = 1.0,
    tolerance: float = 1e-4,
) -> Classifier:
    """Select ``k`` terms per category and fit a multinomial model on the labelled reviews.

    Minimizes the total log loss plus an L2 term (``penalty`` times half the sum of squared weights)
    until the relative improvement falls below ``tolerance``. Each step is one pass over the
    checkpointed vectors. The driver holds one weight per observed (category, dictionary term) pair.
    """
    spark = corpus.reviews.sparkSession
    corpus = corpus.where(is_labelled())
    counts = count_terms(corpus).stored()
    dictionary = Dictionary.of_selection(select_terms(counts, k))
    if dictionary.size == 0:
        return Classifier(
            dictionary, LinearModels(create_empty_df(spark, COEFFICIENT_SCHEMA), 0)
        )

    categories = counts.numbered_labels()
    category_ids = categories.for_join("category", "category_no")
    pair_counts = counts.pairs.join(
        dictionary.terms.for_join("term", "term_index"), "term"
    )
    cells = (
        pair_counts.join(category_ids, "category")
        .select("term_index", "category_no", "n_tc")
        .union(categories.rows.select(F.lit(_BIAS_TERM_INDEX), "category_no", "n_c"))
        .toArrow()
        .sort_by([("term_index", "ascending"), ("category_no", "ascending")])
    )
    vectors = build_presence_vectors(corpus, dictionary, "category").join(
        category_ids, "category"
    )
    weights = _fit_weights(
        checkpoint(vectors.select("category_no", "indices")), cells, penalty, tolerance
    )

    weights_df = spark.createDataFrame(cells.append_column("weight", pa.array(weights)))
    coefficients = weights_df.join(category_ids, "category_no").select(
        F.col("category").alias("label"),
        F.nullif("term_index", F.lit(_BIAS_TERM_INDEX)).alias("term_index"),
        "weight",
        F.lit(0.0).alias("slope"),
    )
    return Classifier(
        dictionary, LinearModels(for_single_model(coefficients), dictionary.size)
    )


def label_by_polarity(corpus: Corpus) -> Corpus:
    """Label 4-5 star reviews 'positive' and 1-2 star reviews 'negative', dropping the rest."""
    rating = F.col("rating")
    polarity = F.when(rating >= 4, POSITIVE).otherwise(NEGATIVE)
    return corpus.where(rating.isin(1, 2, 4, 5)).with_columns(category=polarity)


def score_polarity(classifier: Classifier, corpus: Corpus, *columns: str) -> DataFrame:
    """Return ``columns`` and a polarity ``score`` in [-1, 1]: P(positive) - P(negative)."""
    margin = 2 * F.col("probability") - 1
    score = F.when(F.col("predicted") == POSITIVE, margin).otherwise(-margin)
    predictions = classifier.classify(corpus, *columns)
    return predictions.select(*columns, F.coalesce(score, F.lit(0.0)).alias("score"))


def _fit_weights(
    vectors: DataFrame, cells: pa.Table, penalty: float, tolerance: float
) -> np.ndarray:
    """Fit one weight per (term, category) pair in ``cells``, which must be sorted by that key."""
    sc = vectors.sparkSession.sparkContext
    terms, labels, counts = (column.to_numpy() for column in cells.columns)
    layout_bc = sc.broadcast((np.bincount(terms - _BIAS_TERM_INDEX), labels))
    is_bias = terms == _BIAS_TERM_INDEX

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights_bc = sc.broadcast(weights)
        sums = (
            vectors.mapInArrow(
                lambda batches: _compute_expected_counts(
                    batches, *layout_bc.value, weights_bc.value
                ),
                "cell bigint, amount double",
            )
            .groupBy("cell")
            .agg(F.sum("amount"))
            .toArrow()
        )
        weights_bc.destroy()
        totals = np.bincount(
            *(column.to_numpy() for column in sums.columns), len(weights) + 1
        )
        l2_gradient = penalty * weights * ~is_bias
        return (
            totals[-1] + (l2_gradient / 2 - counts) @ weights,
            totals[:-1] - counts + l2_gradient,
        )

    initial_weights = np.where(is_bias, np.log(counts / counts[is_bias].sum()), 0.0)
    lower_bounds = np.where(is_bias, -np.inf, 0.0)
    return minimize(
        objective, initial_weights, lower_bounds, 1 / (counts + 4 * penalty), tolerance
    )


def _compute_expected_counts(
    batches: Iterable[pa.RecordBatch],
    n_cells: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the expected review count for each (term, category) cell under the model.

    An extra final cell holds the sum of the log normalizers.
    """
    n_labels = n_cells[0]
    end_offsets = n_cells.cumsum()
    totals = np.zeros(len(weights) + 1)
    n_rows = max(_SCORES_PER_CHUNK // n_cells[0], 1)
    chunks = (
        b["indices"][i : i + n_rows] for b in batches for i in range(0, len(b), n_rows)
    )
    for indices in chunks:
        terms = indices.flatten().to_numpy() - _BIAS_TERM_INDEX
        review_indices = np.repeat(np.arange(len(indices)), indices.value_lengths())
        cells = np.repeat(end_offsets[terms] - n_cells[terms].cumsum(), n_cells[terms])
        cells += np.arange(len(cells))
        score_indices = (
            np.repeat(review_indices * n_labels, n_cells[terms]) + labels[cells]
        )

        scores = np.bincount(score_indices, weights[cells], len(indices) * n_labels)
        scores = scores.reshape(-1, n_labels) + weights[:n_labels]
        max_scores = scores.max(axis=1, keepdims=True)
        log_sum_exp = max_scores + np.log(
            np.exp(scores - max_scores).sum(axis=1, keepdims=True)
        )
        probabilities = np.exp(scores - log_sum_exp)
        np.add.at(totals, cells, probabilities.ravel()[score_indices])
        totals[:n_labels] += probabilities.sum(axis=0)
        totals[-1] += log_sum_exp.sum()
    nonzero_cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": nonzero_cells, "amount": totals[nonzero_cells]})
