"""K-means on TF-IDF vectors, to check whether the categories match the texts' natural clusters.

For a unit vector x and centroid c, ``|x - c|^2 = 1 - (2 * x . c - |c|^2)``. The nearest centroid
thus has the highest linear score, so centroids of any size can be represented as ``LinearModels``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from termsieve.models.features import build_tfidf_vectors
from termsieve.models.linear import LinearModels, for_single_model
from termsieve.operators.corpus import Corpus
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.ranking import top_k_per_group
from termsieve.session import checkpoint, create_empty_df

CLUSTER_SCHEMA = (
    "review_id bigint, category string, cluster_no int, squared_distance double"
)

_CANDIDATES_PER_CLUSTER = 32
_TRIALS_PER_SEED = 16

# Select the best initialization once an iteration lowers the best cost by less than this fraction.
_MIN_IMPROVEMENT = 0.005


def cluster_reviews(
    corpus: Corpus,
    dictionary: Dictionary,
    max_unsettled: float = 0.04,
    n_init: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each review's ``cluster_no`` and its ``squared_distance`` to that cluster's centroid.

    Reviews without dictionary terms are excluded. The categories of the remaining reviews are only
    counted, to cap the number of clusters. ``n_init`` seeded runs share their passes over the
    vectors, and the best continues until the fraction of reviews closer to another centroid is at
    most ``max_unsettled``. The dictionary must have been selected from ``corpus``.
    """
    if dictionary.size == 0:
        return create_empty_df(corpus.reviews.sparkSession, CLUSTER_SCHEMA)
    vectors = checkpoint(
        build_tfidf_vectors(corpus, dictionary, "review_id", "category")
    )
    vectors = vectors.where(F.size("indices") > 0)
    n_clusters = vectors.select("category").distinct().count()

    model_no = F.explode(F.lit(list(range(n_init)))).alias("model_no")
    centroids = _select_best_initialization(
        vectors.select(model_no, "indices", "values"), n_clusters, dictionary, seed
    )
    while True:
        assignments = _assign_clusters(for_single_model(vectors), centroids)
        centroids = LinearModels(
            _compute_centroid_coefficients(assignments), dictionary.size
        )
        distances = checkpoint(_with_centroid_distances(assignments, centroids))
        if distances.agg(F.avg("unsettled")).first()[0] <= max_unsettled:
            return distances.drop("unsettled")


def _select_best_initialization(
    vectors: DataFrame, n_clusters: int, dictionary: Dictionary, seed: int
) -> LinearModels:
    """Iterate until the cost plateaus and return the best run's centroids as a single model."""

    def init_centroids(candidates: pa.Table) -> pa.Table:
        return _init_kmeans_plus_plus(
            candidates.sort_by("rank").drop_columns("rank"), n_clusters, seed
        )

    # Round so that plan-dependent floating-point error does not affect candidate sampling.
    rounded = vectors.withColumn("values", F.col("values").cast("array<float>"))
    sample_key = F.xxhash64(F.lit(seed), *rounded.columns)
    candidates = top_k_per_group(
        rounded.distinct(),
        ["model_no"],
        [sample_key],
        _CANDIDATES_PER_CLUSTER * n_clusters,
    )
    schema = StructType([*rounded.schema, StructField("cluster_no", LongType())])
    initial_centroids = candidates.groupBy("model_no").applyInArrow(
        init_centroids, schema
    )

    centroids = LinearModels(
        _compute_centroid_coefficients(initial_centroids), dictionary.size
    )
    prev_cost = math.inf
    while True:
        centroids = LinearModels(
            _compute_centroid_coefficients(_assign_clusters(vectors, centroids)),
            dictionary.size,
        )
        cost, best_model_no = _find_lowest_cost_model(centroids)
        if cost >= (1 - _MIN_IMPROVEMENT) * prev_cost:
            coefficients = centroids.coefficients.rows.where(
                F.col("model_no") == best_model_no
            )
            return LinearModels(
                for_single_model(coefficients), dictionary.size, is_stored=True
            )
        prev_cost = cost


def _init_kmeans_plus_plus(
    candidates: pa.Table, n_clusters: int, seed: int
) -> pa.Table:
    """Select one run's initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng([seed, candidates["model_no"][0].as_py()])
    indices, values = (
        candidates[name].combine_chunks() for name in ("indices", "values")
    )
    row_indices = indices.value_parent_indices().to_numpy()
    weights = values.flatten().to_numpy()
    term_indices = np.unique(indices.flatten(), return_inverse=True)[1]

    def compute_squared_distances(row_index: int) -> np.ndarray:
        dense = np.bincount(term_indices, weights * (row_indices == row_index))
        return np.maximum(
            2 - 2 * np.bincount(row_indices, dense[term_indices] * weights), 0
        ).round(5)

    selected = []
    min_distances = np.full(len(candidates), 2.0)
    while len(selected) < n_clusters and min_distances.any():
        trials = rng.choice(
            len(min_distances), _TRIALS_PER_SEED, p=min_distances / min_distances.sum()
        )
        trial_distances = np.minimum(
            min_distances,
            [compute_squared_distances(row_index) for row_index in trials],
        )
        best_trial = trial_distances.sum(axis=1).argmin()
        selected.append(trials[best_trial])
        min_distances = trial_distances[best_trial]
    return candidates.take(selected).append_column(
        "cluster_no", pa.array(range(len(selected)))
    )


def _assign_clusters(vectors: DataFrame, centroids: LinearModels) -> DataFrame:
    scored = centroids.predict(vectors)
    return scored.select(
        *vectors.columns, F.col("prediction.label").alias("cluster_no")
    )


def _find_lowest_cost_model(centroids: LinearModels) -> tuple[float, int]:
    """Return ``(cost, model_no)`` for the model with the lowest within-cluster sum of squares."""
    cost = F.greatest(
        F.round(F.sum(F.col("size") * (1 + F.col("weight"))), 6), F.lit(0.0)
    )
    clusters = centroids.coefficients.rows.where(F.col("term_index").isNull())
    costs = clusters.groupBy("model_no").agg(cost.alias("cost"))
    return min((row.cost, row.model_no) for row in costs.collect())


def _with_centroid_distances(
    assignments: DataFrame, centroids: LinearModels
) -> DataFrame:
    """Compute each review's ``squared_distance``; ``unsettled`` is 1 if another centroid is closer."""
    model_per_cluster = centroids.coefficients.rows.withColumn(
        "model_no", F.col("label")
    )
    assigned_centroids = LinearModels(
        model_per_cluster, centroids.n_terms, is_stored=True
    )
    scored = centroids.predict(assignments, "nearest").withColumn(
        "model_no", F.col("cluster_no")
    )
    return assigned_centroids.predict(scored, "own").select(
        "review_id",
        "category",
        "cluster_no",
        F.greatest(1 - F.col("own.score"), F.lit(0.0)).alias("squared_distance"),
        (F.col("nearest.label") != F.col("cluster_no")).cast("int").alias("unsettled"),
    )


def _compute_centroid_coefficients(vectors: DataFrame) -> DataFrame:
    """Compute each cluster's weights (``2 * centroid``), bias (``-|centroid|^2``) and ``size``."""
    # The appended 1.0 has a null index; its sum is the cluster size.
    entries = F.arrays_zip(
        "indices", F.array_append(F.col("values").cast("array<double>"), 1.0)
    )
    sums = (
        vectors.select("model_no", F.col("cluster_no").cast("int"), F.inline(entries))
        .toDF("model_no", "label", "term_index", "value")
        .groupBy("model_no", "label", "term_index")
        .agg(F.sum("value").alias("total"))
    )
    is_term = F.col("term_index").isNotNull()
    cluster_window = Window.partitionBy("model_no", "label")
    mean = F.when(is_term, F.col("total") / F.col("size"))
    return (
        sums.withColumn(
            "size", F.max(F.when(~is_term, F.col("total"))).over(cluster_window)
        )
        .withColumn(
            "weight", F.coalesce(2 * mean, -F.sum(mean * mean).over(cluster_window))
        )
        .withColumn("slope", F.lit(0.0))
    )
