"""Predict the highest-scoring label for sparse vectors with a linear model.

Shared by naive Bayes, logistic regression and the cluster assignment step of k-means.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termsieve.operators.joins import SideTable, fits_in_memory, with_row_ids
from termsieve.session import checkpoint

# Labels within this tolerance of the maximum score are tied; ties resolve to the smallest label.
TIE_MARGIN = 1e-9

COEFFICIENT_SCHEMA = (
    "model_no int, label string, term_index int, weight double, slope double"
)

_BYTES_PER_WEIGHT = 8

# Broadcast values must use plain types. _Matrix holds one model's label codes, biases and weights
# (one row per label). _Matrices holds the sorted labels, indexed by code, and models by model_no.
_Matrix = tuple[np.ndarray, np.ndarray, np.ndarray]
_Matrices = tuple[pa.Array, dict[int, _Matrix]]


def for_single_model(rows: DataFrame) -> DataFrame:
    """Add a constant ``model_no``, the join key for a single model's coefficients and vectors."""
    return rows.withColumn("model_no", F.lit(0))


def can_broadcast_model(spark: SparkSession, n_labels: int, n_terms: int) -> bool:
    """Return whether the dense weight matrix is small enough to broadcast."""
    return fits_in_memory(spark, n_labels * n_terms * _BYTES_PER_WEIGHT)


class LinearModels:
    """One or more linear models, keyed by ``model_no``, over ``n_terms`` indexed terms.

    ``coefficients`` has the columns ``model_no``, ``label``, ``term_index``, ``weight`` and
    ``slope``. Each label has one row with a null ``term_index``, whose weight is the label's bias,
    and any number of term rows with non-negative weights. A model's vocabulary consists of the
    terms that have a row for any of its labels. The score of a label is::

        bias + sum(value * (slope + weight) for each in-vocabulary term of the vector)
    """

    def __init__(
        self, coefficients: DataFrame, n_terms: int, *, is_stored: bool = False
    ) -> None:
        n_labels = F.count_if(F.col("term_index").isNull())
        self.coefficients = SideTable(
            coefficients, is_stored=is_stored, n_labels=n_labels
        )
        self.n_terms = n_terms

    def label_rows(self) -> DataFrame:
        """Return the ``bias`` and ``slope`` per ``model_no`` and ``label``."""
        bias_df = self.coefficients.rows.where(F.col("term_index").isNull())
        return bias_df.select(
            "model_no", "label", F.col("weight").alias("bias"), "slope"
        )

    def term_rows(self) -> DataFrame:
        """Return the ``weight`` per ``model_no``, ``label`` and ``term_index``."""
        return self.coefficients.rows.where(F.col("term_index").isNotNull()).drop(
            "slope"
        )

    def predict(self, vectors: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a struct with the predicted ``label``, its ``score`` and its softmax ``probability``.

        ``vectors`` must have ``model_no``, ``indices`` and ``values``. The struct is null if no
        model matches ``model_no``. Models that fit in memory are broadcast as matrices to avoid
        shuffling the vectors; larger models fall back to a join.
        """
        spark = vectors.sparkSession
        n_labels = self.coefficients.summary.n_labels
        if not (
            self.coefficients.is_small
            and can_broadcast_model(spark, n_labels, self.n_terms)
        ):
            return self._predict_by_join(vectors, output_col)

        matrices_bc = self._matrices
        label_type = self.coefficients.rows.schema["label"].dataType
        result_schema = StructType().add("label", label_type).add("score", "double")

        @F.arrow_udf(result_schema.add("probability", "double"))
        def predict_label(
            model_nos: pa.Array, indices: pa.Array, values: pa.Array
        ) -> pa.Array:
            return _predict_batch(
                matrices_bc.value, model_nos.to_numpy(), indices, values
            )

        return vectors.withColumn(
            output_col, predict_label("model_no", "indices", "values")
        )

    @cached_property
    def _matrices(self) -> Broadcast[_Matrices]:
        matrices = _build_weight_matrices(self.coefficients.in_memory(), self.n_terms)
        return self.coefficients.rows.sparkSession.sparkContext.broadcast(matrices)

    def _predict_by_join(self, vectors: DataFrame, output_col: str) -> DataFrame:
        """Predict using joins, scoring only the labels that share a term with each vector.

        All other labels get their baseline score, ``bias + slope * mass``, where ``mass`` is the
        sum of the vector's in-vocabulary values. Baselines are computed once per distinct mass.
        """
        keyed_df = with_row_ids(vectors, "_row")
        entry = F.inline(F.arrays_zip("indices", "values")).alias("term_index", "value")
        entries = keyed_df.select("_row", "model_no", entry)
        masses = checkpoint(self._masses(keyed_df, entries))

        baselines = masses.join(self._best_baselines(masses), ["model_no", "mass"])
        matches = (
            entries.join(self.term_rows(), ["model_no", "term_index"])
            .groupBy("_row", "label")
            .agg(F.sum(F.col("value") * F.col("weight")).alias("gain"))
            .join(masses, "_row")
            .join(self.label_rows(), ["model_no", "label"])
            .select("_row", "label", _baseline_score(), "gain")
        )
        candidates = matches.unionByName(baselines, allowMissingColumns=True).fillna(
            {"gain": 0}
        )
        predictions = _select_best_label(candidates).toDF("_row", output_col)
        return keyed_df.join(predictions, "_row", "left").drop("_row")

    def _masses(self, vectors: DataFrame, entries: DataFrame) -> DataFrame:
        """Sum each vector's in-vocabulary values as ``mass``.

        The mass is set to 0 for models whose slopes are all zero, where it has no effect.
        """
        join_keys = ["model_no", "term_index"]
        slopes = self.label_rows().where(F.col("slope") != 0)
        vocab = (
            self.term_rows()
            .select(join_keys)
            .distinct()
            .join(slopes, "model_no", "left_semi")
        )
        masses = (
            entries.join(vocab, join_keys)
            .groupBy("_row")
            .agg(F.sum("value").alias("mass"))
        )
        return (
            vectors.select("_row", "model_no")
            .join(masses, "_row", "left")
            .fillna({"mass": 0})
        )

    def _best_baselines(self, masses: DataFrame) -> DataFrame:
        """Return the top labels by baseline and the baselines' log-sum-exp, per model and mass."""
        group_keys = ["model_no", "mass"]
        baseline = F.col("baseline")
        max_score = F.col("top")
        window = Window.partitionBy(group_keys)
        return (
            masses.select(group_keys)
            .distinct()
            .join(self.label_rows(), "model_no")
            .select(*group_keys, "label", _baseline_score())
            .withColumn("top", F.max(baseline).over(window))
            .withColumn(
                "log_total",
                max_score + F.ln(F.sum(F.exp(baseline - max_score)).over(window)),
            )
            .where(baseline >= max_score - TIE_MARGIN)
            .groupBy(*group_keys, "baseline", "log_total")
            .agg(F.min("label").alias("label"))
        )


def _baseline_score() -> Column:
    return (F.col("bias") + F.col("slope") * F.col("mass")).alias("baseline")


def _select_best_label(candidates: DataFrame) -> DataFrame:
    """Return the prediction for each ``_row``, scoring labels by ``baseline + gain``."""
    baseline = F.col("baseline")
    score = F.col("score")
    max_score = F.col("top")
    # Softmax denominator: the sum over all baselines, adjusted for labels with matching terms.
    total = F.exp(F.max("log_total") - max_score) + F.sum(
        F.exp(score - max_score) - F.exp(baseline - max_score)
    )
    best = F.min(F.when(score >= max_score - TIE_MARGIN, F.struct("label", "score")))
    return (
        candidates.withColumn("score", baseline + F.col("gain"))
        .withColumn("top", F.max(score).over(Window.partitionBy("_row")))
        .groupBy("_row", "top")
        .agg(best.withField("probability", F.exp(best["score"] - max_score) / total))
        .drop("top")
    )


def _build_weight_matrices(coefficients: pa.Table, n_terms: int) -> _Matrices:
    labels = coefficients["label"].unique().sort()
    encoded = coefficients.append_column(
        "code", pc.index_in(coefficients["label"], labels)
    )
    models = encoded.drop_columns("label").to_pandas().groupby("model_no")
    return labels, {
        model_no: _build_weight_matrix(rows, n_terms) for model_no, rows in models
    }


def _build_weight_matrix(coefficients: pd.DataFrame, n_terms: int) -> _Matrix:
    labels = coefficients[coefficients.term_index.isna()].sort_values("code")
    terms = coefficients.dropna(subset="term_index").astype({"term_index": int})
    weights = np.zeros((len(labels), n_terms))
    weights[:, terms.term_index.unique()] = labels.slope.to_numpy()[:, None]
    weights[np.searchsorted(labels.code, terms.code), terms.term_index] += terms.weight
    return labels.code.to_numpy(), labels.weight.to_numpy(), weights


def _predict_batch(
    matrices: _Matrices,
    model_nos: np.ndarray,
    indices: pa.ListArray,
    values: pa.ListArray,
) -> pa.StructArray:
    labels, models = matrices
    codes = np.full(len(model_nos), -1)
    scores, probabilities = np.zeros((2, len(model_nos)))
    for model_no, matrix in models.items():
        rows = np.flatnonzero(model_nos == model_no)
        predictions = _predict_labels(matrix, indices.take(rows), values.take(rows))
        codes[rows], scores[rows], probabilities[rows] = predictions
    predicted = labels.take(pa.array(codes, mask=codes < 0))
    return pa.StructArray.from_arrays(
        [predicted, scores, probabilities],
        ["label", "score", "probability"],
        mask=predicted.is_null(),
    )


def _predict_labels(
    matrix: _Matrix, indices: pa.ListArray, values: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, biases, weights = matrix
    n_vectors = len(indices)
    vector_ids = indices.value_parent_indices().to_numpy()
    term_indices = indices.flatten().to_numpy()
    term_values = values.flatten().to_numpy()
    sums = [
        np.bincount(vector_ids, row[term_indices] * term_values, n_vectors)
        for row in weights
    ]
    scores = np.stack(sums) + biases[:, None]
    max_scores = scores.max(axis=0)
    best = (scores >= max_scores - TIE_MARGIN).argmax(axis=0)
    score = scores[best, np.arange(n_vectors)]
    return (
        codes[best],
        score,
        np.exp(score - max_scores) / np.exp(scores - max_scores).sum(axis=0),
    )
