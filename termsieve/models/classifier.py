"""Save, load and apply a trained category classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.text import UNKNOWN_CATEGORY
from termsieve.models.features import (
    load_with_dictionary,
    build_presence_vectors,
    save_with_dictionary,
)
from termsieve.models.linear import COEFFICIENT_SCHEMA, LinearModels, for_single_model
from termsieve.operators.corpus import Corpus
from termsieve.operators.dictionary import Dictionary

_COEFFICIENTS_TABLE = "coefficients"


def is_labelled() -> Column:
    """Return a predicate matching reviews with a known, non-empty category."""
    return ~F.col("category").isin(UNKNOWN_CATEGORY, "")


@dataclass(frozen=True)
class Classifier:
    """A dictionary and a linear model over its terms. Predicts null if the dictionary is empty."""

    dictionary: Dictionary
    model: LinearModels

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the classifier most recently saved to ``path``."""
        coefficients, dictionary = load_with_dictionary(
            spark, path, _COEFFICIENTS_TABLE, COEFFICIENT_SCHEMA
        )
        return cls(
            dictionary, LinearModels(coefficients, dictionary.size, is_stored=True)
        )

    def save(self, path: str) -> None:
        """Save the dictionary and the coefficients as tables under ``path``."""
        coefficients = self.model.coefficients.rows
        save_with_dictionary(
            coefficients, self.dictionary, path, _COEFFICIENTS_TABLE, COEFFICIENT_SCHEMA
        )

    def classify(self, corpus: Corpus, *columns: str) -> DataFrame:
        """Return ``columns``, the ``predicted`` category, its ``probability`` and ``n_known``.

        ``n_known`` is the number of dictionary terms in the review.
        """
        vectors = for_single_model(
            build_presence_vectors(corpus, self.dictionary, *columns)
        )
        return self.model.predict(vectors).select(
            *columns,
            F.col("prediction.label").alias("predicted"),
            "prediction.probability",
            F.size("indices").alias("n_known"),
        )
