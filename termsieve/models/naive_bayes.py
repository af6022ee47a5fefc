"""A naive Bayes category classifier on term presence features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.models.classifier import Classifier, is_labelled
from termsieve.models.linear import LinearModels, for_single_model
from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import count_terms
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.joins import cross_join_summaries
from termsieve.operators.selection import TERMS_PER_CATEGORY, select_terms
from termsieve.session import checkpoint


def fit_naive_bayes(corpus: Corpus, k: int = TERMS_PER_CATEGORY) -> Classifier:
    """Select ``k`` terms per category and fit naive Bayes on the labelled reviews.

    Term counts are computed once and reused for both steps.
    """
    counts = count_terms(corpus.where(is_labelled())).stored()
    dictionary = Dictionary.of_selection(select_terms(counts, k))
    pair_counts = counts.pairs.join(
        dictionary.terms.for_join("term", "term_index"), "term"
    )
    coefficients = fit_coefficients(
        *map(for_single_model, (pair_counts, counts.label_totals()))
    )
    return Classifier(dictionary, LinearModels(coefficients, dictionary.size))


def naive_bayes_parameters(classifier: Classifier) -> DataFrame:
    """Return ``log_prior`` and ``log_likelihood`` per ``category`` and dictionary ``term``."""
    model = classifier.model
    all_pairs = cross_join_summaries(model.label_rows(), classifier.dictionary.terms)
    return all_pairs.join(
        model.term_rows(), ["model_no", "label", "term_index"], "left"
    ).select(
        F.col("label").alias("category"),
        "term",
        F.col("bias").alias("log_prior"),
        (F.col("slope") + F.coalesce("weight", F.lit(0.0))).alias("log_likelihood"),
    )


def fit_coefficients(pair_counts: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Compute ``LinearModels`` coefficients with add-one (Laplace) smoothing per ``model_no``.

    ``pair_counts`` has ``category``, ``term_index`` and ``n_tc`` for the terms in each model's
    dictionary, and ``label_counts`` has ``category``, ``n_c`` and ``n_docs``. A term's log
    likelihood is split into ``slope``, the log likelihood of an unseen term, and an additional
    ``weight`` for observed terms, so unobserved (category, term) pairs need no row.
    """
    label_keys = ["model_no", "category"]
    pair_counts = checkpoint(pair_counts.select(*label_keys, "term_index", "n_tc"))
    vocab_sizes = pair_counts.groupBy("model_no").agg(
        F.count_distinct("term_index").alias("n_terms")
    )
    priors = label_counts.select(
        *label_keys, F.ln(F.col("n_c") / F.col("n_docs")).alias("weight")
    )
    n_occurrences = F.coalesce(F.sum("n_tc"), F.lit(0))
    n_terms = F.max(F.max("n_terms")).over(Window.partitionBy("model_no"))
    label_rows = (
        pair_counts.unionByName(vocab_sizes, allowMissingColumns=True)
        .unionByName(priors, allowMissingColumns=True)
        .groupBy(label_keys)
        .agg(
            F.max("weight").alias("weight"),
            (-F.ln(n_occurrences + n_terms)).alias("slope"),
        )
        # Drop the vocabulary size helper rows and the labels of models with no terms.
        .dropna()
    )
    term_rows = pair_counts.select(
        *label_keys, "term_index", F.log1p("n_tc").alias("weight")
    )
    coefficients = term_rows.unionByName(label_rows, allowMissingColumns=True)
    return coefficients.withColumnRenamed("category", "label")
