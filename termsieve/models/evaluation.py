"""Evaluate feature selection by classification performance on held-out reviews."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsieve.models.classifier import is_labelled
from termsieve.models.features import build_presence_vectors
from termsieve.models.linear import LinearModels
from termsieve.models.naive_bayes import fit_coefficients, fit_naive_bayes
from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import count_subsets
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.joins import SideTable
from termsieve.operators.selection import SELECTION_SIZES, select_terms
from termsieve.session import checkpoint


def split_by_arrival(
    corpus: Corpus, test_start_date: datetime.date
) -> tuple[Corpus, Corpus]:
    """Split reviews into a training set (arrived before ``test_start_date``) and a test set."""
    is_train = F.col("arrived_at") < F.lit(test_start_date.isoformat()).cast("date")
    return corpus.where(is_train), corpus.where(~is_train)


def compute_category_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each label in ``category`` or ``predicted``.

    Null predictions count as incorrect.
    """
    confusion = predictions.groupBy("category", "predicted").count()
    n_correct = F.when(
        F.col("category") == F.col("predicted"), F.col("count")
    ).otherwise(0)
    names = ["category", "n_true", "n_predicted", "n_correct"]

    def build_count_struct(*values: Column) -> Column:
        return F.struct(
            *(value.alias(name) for name, value in zip(names, values, strict=True))
        )

    count, zero = F.col("count"), F.lit(0)
    count_structs = F.array(
        build_count_struct(F.col("category"), count, zero, n_correct),
        build_count_struct(F.col("predicted"), zero, count, zero),
    )
    return (
        confusion.select(F.inline(count_structs))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(*(F.sum(name).alias(name) for name in names[1:]))
        .withColumn("precision_score", F.try_divide("n_correct", "n_predicted"))
        .withColumn("recall_score", F.try_divide("n_correct", "n_true"))
        .withColumn(
            "f1_score",
            2 * F.col("n_correct") / (F.col("n_true") + F.col("n_predicted")),
        )
    )


def evaluate_temporal_holdout(
    corpus: Corpus, test_start_date: datetime.date
) -> DataFrame:
    """Return per-category metrics for naive Bayes on a temporal holdout set.

    Feature selection and fitting use only the reviews that arrived before ``test_start_date``.
    """
    train, test = split_by_arrival(corpus.where(is_labelled()), test_start_date)
    return compute_category_metrics(fit_naive_bayes(train).classify(test, "category"))


def cross_validate_sizes(
    corpus: Corpus, sizes: Sequence[int] = SELECTION_SIZES, n_folds: int = 3
) -> DataFrame:
    """Return cross-validated naive Bayes ``accuracy`` for each ``k`` (terms per category).

    A review's fold is its ``review_id`` modulo ``n_folds``. One model is fitted per fold and size,
    but the texts are scanned only twice: once to count terms for all models and once to test them.
    """
    corpus = corpus.where(is_labelled()).with_columns(
        fold=F.pmod("review_id", n_folds).cast("int")
    )
    train_filters = {fold: F.col("fold") != fold for fold in range(n_folds)}
    counts = count_subsets(corpus, "fold", train_filters).stored()
    selection = checkpoint(
        select_terms(counts, max(sizes)).select("fold", "term", "rank")
    )
    dictionary = Dictionary.of_selection(selection)

    def explode_by_size(df: DataFrame) -> DataFrame:
        exploded_df = df.select(
            "*", F.posexplode(F.lit(list(sizes))).alias("size_no", "k")
        )
        return exploded_df.withColumn(
            "model_no", F.col("size_no") * n_folds + F.col("fold")
        )

    best_ranks = selection.groupBy("fold", "term").agg(F.min("rank").alias("rank"))
    model_terms = SideTable(
        explode_by_size(
            best_ranks.join(dictionary.terms.for_join("term", "term_index"), "term")
        )
        .where(F.col("rank") <= F.col("k"))
        .select("fold", "term", "model_no", "term_index")
    )
    pair_counts = counts.pairs.join(model_terms.for_join(), ["fold", "term"])
    coefficients = fit_coefficients(pair_counts, explode_by_size(counts.label_totals()))

    vectors = explode_by_size(
        build_presence_vectors(corpus, dictionary, "fold", "category")
    )
    results = (
        LinearModels(coefficients, dictionary.size)
        .predict(vectors)
        .groupBy("k")
        .agg(
            F.count("*").alias("n_tested"),
            F.count_if(F.col("prediction.label") == F.col("category")).alias(
                "n_correct"
            ),
        )
    )
    all_sizes = results.sparkSession.range(1).select(
        F.explode(F.lit(list(sizes))).alias("k")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("n_correct"), "k"))
    return (
        all_sizes.join(results, "k", "left")
        .fillna(0)
        .withColumns(
            {"accuracy": F.try_divide("n_correct", "n_tested"), "is_best": rank == 1}
        )
    )
