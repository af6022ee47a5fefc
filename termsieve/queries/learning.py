"""Dictionary-based ML queries: features, classification, evaluation, clustering and topics."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.text import join_words
from termsieve.models import (
    clusters,
    evaluation,
    features,
    logistic,
    naive_bayes,
    topics,
)
from termsieve.models.classifier import is_labelled
from termsieve.queries.inputs import load_corpus_and_dictionary, load_review_corpus
from termsieve.queries.sql_parts import (
    CORPUS,
    FULL_MODEL,
    IS_LABELLED,
    NAIVE_BAYES,
    SELECTION,
    prediction_ctes,
    selection_ctes,
)
from termsieve.session import new_scratch_path

# Reviews that arrived on or after this date are held out for testing.
FIRST_TEST_DAY = datetime.date(2024, 1, 1)


def review_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each review as a vector of dictionary term indices, along with the dictionary."""
    corpus, dictionary = load_corpus_and_dictionary(spark, data_dir)
    vectors = features.export_vectors(
        corpus, dictionary, new_scratch_path(spark, "vectors")
    )
    indices_str = join_words(F.col("indices").cast("array<string>"))
    return vectors.withColumns({"indices": indices_str, "n_present": F.size("indices")})


REVIEW_FEATURE_VECTORS_SQL = f"""WITH {SELECTION}
SELECT review_id, category, (SELECT count(*) FROM dictionary)::INTEGER AS n_features,
    coalesce(string_agg(term_index, ' ' ORDER BY term_index), '') AS indices,
    count(term_index)::INTEGER AS n_present
FROM corpus
LEFT JOIN (SELECT review_id, term_index FROM uses JOIN dictionary USING (term)) USING (review_id)
GROUP BY review_id, category"""


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each review's dictionary terms."""
    return features.build_tfidf_rows(*load_corpus_and_dictionary(spark, data_dir))


REVIEW_TFIDF_SQL = f"""WITH {SELECTION},
weighted AS (
    SELECT review_id, term, count(*) AS tf, tf * (1 + ln(n_docs / n_t)) AS raw
    FROM (SELECT review_id, unnest(tokens) AS term FROM corpus) JOIN dictionary USING (term)
    GROUP BY review_id, term, n_docs, n_t
)
SELECT review_id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
FROM weighted"""


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes classifier on labelled reviews, save it and return its parameters."""
    classifier = naive_bayes.fit_naive_bayes(load_review_corpus(spark, data_dir))
    classifier.save(new_scratch_path(spark, "model"))
    return naive_bayes.naive_bayes_parameters(classifier)


NAIVE_BAYES_MODEL_SQL = f"""WITH {FULL_MODEL}
SELECT category, term, log_prior, log_likelihood FROM model"""


def classify_unlabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each unlabelled review."""
    corpus = load_review_corpus(spark, data_dir)
    return naive_bayes.fit_naive_bayes(corpus).classify(
        corpus.where(~is_labelled()), "review_id"
    )


_UNLABELLED = f"""
SELECT 0 AS part, review_id AS id, category, terms FROM corpus WHERE NOT {IS_LABELLED}"""

CLASSIFY_UNLABELLED_REVIEWS_SQL = f"""WITH {FULL_MODEL}, {prediction_ctes(_UNLABELLED)}
SELECT id AS review_id, predicted, probability, n_known FROM predictions"""


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate classification on a temporal holdout set excluded from term selection."""
    return evaluation.evaluate_temporal_holdout(
        load_review_corpus(spark, data_dir), FIRST_TEST_DAY
    )


HOLDOUT_EVALUATION_SQL = f"""WITH {CORPUS},
labelled AS (
    SELECT 0 AS part, review_id AS id, category, terms, arrived_at < '{FIRST_TEST_DAY}' AS trains
    FROM corpus WHERE {IS_LABELLED}
),
{selection_ctes("FROM labelled WHERE trains")}, {NAIVE_BAYES},
{prediction_ctes("FROM labelled WHERE NOT trains")},
names(name) AS (SELECT category FROM predictions UNION SELECT predicted FROM predictions)
SELECT name AS category, count(*) FILTER (p.category = name) AS n_true,
    count(*) FILTER (predicted = name) AS n_predicted,
    count(*) FILTER (p.category = name AND predicted = name) AS n_correct,
    n_correct / nullif(n_predicted, 0) AS precision_score,
    n_correct / nullif(n_true, 0) AS recall_score,
    2 * n_correct / (n_true + n_predicted) AS f1_score
FROM names JOIN predictions AS p ON name IN (p.category, predicted) GROUP BY name"""


def tune_selection_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the number of terms per category by three-fold cross-validated accuracy."""
    return evaluation.cross_validate_sizes(load_review_corpus(spark, data_dir))


TUNE_SELECTION_SIZE_SQL = f"""WITH {CORPUS},
choices(k) AS (VALUES (10), (25), (75), (200)),
labelled AS (
    SELECT [k, fold] AS part, review_id AS id, category, terms, (id % 3 + 3) % 3 <> fold AS trains
    FROM corpus, choices, range(3) AS folds(fold) WHERE {IS_LABELLED}
),
{selection_ctes("FROM labelled WHERE trains", k="part[1]")}, {NAIVE_BAYES},
{prediction_ctes("FROM labelled WHERE NOT trains")}
SELECT k, count(id) AS n_tested, count(*) FILTER (predicted = category) AS n_correct,
    n_correct / nullif(n_tested, 0) AS accuracy,
    row_number() OVER (ORDER BY n_correct DESC, k) = 1 AS is_best
FROM choices LEFT JOIN predictions ON k = part[1] GROUP BY k"""


def logistic_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a multinomial logistic regression model, then classify the holdout reviews."""
    labelled = load_review_corpus(spark, data_dir).where(is_labelled())
    train, test = evaluation.split_by_arrival(labelled, FIRST_TEST_DAY)
    classifier = logistic.fit_logistic(train)
    classifier.save(new_scratch_path(spark, "model"))
    return classifier.classify(test, "review_id", "category").drop("n_known")


def rating_polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a positive/negative rating classifier, then score the holdout reviews."""
    labelled = logistic.label_by_polarity(load_review_corpus(spark, data_dir))
    train, test = evaluation.split_by_arrival(labelled, FIRST_TEST_DAY)
    classifier = logistic.fit_logistic(train)
    classifier.save(new_scratch_path(spark, "model"))
    scores = logistic.score_polarity(classifier, test, "review_id", "category")
    return scores.withColumnRenamed("category", "polarity")


def review_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the reviews by their dictionary terms, for comparison with the categories."""
    return clusters.cluster_reviews(*load_corpus_and_dictionary(spark, data_dir))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics over the dictionary and return their top terms and per-category weights."""
    return topics.fit_topic_model(*load_corpus_and_dictionary(spark, data_dir))
