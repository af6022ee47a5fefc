"""Tests for vector and model persistence, and for model quality on held-out reviews."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from termsieve import Dictionary, count_terms, select_terms
from termsieve.models import clusters, features, topics
from termsieve.models.classifier import Classifier
from termsieve.models.descent import minimize
from termsieve.models.linear import COEFFICIENT_SCHEMA, LinearModels
from termsieve.models.logistic import fit_logistic
from termsieve.models.naive_bayes import fit_naive_bayes
from termsieve.operators.joins import MEMORY_LIMIT_SETTING
from termsieve.queries import learning
from tests.brute_force import ReferenceModel, tokenize_text
from tests.builders import make_corpus, make_df
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tests.failures import Stopped, stop_before_finishing

PET_REVIEWS = [
    ("cat", "purr purr whiskers"),
    ("cat", "purr"),
    ("dog", "bark"),
    ("dog", "bark whiskers"),
]


def is_test_review(review: dict) -> bool:
    return review["arrived_at"] >= datetime(2024, 1, 1)


def test_linear_models_break_ties_and_avoid_overflow(spark, either_path):
    coefficients = [
        (0, "b", None, 1e-12, -1.0),
        (0, "a", None, 0.0, -1.0),
        (0, "b", 0, math.log(3), None),
        (1, "c", None, 0.5, 0.0),
    ]
    models = LinearModels(make_df(spark, coefficients, COEFFICIENT_SCHEMA), n_terms=2)
    vectors = [
        ("tie", 0, [], []),
        ("unknown term", 0, [1], [1.0]),
        ("known term", 0, [0, 1], [1.0, 1.0]),
        ("very long", 0, [0], [1e5]),
        ("other model", 1, [0], [1.0]),
        ("no model", 2, [0], [1.0]),
    ]
    schema = "name string, model_no int, indices array<int>, values array<double>"
    assert_rows_equal(
        models.predict(make_df(spark, vectors, schema)).select("name", "prediction.*"),
        [
            ("tie", "a", 0.0, 0.5),
            ("unknown term", "a", 0.0, 0.5),
            ("known term", "b", math.log(3) - 1, 0.75),
            ("very long", "b", 1e5 * (math.log(3) - 1), 1.0),
            ("other model", "c", 0.5, 1.0),
            ("no model", None, None, None),
        ],
    )


def test_vectors_are_stored_with_their_dictionary(spark, tmp_path):
    corpus = make_corpus(spark, [*PET_REVIEWS, ("dog", None)])
    dictionary = Dictionary.of_selection(select_terms(count_terms(corpus)))
    features.export_vectors(corpus, dictionary, str(tmp_path))
    vectors_df, loaded_dictionary = features.load_vectors(spark, str(tmp_path))
    assert_rows_equal(
        loaded_dictionary.terms.rows, [("bark", 0), ("purr", 1), ("whiskers", 2)]
    )
    assert_rows_equal(
        vectors_df.select("review_id", "indices"),
        enumerate([[1, 2], [1], [0], [0, 2], []]),
    )


@pytest.mark.parametrize("fit", [fit_naive_bayes, fit_logistic])
def test_saved_classifier_predictions_are_unchanged_after_failed_overwrite(
    spark, tmp_path, fit
):
    classifier = fit(make_corpus(spark, [*PET_REVIEWS, (None, "bark"), ("", "bark")]))
    classifier.save(str(tmp_path))
    with stop_before_finishing("coefficients"), pytest.raises(Stopped):
        fit_naive_bayes(make_corpus(spark, [("x", "aa"), ("y", "bb")])).save(
            str(tmp_path)
        )

    test_corpus = make_corpus(spark, [(None, "PURR!"), ("cat", "bark bark")])
    predictions = collect_sorted_rows(classifier.classify(test_corpus, "review_id"))
    assert [row[1] for row in predictions] == ["cat", "dog"]
    assert_rows_equal(
        Classifier.load(spark, str(tmp_path)).classify(test_corpus, "review_id"),
        predictions,
    )


def test_logistic_regression_converges_without_broadcast(spark, nothing_is_small):
    classifier = fit_logistic(
        make_corpus(spark, [("A", "aa"), ("B", "bb")] * 4), tolerance=1e-9
    )
    ((predicted, probability),) = collect_sorted_rows(
        classifier.classify(make_corpus(spark, [(None, "aa")])).select(
            "predicted", "probability"
        )
    )
    # At the optimum, a weight's regularization gradient cancels its four reviews' loss gradient.
    weight = math.log(probability / (1 - probability))
    assert predicted == "A" and weight == pytest.approx(4 * (1 - probability), abs=1e-3)


def test_logistic_regression_scales_to_hundreds_of_categories(spark):
    words = map("".join, product("abcdefghijklmn", repeat=4))
    reviews = [(f"c{i}", " ".join(next(words) for _ in range(75))) for i in range(400)]
    corpus = make_corpus(spark, reviews)
    classifier = fit_logistic(corpus)
    assert classifier.dictionary.size == 30_000
    predictions_df = classifier.classify(corpus, "category").select(
        "category", "predicted"
    )
    assert_rows_equal(predictions_df, [(category, category) for category, _ in reviews])


def test_minimize_converges_to_constrained_optimum():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 20))
    target = rng.normal(size=60)

    def objective(weights):
        residuals = matrix @ weights - target
        return residuals @ residuals, 2 * residuals @ matrix

    solution = minimize(objective, np.zeros(20), np.zeros(20), np.ones(20), 1e-13)
    _, gradient = objective(solution)
    assert 0 < np.count_nonzero(solution) < 20 and (solution >= 0).all()
    assert (gradient > -1e-3).all() and (abs(gradient[solution > 0]) < 1e-3).all()


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_logistic_classifier_accuracy_is_comparable_to_naive_bayes(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    _, metrics = run_sql(learning.HOLDOUT_EVALUATION_SQL, data_dir)
    n_tested, n_correct = (sum(row[column] for row in metrics) for column in (1, 3))
    rows = learning.logistic_category_classifier(spark, data_dir).collect()
    assert len({row.review_id for row in rows}) == len(rows) == n_tested
    assert all(0 < row.probability <= 1 for row in rows)
    assert (
        sum(row.predicted == row.category for row in rows) >= n_correct - 0.1 * n_tested
    )


def area_under_curve(labelled_scores: list[tuple[str, float]]) -> float:
    positives, negatives = (
        np.array([s for p, s in labelled_scores if p == label])
        for label in ("positive", "negative")
    )
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives)) + 1) / 2)


def test_polarity_classifier_auc_is_comparable_to_term_count_baseline(
    spark, sample_dir, sample_model
):
    rated_reviews = [
        {**review, "category": "positive" if review["rating"] > 3 else "negative"}
        for review in sample_model.reviews
        if review["rating"] in (1, 2, 4, 5)
    ]
    test_set = list(filter(is_test_review, rated_reviews))
    model = ReferenceModel(
        [review for review in rated_reviews if not is_test_review(review)]
    )
    term_polarity = {
        t: np.sign(
            model.n * model.n_tc["positive", t] - model.n_t[t] * model.n_c["positive"]
        )
        for t in model.dictionary
    }
    baseline_scores = [
        (r["category"], sum(term_polarity.get(term, 0) for term in r["terms"]))
        for r in test_set
    ]

    rows = collect_sorted_rows(learning.rating_polarity_classifier(spark, sample_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (r["review_id"], r["category"]) for r in test_set
    )
    assert (
        area_under_curve([row[1:] for row in rows])
        >= area_under_curve(baseline_scores) - 0.05
    )


def test_classifiers_handle_empty_dictionary(spark, one_category_dir):
    categories_df = learning.logistic_category_classifier(spark, one_category_dir)
    polarities_df = learning.rating_polarity_classifier(spark, one_category_dir)
    assert_rows_equal(
        categories_df, [(review_id, "Books", None, None) for review_id in range(20)]
    )
    assert_rows_equal(
        polarities_df, [(review_id, "positive", 0.0) for review_id in range(20)]
    )


@pytest.mark.parametrize("name", ["odd", "sample"])
def test_clusters_converge_with_inertia_at_most_category_baseline(spark, request, name):
    model = request.getfixturevalue(f"{name}_model")
    term_index = {term: i for i, term in enumerate(model.dictionary)}
    vectors = defaultdict(lambda: np.zeros(len(term_index)))
    for review in model.reviews:
        for token in filter(
            term_index.__contains__, tokenize_text(review["review_text"])
        ):
            vectors[review["review_id"]][term_index[token]] += 1 + math.log(
                model.n / model.n_t[token]
            )

    result = learning.review_clusters(
        spark, request.getfixturevalue(f"{name}_dir")
    ).toPandas()
    assert sorted(result.review_id) == sorted(vectors)
    assert result.cluster_no.between(0, result.category.nunique() - 1).all()
    points = np.array(
        [vectors[key] / np.linalg.norm(vectors[key]) for key in result.review_id]
    )

    def compute_centroid_distances(labels):
        """Return each point's squared distances to its assigned and nearest centroids."""
        unique_labels, assignments = np.unique(labels, return_inverse=True)
        centroids = [
            points[assignments == group].mean(axis=0)
            for group in range(len(unique_labels))
        ]
        distances = np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        return distances[assignments, np.arange(len(points))], distances.min(axis=0)

    assigned_distances, nearest_distances = compute_centroid_distances(
        result.cluster_no
    )
    np.testing.assert_allclose(result.squared_distance, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.95
    assert (
        assigned_distances.sum() <= compute_centroid_distances(result.category)[0].sum()
    )


def run_clustering(corpus) -> list[tuple]:
    dictionary = Dictionary.of_selection(select_terms(count_terms(corpus)))
    return collect_sorted_rows(
        clusters.cluster_reviews(corpus, dictionary, max_unsettled=0)
    )


def test_clusters_are_independent_of_labels_and_memory_limit(spark, configure):
    rng = random.Random(2)
    vocabularies = [["aa", "bb", "cc"], ["cc", "dd", "ee"], ["ff", "gg"]]
    texts = [" ".join(rng.choices(vocabulary, k=6)) for vocabulary in vocabularies * 6]
    baseline = run_clustering(make_corpus(spark, zip("ABC" * 6, texts, strict=True)))
    configure(MEMORY_LIMIT_SETTING, 0)
    mislabelled = run_clustering(
        make_corpus(spark, zip(sorted("ABC" * 6), texts, strict=True))
    )
    assert [row[2] for row in mislabelled] == [row[2] for row in baseline]
    assert [row[3] for row in mislabelled] == pytest.approx(
        [row[3] for row in baseline]
    )


def test_clustering_recovers_all_well_separated_groups(spark):
    reviews = [(category, category * 2) for category in "abcdefghijkl"] + [
        ("a", "aa")
    ] * 200
    rows = run_clustering(make_corpus(spark, reviews))
    assert len({row[1:3] for row in rows}) == len({row[2] for row in rows}) == 12


def test_single_category_with_terms_yields_one_cluster(spark):
    rows = run_clustering(make_corpus(spark, [("A", "aa"), ("A", "bb"), ("B", None)]))
    assert rows == [(0, "A", 0, 0.5), (1, "A", 0, 0.5)]


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(1)
    true_topics = {
        "sea": ["wave", "sail", "tide", "mast"],
        "farm": ["barn", "plough", "hay", "goat"],
    }
    reviews = [
        (name, " ".join(rng.choices(true_topics[name], k=12)))
        for name in [*true_topics] * 150
    ]
    corpus = make_corpus(spark, [*reviews, ("sea", None)])
    dictionary = Dictionary.of_selection(select_terms(count_terms(corpus)))
    rows = topics.fit_topic_model(corpus, dictionary, n_topics=2, n_leading=4).collect()
    dominant_topics = {
        row.category: set(row.leading_terms.split()) for row in rows if row.weight > 0.8
    }
    assert dominant_topics == {name: set(words) for name, words in true_topics.items()}


def test_topics_are_independent_of_partitioning_and_memory_limit(
    spark, configure, request
):
    rng = random.Random(2)
    words = "wave sail tide mast barn plough hay goat".split()
    reviews = [
        (f"c{n % 3}", " ".join(rng.choices(words[n % 3 :], k=6))) for n in range(90)
    ]
    corpus = make_corpus(spark, reviews)

    def fit_topic_weights() -> dict:
        dictionary = Dictionary.of_selection(select_terms(count_terms(corpus)))
        rows = topics.fit_topic_model(
            corpus, dictionary, n_topics=3, n_leading=2
        ).collect()
        return {
            (row.topic_no, row.leading_terms, row.category): row.weight for row in rows
        }

    baseline = fit_topic_weights()
    request.getfixturevalue("nothing_is_small")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert len(baseline) == 9 and fit_topic_weights() == pytest.approx(baseline)


def test_mllib_vectors_match_across_dictionary_lookup_strategies(spark, either_path):
    corpus = make_corpus(spark, [*PET_REVIEWS, ("dog", None)])
    dictionary = Dictionary.of_selection(select_terms(count_terms(corpus)))
    rows = dictionary.vectorize(
        corpus.tokens().select("review_id", "tokens"), "tokens"
    ).collect()
    vectors = [row.features.toArray().tolist() for row in sorted(rows)]
    assert vectors == [[0, 2, 1], [0, 1, 0], [1, 0, 0], [1, 0, 1], [0, 0, 0]]


def test_topic_weights_sum_to_one_in_each_category(spark, odd_dir, odd_model):
    rows = learning.review_topics(spark, odd_dir).collect()
    totals = Counter()
    for row in rows:
        totals[row.category] += row.weight
        assert set(row.leading_terms.split()) <= set(odd_model.dictionary)
    assert len(rows) == 10 * len(totals) > 0
    assert list(totals.values()) == pytest.approx([1] * len(totals))
