"""Compare analyses that cannot be expressed in SQL with brute-force Python implementations."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from termsieve import Dictionary, count_terms, select_terms
from termsieve.analysis import contrasts, correspondence, merge_tree
from termsieve.queries import diagnostics, estimates
from termsieve.queries.scoring import significant_terms
from tests.builders import make_corpus
from tests.comparison import assert_rows_equal, collect_sorted_rows


@pytest.fixture(params=["odd", "sample"])
def data(request):
    """Return a data directory and its brute-force reference model."""
    return [
        request.getfixturevalue(f"{request.param}_{suffix}")
        for suffix in ("dir", "model")
    ]


@pytest.fixture(params=["in memory", "on Spark"])
def either_matrix(request, monkeypatch):
    """Run a test twice: normally, and with the Spark fallback for large category-by-category matrices."""
    if request.param == "on Spark":
        for module in (correspondence, merge_tree):
            monkeypatch.setattr(module, "fits_in_memory", lambda spark, n_bytes: False)


def test_significant_terms(spark, data):
    data_dir, model = data
    p_values = {}
    for (category, term), chi2 in model.scores.items():
        n_t, n_c = model.n_t[term], model.n_c[category]
        if min(n_t, model.n - n_t) * min(n_c, model.n - n_c) >= 5 * model.n:
            p_value = math.erfc(math.sqrt(chi2 / 2))
            p_values[category, term] = p_value if p_value >= 1e-250 else 0.0

    expected, q_value = [], 1.0
    for rank, pair in reversed(
        list(enumerate(sorted(p_values, key=p_values.get), start=1))
    ):
        q_value = min(q_value, p_values[pair] * len(p_values) / rank)
        expected.append(
            (*pair, model.scores[pair], p_values[pair], q_value, q_value <= 0.05)
        )
    assert expected
    assert_rows_equal(significant_terms(spark, data_dir), expected)


def test_greedy_cover(spark, odd_dir, odd_model, either_path):
    expected = []
    for category, candidates in odd_model.selection.items():
        uncovered = [r["terms"] for r in odd_model.reviews if r["category"] == category]
        n_reviews = len(uncovered)
        for step in range(1, 11):
            gains = Counter(term for terms in uncovered for term in terms)
            best_term = max(candidates, key=gains.__getitem__)
            if gains[best_term] == 0:
                break
            uncovered = [terms for terms in uncovered if best_term not in terms]
            n_covered = n_reviews - len(uncovered)
            expected.append(
                (
                    category,
                    step,
                    best_term,
                    gains[best_term],
                    n_covered,
                    n_covered / n_reviews,
                )
            )
    assert_rows_equal(diagnostics.greedy_cover_terms(spark, odd_dir), expected)


def test_low_redundancy_terms(spark, data):
    data_dir, model = data
    term_index = {term: i for i, term in enumerate(model.dictionary)}
    presence = np.zeros((len(term_index), model.n))
    for column, review in enumerate(model.reviews):
        presence[
            [term_index[term] for term in review["terms"] if term in term_index], column
        ] = 1
    abs_correlation = np.abs(np.corrcoef(presence))

    expected = []
    for category, candidates in model.selection.items():
        selected = []
        while len(selected) < min(15, len(candidates)):
            scored_candidates = [
                (
                    term,
                    math.sqrt(model.scores[category, term] / model.n),
                    (
                        float(abs_correlation[term_index[term], selected].mean())
                        if selected
                        else 0.0
                    ),
                )
                for term in candidates
                if term_index[term] not in selected
            ]
            best = max(
                scored_candidates,
                key=lambda candidate: round(candidate[1] - candidate[2], 9),
            )
            selected.append(term_index[best[0]])
            expected.append((category, len(selected), *best))
    assert_rows_equal(diagnostics.low_redundancy_terms(spark, data_dir), expected)


def test_category_merge_tree(spark, odd_dir, odd_model, either_matrix):
    model = odd_model
    idf = {term: math.log(model.n / n_t) for term, n_t in model.n_t.items()}
    clusters = {category: [category] for category in sorted(model.n_c)}

    def cosine_similarity(pair):
        a, b = (
            np.array(
                [sum(model.n_tc[c, t] for c in clusters[name]) * idf[t] for t in idf]
            )
            for name in pair
        )
        return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b) or 1))

    expected = []
    while len(clusters) > 1:
        a, b = max(
            combinations(clusters, 2),
            key=lambda pair: round(cosine_similarity(pair), 9),
        )
        similarity = cosine_similarity((a, b))
        clusters[a] += clusters.pop(b)
        n_reviews = sum(model.n_c[category] for category in clusters[a])
        expected.append(
            (len(expected) + 1, a, b, similarity, len(clusters[a]), n_reviews)
        )
    assert_rows_equal(diagnostics.category_merge_tree(spark, odd_dir), expected)


def test_category_map_matches_direct_svd(spark, odd_dir, odd_model, either_matrix):
    terms = odd_model.dictionary
    categories = [
        c for c in odd_model.n_c if any(odd_model.n_tc[c, term] for term in terms)
    ]
    proportions = np.array(
        [[odd_model.n_tc[c, term] for term in terms] for c in categories], float
    )
    proportions /= proportions.sum()
    row_mass = proportions.sum(axis=1)
    column_mass = proportions.sum(axis=0)
    expected_proportions = np.outer(row_mass, column_mass)
    u, s, vt = np.linalg.svd(
        (proportions - expected_proportions) / np.sqrt(expected_proportions)
    )
    masses = np.concatenate([row_mass, column_mass])
    expected = np.vstack([u[:, :2], vt.T[:, :2]]) * s[:2] / np.sqrt(masses)[:, None]

    points = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(diagnostics.category_map(spark, odd_dir))
    }
    point_keys = [("category", name) for name in categories] + [
        ("term", name) for name in terms
    ]
    assert points.keys() == set(point_keys)
    actual = np.array([points[key] for key in point_keys])
    signs = np.sign((actual[:, 1:] * expected).sum(axis=0))
    np.testing.assert_allclose(actual[:, 0], masses)
    np.testing.assert_allclose(actual[:, 1:] * signs, expected, atol=1e-7)


def test_second_axis_is_zero_for_two_categories(spark, either_matrix):
    counts = count_terms(make_corpus(spark, [("A", "aa"), ("B", "bb")]))
    points_df = correspondence.category_map(
        counts, Dictionary.of_selection(select_terms(counts))
    )
    assert [
        (pytest.approx(abs(point.x)), point.y) for point in points_df.collect()
    ] == [(1, 0)] * 4


def test_selects_absent_terms_despite_thousands_of_shared_terms(spark):
    shared_text = " ".join(
        "".join(letters) for letters in product("abcdefghijklm", repeat=3)
    )
    reviews = [
        ("A", shared_text),
        ("A", ""),
        ("B", f"{shared_text} zzx zzy zzz"),
        ("B", ""),
    ]
    selection_df = contrasts.select_by_direction(
        count_terms(make_corpus(spark, reviews)), k=2
    )
    assert_rows_equal(
        selection_df.select("category", "direction", "term"),
        [
            ("A", "under", "zzx"),
            ("A", "under", "zzy"),
            ("B", "over", "zzx"),
            ("B", "over", "zzy"),
        ],
    )


def test_one_vs_one_selects_term_outside_initial_candidates(spark):
    # "shared" is underrepresented in A relative to the corpus, but best distinguishes A from B.
    unique_term_reviews = [("A", f"shared own{letter}") for letter in "abcdef"]
    reviews = (
        unique_term_reviews
        + [("A", "")] * 4
        + [("B", "")] * 10
        + [("C", "shared")] * 80
    )
    selection_df = contrasts.select_one_vs_one(
        count_terms(make_corpus(spark, reviews)), k=1
    )
    assert_rows_equal(
        selection_df.where("category = 'A' AND rival = 'B'").select("term"),
        [("shared",)],
    )


def test_vocabulary_estimates_are_within_five_percent(spark, data):
    data_dir, model = data
    exact_vocab = defaultdict(set)
    for review in filter(lambda review: review["terms"], model.reviews):
        for group in product(
            [review["category"], None], [review["arrived_at"].year, None]
        ):
            exact_vocab[group].update(review["terms"])
    rows = collect_sorted_rows(estimates.approx_vocabulary_size(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(exact_vocab.keys())
    for category, year, estimate in rows:
        assert estimate == pytest.approx(
            len(exact_vocab[category, year]), rel=0.05, abs=2
        )


@pytest.mark.parametrize("batch_size", [37, 1500])
def test_frequent_term_estimates_are_within_error_bounds(
    spark, data, configure, batch_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    data_dir, model = data
    rows = collect_sorted_rows(estimates.approx_frequent_terms(spark, data_dir))
    frequent_pairs = {
        pair for pair, n_tc in model.n_tc.items() if 20 * n_tc >= model.n_c[pair[0]]
    }
    assert frequent_pairs <= {row[:2] for row in rows}
    for category, term, estimate, n_c in rows:
        n_tc = model.n_tc[category, term]
        assert n_c == model.n_c[category]
        assert 25 * n_tc >= n_c and 0 <= 100 * (n_tc - estimate) < n_c


def test_score_quantiles_are_within_rank_error_bound(spark, data):
    data_dir, model = data
    scores = defaultdict(list)
    for (category, _), chi2 in model.scores.items():
        scores[category].append(chi2)
    rows = collect_sorted_rows(estimates.approx_score_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == set(product(scores, [500, 900, 990, 999]))
    for category, permille, estimate, n_scores in rows:
        assert n_scores == len(scores[category])
        ranks = 1 + np.flatnonzero(
            np.isclose(sorted(scores[category]), estimate, 1e-12, 0)
        )
        assert np.abs(ranks - n_scores * permille / 1000).min() <= 0.0005 * n_scores + 1


def test_sampling_recovers_most_top_terms(spark, data):
    data_dir, model = data
    rows = collect_sorted_rows(estimates.sampled_top_terms(spark, data_dir))
    assert rows == collect_sorted_rows(estimates.sampled_top_terms(spark, data_dir))
    for category, term, _, _, estimate in rows:
        n_tc = model.n_tc[category, term]
        assert n_tc > 0 and abs(estimate - n_tc) <= 12 * math.sqrt(n_tc) + 15
    top_ten = {(c, term) for c, terms in model.selection.items() for term in terms[:10]}
    high_support_pairs = {pair for pair in top_ten if model.n_tc[pair] >= 30}
    assert (
        len(high_support_pairs & {row[:2] for row in rows})
        >= 2 * len(high_support_pairs) // 3
    )
