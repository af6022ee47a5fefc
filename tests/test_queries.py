"""Compare each built-in query with its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termsieve.queries.catalog import get_all_queries, get_query_sql
from tests.builders import FORCE_LARGE_DATA_CONF
from tests.comparison import assert_matches_sql, assert_rows_equal

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

# Together, these queries cover every operator that has a fallback path for large inputs.
QUERIES_WITH_FALLBACK = [
    "category_pair_terms",
    "category_similarity",
    "classify_unlabelled_reviews",
    "dictionary_coverage",
    "naive_bayes_model",
    "review_tfidf",
    "selection_changes",
    "signed_top_terms",
    "stopword_list_comparison",
    "stream_ingest_reviews",
    "stream_monthly_term_counts",
    "term_examples",
    "term_groups",
    "top_bigrams",
    "top_terms_by_product",
    "trending_terms",
    "tune_selection_size",
]

# These queries must handle inputs where no term has a score.
QUERIES_EMPTY_WITHOUT_SCORES = [
    "category_pair_terms",
    "category_similarity",
    "dictionary_coverage",
    "dictionary_line",
    "global_top_terms",
    "holdout_evaluation",
    "naive_bayes_model",
    "read_stopwords",
    "review_feature_vectors",
    "signed_top_terms",
    "stopword_candidates",
    "stream_top_terms",
    "term_groups",
    "tune_selection_size",
    "unscorable_pairs",
]

# Each scenario is (data directory fixture, session config, queries to compare).
SCENARIOS = {
    "sample data": ("sample_dir", {}, WITH_SQL),
    "odd rows": (
        "odd_dir",
        {"spark.sql.session.timeZone": "Pacific/Auckland"},
        WITH_SQL,
    ),
    "nothing is small": ("odd_dir", FORCE_LARGE_DATA_CONF, QUERIES_WITH_FALLBACK),
    "no rows": ("empty_dir", {}, QUERIES_EMPTY_WITHOUT_SCORES),
    "one category": ("one_category_dir", {}, QUERIES_EMPTY_WITHOUT_SCORES),
}
CASES = [
    (scenario, name)
    for scenario, (_, _, query_names) in SCENARIOS.items()
    for name in query_names
]


def compare(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since each is a sequence of small single-core jobs."""
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_cases = {
        (test.callspec.params["setup"], test.callspec.params["name"]) for test in tests
    }
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for scenario, (dir_fixture, settings, query_names) in SCENARIOS.items():
        session = spark.newSession()
        for setting in settings.items():
            session.conf.set(*setting)
        for name in query_names:
            if (scenario, name) in selected_cases:
                data_dir = request.getfixturevalue(dir_fixture)
                futures[scenario, name] = pool.submit(compare, session, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("setup", "name"), CASES)
def test_query_matches_reference_sql(comparisons, setup, name):
    comparisons[setup, name].result()


@pytest.mark.parametrize(
    "name",
    [
        "approx_score_quantiles",
        "category_map",
        "category_merge_tree",
        "greedy_cover_terms",
        "low_redundancy_terms",
        "review_clusters",
        "review_topics",
        "significant_terms",
    ],
)
def test_query_returns_no_rows_without_scores(spark, one_category_dir, name):
    assert_rows_equal(QUERIES[name](spark, one_category_dir), [])
