"""Compare queries with pure-Python reference implementations that are independent of their SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termsieve.analysis.spelling import spelling_variants
from termsieve.queries.catalog import get_all_queries
from tests import expected
from tests.builders import make_df
from tests.comparison import assert_rows_equal

QUERIES = {
    name: query for name, query in get_all_queries().items() if hasattr(expected, name)
}

# The edge-case dataset has too few distinct words to exercise these queries.
SAMPLE_DATA_QUERIES = [
    "spelling_variants",
    "delivery_drift",
    "category_pair_terms",
    "global_top_terms",
]
CASES = [("odd", name) for name in QUERIES] + [
    ("sample", name) for name in SAMPLE_DATA_QUERIES
]


def compare(spark, name: str, model, data_dir: str) -> None:
    assert_rows_equal(
        QUERIES[name](spark, data_dir), getattr(expected, name)(model, data_dir)
    )


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since each is a sequence of small single-core jobs."""
    tests = [test for test in request.session.items if "outcomes" in test.fixturenames]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for dataset, name in (test.callspec.params["case"] for test in tests):
        inputs = map(request.getfixturevalue, (f"{dataset}_model", f"{dataset}_dir"))
        futures[dataset, name] = pool.submit(compare, spark, name, *inputs)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_implementation(outcomes, case):
    outcomes[case].result()


def test_spelling_variants_differ_by_one_code_point_insertion_deletion_or_substitution(
    spark,
):
    long_term = "x" * 50_000
    common_term_counts = {
        "word": 100,
        "ward": 100,
        "words": 10,
        long_term: 10,
        "abc": 100,
    }
    rare_terms = [
        "wird",
        "wo😀rd",
        "wrod",
        "wordsy",
        "wor",
        "abcd",
        "wórd",
        long_term + "y",
    ]
    rows = [
        *common_term_counts.items(),
        *((term, 1) for term in rare_terms),
        ("sword", 11),
    ]
    variants_df = spelling_variants(make_df(spark, rows, "term string, n_t bigint"))
    expected_variants = {"wird": "ward", "wordsy": "words", long_term + "y": long_term}
    expected_variants |= dict.fromkeys(["wo😀rd", "wórd", "words"], "word")
    assert_rows_equal(
        variants_df.select("term", "usual_term"), expected_variants.items()
    )
