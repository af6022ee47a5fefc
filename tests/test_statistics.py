"""Tests for numeric column expressions against exact arithmetic and the standard library."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from termsieve.functions.formatting import format_score
from termsieve.functions.statistics import chi_square_p_value
from termsieve.operators import scoring
from tests.brute_force import exact_chi2
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_sorted_rows

COUNTS_SCHEMA = "n_tc bigint, n_t bigint, n_c bigint, n_docs bigint"


def generate_contingency_tables(n_docs: int) -> list[tuple]:
    """Generate varied contingency tables, including nearly independent ones prone to cancellation error."""
    rng, tables = random.Random(n_docs), []
    for _ in range(100):
        n_t = rng.randint(1, n_docs - 1)
        n_c = rng.randint(1, n_docs - 1)
        min_n_tc = max(1, n_t + n_c - n_docs)
        max_n_tc = min(n_t, n_c)
        for n_tc in (min_n_tc, max_n_tc, max(min_n_tc, n_t * n_c // n_docs)):
            tables.append((n_tc, n_t, n_c, n_docs))
        tables.append((n_t, n_t, n_t, n_docs))
    return tables


@pytest.mark.parametrize("n_docs", [6, 11_000, 2**31 - 1, 2**31, 3 * 10**11])
def test_scores_are_accurate_at_any_corpus_size(spark, n_docs):
    counts_df = make_df(spark, generate_contingency_tables(n_docs), COUNTS_SCHEMA)
    for row in scoring.with_association_measures(scoring.score(counts_df)).collect():
        assert row.chi2 == pytest.approx(float(exact_chi2(*row[:4])), rel=2e-15, abs=0)
        assert 0 <= row.chi2 <= n_docs
        assert n_docs * row.phi**2 == pytest.approx(row.chi2, rel=1e-12, abs=0)
        assert (row.phi > 0, row.phi < 0) == (row.pmi > 0, row.pmi < 0)
        assert math.isfinite(row.log_odds + row.information_gain + row.pmi)


def test_scores_are_correctly_rounded_for_small_counts(spark):
    scores = scoring.score(
        make_df(spark, generate_contingency_tables(1000), COUNTS_SCHEMA)
    )
    assert all(row.chi2 == float(exact_chi2(*row[:4])) for row in scores.collect())


def test_unscorable_pairs_get_first_matching_reason(spark):
    reasons = {
        (1, 0, 0, 0): "no_term_total",
        (1, 1, 0, 0): "no_category_total",
        (1, 1, 1, 0): "no_corpus_total",
        (1, 5, 5, 5): "term_everywhere",
        (1, 1, 6, 5): "single_category",
    }
    counts_df = make_df(spark, [*reasons, (1, 1, 1, 5)], COUNTS_SCHEMA)
    assert_rows_equal(
        scoring.get_unscorable_pairs(counts_df),
        [(*counts, reason) for counts, reason in reasons.items()],
    )
    assert_rows_equal(scoring.score(counts_df), [(1, 1, 1, 5, 5.0)])


def test_p_value_maintains_relative_accuracy(spark):
    scores = make_df(spark, [(step / 8,) for step in range(10_000)], "chi2 double")
    for chi2, p_value in collect_sorted_rows(
        scores.withColumn("p", chi_square_p_value(F.col("chi2")))
    ):
        assert p_value == pytest.approx(
            math.erfc(math.sqrt(chi2 / 2)), rel=1e-12, abs=0
        )


def test_format_score_uses_shortest_round_trip_repr(spark):
    rng = random.Random(1)
    values = [0.0, -0.0, 2 / 3, 0.0001, 1e-05, 12345678.9, 1e7, 1e16, 2e23, 5e-324]
    values += [10 ** rng.uniform(-8, 18) for _ in range(5000)]
    values += [2.0**exponent for exponent in range(-1074, 1024)]
    values += filter(math.isfinite, struct.unpack("5000d", rng.randbytes(40_000)))
    scores = make_df(spark, [(value,) for value in values], "chi2 double")
    formatted_df = scores.select(format_score(F.col("chi2")))
    assert_rows_equal(formatted_df, [(repr(value),) for value in values])
