"""Tests for generic operators: joins, ranking, sampling, cross products, connected components."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations_with_replacement, pairwise

import pytest
from pyspark.sql import functions as F

from termsieve import Dictionary
from termsieve.operators import cross_products as products
from termsieve.operators.components import find_connected_components
from termsieve.operators.joins import MEMORY_LIMIT_SETTING, SideTable, with_group_total
from termsieve.operators.ranking import (
    with_global_row_number,
    top_k_per_group,
    with_reverse_cumulative_min,
)
from termsieve.operators.sampling import is_sampled, stratified_sample
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan, collect_sorted_rows

SKEWED_ROWS = [("hot" if n % 3 else f"key {n % 10}", n) for n in range(3000)] + [
    ("single", 3000)
]


@pytest.fixture
def skewed(spark):
    return make_df(spark, SKEWED_ROWS, "key string, n bigint")


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (10_000, False)])
def test_side_table_is_broadcast_only_within_memory_limit(
    spark, skewed, configure, width, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MEMORY_LIMIT_SETTING, 5000)
    side_table = SideTable(
        make_df(spark, [("hot", "x" * width)], "key string, note string")
    )
    assert (
        "Broadcast" in get_physical_plan(skewed.join(side_table.for_join(), "key"))
    ) == is_broadcast


def test_group_totals(skewed, either_path):
    totals = Counter()
    for key, n in SKEWED_ROWS:
        totals[key] += n
    result = with_group_total(skewed, ["key"], "n", "total", largest_group=2000)
    assert_rows_equal(result, [(key, n, totals[key]) for key, n in SKEWED_ROWS])


def test_top_k_per_group(skewed, either_path):
    expected = [
        (key, n, rank)
        for key in dict(SKEWED_ROWS)
        for rank, n in enumerate(
            [n for k, n in reversed(SKEWED_ROWS) if k == key][:5], start=1
        )
    ]
    assert_rows_equal(top_k_per_group(skewed, ["key"], [F.desc("n")], 5), expected)
    assert_rows_equal(
        top_k_per_group(skewed, [], ["n"], 2), [("key 0", 0, 1), ("hot", 1, 2)]
    )
    assert_rows_equal(top_k_per_group(skewed, ["key"], ["n"], 0), [])
    with pytest.raises(ValueError, match="negative"):
        top_k_per_group(skewed, ["key"], ["n"], -1)


@pytest.mark.parametrize("n_rows", [0, 2, 3001])
def test_global_row_numbers_are_consecutive(skewed, either_path, n_rows):
    result = with_global_row_number(
        skewed.where(F.col("n") < n_rows), ["key", "n"], "number", start=1
    )
    assert_rows_equal(
        result,
        [(*row, i) for i, row in enumerate(sorted(SKEWED_ROWS[:n_rows]), start=1)],
    )


def test_reverse_cumulative_min_propagates_across_blocks(spark):
    rng = random.Random(5)
    values = [i + rng.uniform(0, 60) for i in range(200)]
    df = make_df(spark, enumerate(values), "place bigint, value double")
    result = with_reverse_cumulative_min(
        df, "place", F.col("value"), "least", rows_per_block=7
    )
    expected = list(accumulate(reversed(values), min))[::-1]
    assert_rows_equal(result.drop("value"), enumerate(expected))


def test_stratified_sample_is_exact_uniform_and_deterministic(spark, either_path):
    stratum = F.when(F.col("id") % 3 > 0, "hot").otherwise(
        F.bit_count("id").cast("string")
    )
    df = spark.range(60_000).withColumn("key", stratum)

    def collect_sample(source_df, seed):
        return collect_sorted_rows(
            stratified_sample(source_df, "key", "id", Fraction(1, 10), seed)
        )

    sample = collect_sample(df, 0)
    expected_sizes = {
        key: math.ceil(n / 10) for key, n in df.groupBy("key").count().collect()
    }
    assert Counter(key for _, key in sample) == expected_sizes
    decile_counts = Counter(row_id // 6000 for row_id, _ in sample)
    assert all(abs(decile_counts[decile] - 600) < 100 for decile in range(10))
    assert collect_sample(df.repartition(7), 0) == sample
    assert collect_sample(df, 1) != sample


def test_bernoulli_sample_matches_requested_fraction(spark):
    assert spark.range(100_000).where(
        is_sampled("id", 0.2, seed=0)
    ).count() == pytest.approx(20_000, abs=500)


def test_cross_products_match_brute_force(spark, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(products, "_ENTRIES_PER_BLOCK", 100)
    monkeypatch.setattr(products, "_SUMS_PER_BATCH", 50)
    rng = random.Random(2)
    lengths = [0, 1, 2, 3, 9] * 30 + [150]
    indices = [sorted(rng.sample(range(0, 600, 3), length)) for length in lengths]
    vectors = [(features, [rng.random() for _ in features]) for features in indices]

    counts, dot_products = Counter(), Counter()
    for vector in vectors:
        for (i, x), (j, y) in combinations_with_replacement(
            zip(*vector, strict=True), 2
        ):
            counts[i, j] += 1
            dot_products[i, j] += x * y
    df = make_df(spark, vectors, "indices array<int>, values array<double>")
    assert_rows_equal(
        products.compute_cross_products(df),
        [(*p, counts[p], dot_products[p]) for p in counts],
    )
    assert_rows_equal(
        products.compute_cross_products(df.drop("values")),
        [(*p, counts[p]) for p in counts],
    )
    assert_rows_equal(
        products.compute_cross_products(df.where(F.size("indices") == 0)), []
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(4).sample(range(150), 150)
    star_edges = [(250, leaf) for leaf in range(200, 250)]
    cycle_edges = [(301, 302), (302, 300), (300, 301), (301, 300), (302, 302)]
    edges_df = make_df(
        spark, [*pairwise(path_nodes), *star_edges, *cycle_edges], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 200) for node in range(201, 251)
    ]
    assert_rows_equal(
        find_connected_components(edges_df, "a", "b"),
        [*expected, (301, 300), (302, 300)],
    )


def test_dictionary_encodes_tokens_as_sparse_vectors(spark, either_path):
    terms = [("aa", 0, 10.0), ("bb", 1, 100.0)]
    dictionary = Dictionary(
        make_df(spark, terms, "term string, term_index int, factor double")
    )
    documents = [(1, ["bb", "zz", "aa", "bb"]), (2, ["zz"]), (2, [])]
    df = make_df(spark, documents, "id int, tokens array<string>")
    empty_vectors = [(2, [], [])] * 2
    assert_rows_equal(
        dictionary.encode(df, "tokens"), [(1, [0, 1], [1, 2]), *empty_vectors]
    )
    assert_rows_equal(
        dictionary.encode(df, "tokens", "factor"),
        [(1, [0, 1], [10, 200]), *empty_vectors],
    )
