"""Tests that high-cardinality labels are counted in bounded-size tasks with unchanged results."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from termsieve import Corpus, Stopwords, count_terms, select_terms
from termsieve.operators.counting import (
    HIGH_CARDINALITY_THRESHOLD,
    REVIEWS_PER_TASK_SETTING,
    Counts,
    count_labels,
    count_pairs,
)
from tests.builders import make_df
from tests.comparison import get_physical_plan, collect_sorted_rows

SCHEMA = "review_id bigint, product_id bigint, category string, review_text string"
REVIEWS_PER_TASK = 100
WORDS_PER_REVIEW = 3
WORDS = list(map("".join, product("abcdefgh", repeat=3)))

# Synthetic reviews covering a hot product key, nulls, empty text and a duplicate row.
HOT_KEY_ROWS = [
    (-i, -1, "A", f"The hot {WORDS[i]}") for i in range(3 * REVIEWS_PER_TASK)
]
EDGE_CASE_ROWS = [
    (1, None, "A", "aaa unlabelled"),
    (2, -2, None, None),
    (3, -3, "", ""),
    (4, -4, "A", "the x"),
    *[(5, 5, "B", "Twice twice aaa")] * 2,
]


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(REVIEWS_PER_TASK_SETTING, REVIEWS_PER_TASK)


def make_product_corpus(spark, n_products: int, extra_rows=()) -> Corpus:
    def make_text(review_id: int) -> str:
        return " ".join(
            WORDS[(review_id + 7 * i) % len(WORDS)] for i in range(WORDS_PER_REVIEW)
        )

    reviews = [(i, i, "AB"[i % 2], make_text(i)) for i in range(n_products)]
    return Corpus.of(
        make_df(spark, [*reviews, *extra_rows], SCHEMA), Stopwords.of(spark, ["the"])
    )


@pytest.mark.parametrize("within", [[], ["category"]])
def test_high_cardinality_selection_matches_direct_aggregation(
    spark, either_path, within
):
    corpus = make_product_corpus(
        spark, HIGH_CARDINALITY_THRESHOLD + 1, HOT_KEY_ROWS + EDGE_CASE_ROWS
    )
    keys = [*within, "product_id"]
    labelled = corpus.where(F.col("product_id").isNotNull())
    direct_counts = Counts.of(
        count_pairs(labelled, keys), count_labels(labelled, keys), "product_id", within
    )
    expected_df = select_terms(direct_counts)
    selection_df = select_terms(count_terms(corpus, "product_id", within))
    assert selection_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(selection_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "n_products", [2 * HIGH_CARDINALITY_THRESHOLD, 4 * HIGH_CARDINALITY_THRESHOLD]
)
def test_partition_size_stays_bounded_as_corpus_grows(spark, n_products):
    counts = count_terms(make_product_corpus(spark, n_products), "product_id")
    for pairs_df in (counts.pairs, counts.with_totals()):
        assert (
            max(pairs_df.rdd.glom().map(len).collect())
            <= 2 * REVIEWS_PER_TASK * WORDS_PER_REVIEW
        )


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts = count_terms(
        make_product_corpus(spark, HIGH_CARDINALITY_THRESHOLD + 1, HOT_KEY_ROWS),
        "product_id",
    )
    hot_key_df = counts.pairs.withColumn("task", F.spark_partition_id()).where(
        "product_id = -1"
    )
    assert hot_key_df.select("task").distinct().count() > 1


def test_label_totals_are_joined_after_term_window(spark):
    counts = count_terms(
        make_product_corpus(spark, HIGH_CARDINALITY_THRESHOLD + 1), "product_id"
    )
    plan = get_physical_plan(counts.with_totals())
    assert re.search(r"BroadcastHashJoin \[product_id.*\n.*Window \[sum\(n_tc", plan)
