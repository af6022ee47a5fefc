"""Compare term counting, scoring and selection with the brute-force reference model and MLlib."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from termsieve import Dictionary, count_terms, select_terms
from termsieve.operators.count_table import (
    counts_from_table,
    build_count_table,
    join_stored_totals,
)
from termsieve.operators.counting import count_phrases
from termsieve.operators.scoring import score
from termsieve.queries.selection import top_terms
from termsieve.session import checkpoint
from tests.brute_force import ReferenceModel, extract_terms
from tests.builders import make_corpus
from tests.comparison import assert_rows_equal

TEXT_STRATEGY = st.lists(
    st.sampled_from(["aa", "AA", "bb", "cc", "ß", "x", "the", "7"])
).map(" ".join)
REVIEWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(["A", "a", "", "B:x"]), st.none() | TEXT_STRATEGY),
    min_size=4,
)


def expected_selection_rows(model: ReferenceModel) -> list[tuple]:
    return [
        (category, rank, term, model.scores[category, term])
        for category, terms in model.selection.items()
        for rank, term in enumerate(terms, start=1)
    ]


def test_selection_matches_reference_model_on_sample_data(
    spark, sample_dir, sample_model, either_path
):
    assert_rows_equal(
        top_terms(spark, sample_dir), expected_selection_rows(sample_model)
    )


@settings(max_examples=6, deadline=None, database=None)
@given(REVIEWS_STRATEGY)
def test_direct_and_stored_counts_match_reference_model(spark, reviews):
    model = ReferenceModel(
        [
            {"category": category, "terms": extract_terms(text, ["the"])}
            for category, text in reviews
        ]
    )
    corpus = make_corpus(spark, reviews, ["the"])

    stored_counts_df = checkpoint(build_count_table(corpus))
    for counts in (count_terms(corpus), counts_from_table(stored_counts_df)):
        selection_df = select_terms(counts).select("category", "rank", "term", "chi2")
        assert_rows_equal(selection_df, expected_selection_rows(model))

    scores_df = score(join_stored_totals(stored_counts_df))
    expected = [
        (
            category,
            term,
            model.n_tc[category, term],
            model.n_t[term],
            model.n_c[category],
            chi2,
        )
        for (category, term), chi2 in model.scores.items()
    ]
    assert_rows_equal(scores_df.drop("n_docs"), expected)


def test_chi2_matches_mllib_for_two_categories(spark):
    reviews = [
        ("0", "aa bb"),
        ("0", "aa"),
        ("0", "cc"),
        ("1", "bb cc"),
        ("1", "cc"),
        ("1", ""),
    ]
    corpus = make_corpus(spark, reviews * 3)
    selection_df = select_terms(count_terms(corpus))
    vectors_df = Dictionary.of_selection(selection_df).vectorize(
        corpus.words(), "words"
    )
    labelled_df = vectors_df.withColumn("label", F.col("category").cast("double"))
    statistics = ChiSquareTest.test(labelled_df, "features", "label").first().statistics
    for row in selection_df.collect():
        assert row.chi2 == pytest.approx(statistics[["aa", "bb", "cc"].index(row.term)])


def test_reviews_with_null_label_are_excluded_from_counts(spark):
    corpus = make_corpus(spark, [("A", "aa"), ("A", "bb"), ("A", "aa")])
    labelled = corpus.with_columns(shop=F.nullif("review_id", F.lit(2)))
    selection_df = select_terms(count_terms(labelled, label="shop"))
    totals_df = selection_df.select("shop", "term", "n_t", "n_docs")
    assert_rows_equal(totals_df, [(0, "aa", 1, 2), (1, "bb", 1, 2)])


def test_phrases_span_punctuation_but_not_stopwords_or_single_letters(spark):
    corpus = make_corpus(
        spark, [("A", "Very, very good 2 go. The end x now very very")], ["the"]
    )
    phrases = ["very very", "very good", "good go", "now very"]
    assert_rows_equal(
        count_phrases(corpus).pairs, [("A", phrase, 1) for phrase in phrases]
    )
