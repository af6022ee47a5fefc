"""Tests for physical plan properties that determine job scalability."""

import re
from itertools import product

import pytest

from termsieve import Corpus, count_terms
from termsieve.analysis import contrasts
from termsieve.operators.count_table import build_count_table
from termsieve.queries import diagnostics, learning, preprocessing, selection
from termsieve.sources.dumps import parse_valid_reviews
from termsieve.sources.lines import read_lines
from tests.builders import make_corpus, write_text_file
from tests.comparison import assert_rows_equal, get_physical_plan


@pytest.fixture(autouse=True)
def untruncated_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 1000)


def test_counting_scans_parses_and_tokenizes_each_line_once(spark, tmp_path):
    lines_df = read_lines(spark, write_text_file(tmp_path / "reviews.jsonl", ["{}"]))
    plan = get_physical_plan(
        build_count_table(Corpus.of(parse_valid_reviews(lines_df)))
    )
    for operation in ("FileScan", "from_json", "foldCase", "regexp_extract_all"):
        assert plan.count(operation) == 1, operation
    assert plan.count("Exchange") == plan.count("partial_sum") == 2


def test_selection_stays_in_jvm_and_limits_groups_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(selection.top_terms(spark, odd_dir))
    assert plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<category:string,review_text:string>" in plan
    assert re.search(r"WindowGroupLimit .*, 75, Partial", plan)
    assert not re.search("Python|Arrow", plan)


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    plan = get_physical_plan(selection.top_terms_by_rating(spark, odd_dir))
    assert "GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)" in plan


@pytest.mark.parametrize(
    "query",
    [
        preprocessing.document_terms,
        learning.review_tfidf,
        learning.classify_unlabelled_reviews,
    ],
)
def test_per_review_queries_avoid_shuffle(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("regexp_extract_all") == 1
    assert not re.search(r"\bExchange", plan)


@pytest.mark.parametrize(
    "query",
    [
        selection.signed_top_terms,
        selection.category_pair_terms,
        diagnostics.term_cooccurrence,
    ],
)
def test_pairwise_queries_avoid_cartesian_and_nested_loop_joins(spark, odd_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(query(spark, odd_dir))
    )


def test_category_similarity_cross_joins_only_repartitioned_categories(spark, odd_dir):
    plan = get_physical_plan(diagnostics.category_similarity(spark, odd_dir))
    assert len(re.findall("Cartesian|NestedLoop", plan)) == 1
    assert re.search(
        r"LoopJoin .*category_no.*rival_no.*(\n.*){1,3}Exchange hash", plan
    )


def test_one_vs_one_prunes_large_vocabulary_against_small_categories(
    spark, monkeypatch
):
    words = list(map("".join, product("abcdefghijklm", repeat=3)))
    reviews = [("large", word) for word in words] + [
        (f"tiny{i}", "zz") for i in range(20)
    ]
    candidate_dfs = []
    original_fn = contrasts.contest_entrants

    def capture_candidates(*args):
        candidate_dfs.append(original_fn(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(contrasts, "contest_entrants", capture_candidates)
    selection_df = contrasts.select_one_vs_one(
        count_terms(make_corpus(spark, reviews)), k=5
    )
    expected = [(f"tiny{i}", word) for i in range(20) for word in words[:5]]
    assert_rows_equal(
        selection_df.where("category = 'large'").select("rival", "term"), expected
    )
    assert candidate_dfs[0].where("category = 'large'").count() == 20 * 6
    assert re.search(
        r"Join \[category#\d+, (band|length)", get_physical_plan(candidate_dfs[0])
    )
