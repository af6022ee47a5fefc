"""Spelling variants: every single edit is detected, and only terms are shuffled, never their patterns."""

import random
import re
from itertools import product
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from termsieve.analysis import spelling
from termsieve.analysis.spelling import spelling_variants
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan

SCHEMA = "term string, n_t bigint"


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_len = len(commonprefix([left, right]))
    offsets = [(1, 1), (0, 1), (1, 0)]
    return left != right and any(
        left[prefix_len + a :] == right[prefix_len + b :] for a, b in offsets
    )


def brute_force_variants(term_counts: dict[str, int]):
    terms_by_frequency = sorted(
        term_counts, key=lambda term: (-term_counts[term], term)
    )
    for term, n_t in term_counts.items():
        canonical_term = next(
            (other for other in terms_by_frequency if is_one_edit_apart(term, other)),
            None,
        )
        if canonical_term is not None and term_counts[canonical_term] >= 10 * n_t:
            yield term, n_t, canonical_term, term_counts[canonical_term]


@pytest.mark.parametrize("min_length", [0, 4])
def test_matches_brute_force_on_dense_vocabulary_with_ties(
    spark, either_path, min_length
):
    rng = random.Random(3)
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("aｂ😀", repeat=length)
    ]
    term_counts = {
        word: rng.choice([1] * 12 + [2, 9, 10, 10, 20, 100]) for word in words
    }
    expected = brute_force_variants(
        {t: n for t, n in term_counts.items() if len(t) >= min_length}
    )
    assert_rows_equal(
        spelling_variants(make_df(spark, term_counts.items(), SCHEMA), min_length),
        expected,
    )


@pytest.mark.parametrize("n_pieces", [2, 4, 16])
def test_detects_edit_at_every_position_for_odd_and_even_lengths(
    spark, monkeypatch, n_pieces
):
    monkeypatch.setattr(spelling, "_NUMBERS_OF_PIECES", [n_pieces])
    canonical_terms = ["abcde", "fghijk", "lmnopqr", "stuvwxyz", "abcdefghijklmnopqrs"]
    variant_to_canonical = {
        word[:pos] + inserted + word[pos + n_removed :]: word
        for word in canonical_terms
        for inserted, n_removed in [("é", 0), ("é", 1), ("", 1)]
        for pos in range(len(word) + 1 - n_removed)
    }
    rows = [(word, 10) for word in canonical_terms] + [
        (variant, 1) for variant in variant_to_canonical
    ]
    variants = spelling_variants(make_df(spark, rows, SCHEMA))
    assert_rows_equal(
        variants.select("term", "usual_term"), variant_to_canonical.items()
    )


def test_shared_prefix_does_not_cause_partition_skew(spark, monkeypatch):
    prefixed_terms = [
        "prefix" + "".join(letters) for letters in product("abc", repeat=6)
    ]
    term_counts = {term: 1 if i % 50 else 10 for i, term in enumerate(prefixed_terms)}
    block_dfs = []
    original_in_blocks = spelling._in_blocks

    def spy_in_blocks(terms):
        block_dfs.append(original_in_blocks(terms))
        return block_dfs[-1]

    monkeypatch.setattr(spelling, "_PATTERNS_PER_TASK", 1000)
    monkeypatch.setattr(spelling, "_in_blocks", spy_in_blocks)
    assert_rows_equal(
        spelling_variants(make_df(spark, term_counts.items(), SCHEMA)),
        brute_force_variants(term_counts),
    )
    patterns_per_partition = (
        block_dfs[0].groupBy(F.spark_partition_id()).sum("width").collect()
    )
    assert max(n_patterns for _, n_patterns in patterns_per_partition) <= 2000


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, 500),
        ("", 500),
        ("ward", None),
        ("word", 10),
        ("wird", 1),
        ("wird", 1),
    ]
    rows += [("none", 0), ("nine", 9)]
    assert_rows_equal(
        spelling_variants(make_df(spark, rows, SCHEMA)), [("wird", 1, "word", 10)] * 2
    )
    assert_rows_equal(spelling_variants(make_df(spark, [], SCHEMA)), [])


def test_characters_and_patterns_are_not_shuffled(spark):
    plan = get_physical_plan(
        spelling_variants(make_df(spark, [("word", 10), ("wird", 1)], SCHEMA))
    )
    assert plan.count("Generate posexplode") == 1
    explode_stage = plan.partition("Generate posexplode")[0].rpartition("Exchange")[2]
    assert re.search(r"Filter .*most#\d+L >= ", explode_stage)


def test_explode_does_not_copy_term_to_each_character_row(spark):
    plan = get_physical_plan(
        spelling_variants(make_df(spark, [("word", 10), ("wird", 1)], SCHEMA))
    )
    (passthrough_columns,) = re.findall(
        r"Generate posexplode.*, \[(.*)\], false, \[place", plan
    )
    assert "id#" in passthrough_columns and "term#" not in passthrough_columns
