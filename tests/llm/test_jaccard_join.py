"""Tests for the Jaccard join and its signature trees against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from termsieve.llm import shingles, signature_tree
from termsieve.llm.batches import lengths_to_offsets
from termsieve.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from termsieve.llm.queries import near_duplicate_components
from tests.comparison import assert_rows_equal
from tests.llm.made_up_texts import (
    LONG_TEXT,
    read_column_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def assign_clusters(sets: list[set], threshold_pct: int) -> list[int]:
    cluster_ids = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def expected_components(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    sets = [set(map(hash, get_shingles(text, width))) for _, text in rows]
    cluster_ids = assign_clusters(sets, threshold_pct)
    min_doc_ids = {}
    for cluster_id, (doc_id, _) in zip(cluster_ids, rows, strict=True):
        if doc_id is not None:
            min_doc_ids[cluster_id] = min(doc_id, min_doc_ids.get(cluster_id, doc_id))
    return [
        (row[0], len(sets[i]), min_doc_ids.get(cluster_ids[i]))
        for i, row in enumerate(rows)
    ]


def generate_near_duplicate_groups(
    rng: random.Random, n_groups: int, group_size: int
) -> list[list[int]]:
    """Generate word lists by slightly mutating earlier ones, so similar pairs form chains."""
    word_lists = []
    for _ in range(n_groups):
        group = [rng.sample(range(150), rng.randint(4, 30))]
        for _ in range(group_size - 1):
            parent = rng.choice(group)
            retained_words = [word for word in parent if rng.random() > 0.1]
            group.append(retained_words + rng.sample(range(150), rng.randint(1, 3)))
        word_lists += group
    rng.shuffle(word_lists)
    return word_lists


@pytest.mark.parametrize("most_bits", [64, 4096])
@pytest.mark.parametrize("percent", [40, 75, 100])
def test_dual_tree_traversal_matches_brute_force(monkeypatch, percent, most_bits):
    monkeypatch.setattr(signature_tree, "MOST_BITS", most_bits)
    sets = list(map(set, generate_near_duplicate_groups(random.Random(percent), 8, 40)))
    tokens = np.concatenate(list(map(sorted, sets)))
    set_ids = np.arange(len(sets))
    offsets = lengths_to_offsets(list(map(len, sets)))
    actual = signature_tree.merge_similar_sets(
        tokens, offsets, (set_ids, set_ids), set_ids, percent
    )
    assert actual.tolist() == assign_clusters(sets, percent)


def test_near_duplicate_group_avoids_quadratic_comparisons(monkeypatch):
    n_sets = 2000
    pair_counts = []
    may_be_similar = signature_tree.may_be_similar

    def may_be_similar_spy(left, right, pairs, percent):
        pair_counts.append(pairs.shape[1])
        return may_be_similar(left, right, pairs, percent)

    monkeypatch.setattr(signature_tree, "may_be_similar", may_be_similar_spy)
    tokens = np.concatenate([[*range(20), 100 + i] for i in range(n_sets)])
    set_ids = np.arange(n_sets)
    offsets = lengths_to_offsets([21] * n_sets)
    assert not signature_tree.merge_similar_sets(
        tokens, offsets, (set_ids, set_ids), set_ids, 75
    ).any()
    assert sum(pair_counts) < 50 * n_sets


def test_exclusive_shingles_are_counted_across_slices(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_SLICE_BYTES", 500)
    texts = [
        " ".join(map(str, [0, 0, *words]))
        for words in generate_near_duplicate_groups(random.Random(2), 6, 30)
    ]
    sets = {frozenset(get_shingles(text, 2)) for text in texts}
    frequencies = Counter(shingle for s in sets for shingle in s)
    expected = [
        (n,) for s in sets if (n := sum(frequencies[shingle] == 1 for shingle in s))
    ]
    counts_df = shingles.count_exclusive_shingles(
        make_documents_df(spark, enumerate(texts * 2)), 2, len(frequencies)
    )
    assert_rows_equal(counts_df.select("n_private"), expected)


def test_edge_case_rows_and_threshold_boundary(spark):
    letters = "a b c d e f g h i j k l m n o p".split()
    edge_cases = [letters[:7], letters[:8], letters[8:14], letters[8:15]]
    texts = [
        *map(" ".join, edge_cases),
        "SAME\ttext",
        "É",
        "é",
        LONG_TEXT + " end",
        "no  id",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    expected = expected_components(rows)
    assert {
        (101, 4, 100),
        (103, 3, 103),
        (104, 1, 9),
        (106, 1, 106),
        (None, 1, 108),
    } < {*expected}
    assert_rows_equal(
        find_near_duplicate_components(make_documents_df(spark, rows)), expected
    )


def test_finds_near_duplicates_across_small_tiles(spark, nothing_is_small):
    texts = (
        " ".join(map(str, words))
        for words in generate_near_duplicate_groups(random.Random(1), 6, 60)
    )
    rows = list(enumerate(texts))
    components_df = find_near_duplicate_components(
        make_documents_df(spark, rows), width=1, tile_shingles=600
    )
    assert_rows_equal(components_df, expected_components(rows, width=1))


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = list(read_column_by_doc_id(sample_dir, "text").items())
    assert_rows_equal(
        near_duplicate_components(spark, sample_dir), expected_components(rows)
    )


def test_drop_near_duplicates_keeps_lowest_id_and_all_columns(spark):
    rows = [(2, "a b"), (1, "A  b"), (3, None), (4, None), (None, "a b"), (5, "c")]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df.select("doc_id"), [(1,), (3,), (4,), (5,), (None,)])
