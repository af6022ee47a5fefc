"""Tests for incremental updates to stored counts: merging new files and applying review edits."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from termsieve import Corpus, Stopwords
from termsieve.operators.count_table import COUNT_SCHEMA, build_count_table
from termsieve.plans.corrections import EditableCorpus
from termsieve.plans.deliveries import IncrementalCounts
from termsieve.queries.sql_parts import EDITED_REVIEWS
from termsieve.sources.tables import SCHEMAS, read_table
from tests.builders import make_df, make_lines_df
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.failures import Stopped, stop_before_finishing

REVIEW_LINE = '{"category":"A","reviewText":"plot"}'


def make_file_batch(spark, *file_names):
    """Build a DataFrame with two identical reviews and one synthetic invalid line per file."""
    batch_df, *other_dfs = (
        make_lines_df(spark, [REVIEW_LINE, REVIEW_LINE, "junk"], name)
        for name in file_names
    )
    for lines_df in other_dfs:
        batch_df = batch_df.union(lines_df)
    return batch_df


def expected_counts(n: int) -> list[tuple]:
    keys = [
        ("N", None, None),
        ("C", "A", None),
        ("T", None, "plot"),
        ("TC", "A", "plot"),
    ]
    return [(*key, n) for key in keys]


def test_merge_skips_already_merged_files(spark, tmp_path):
    store = IncrementalCounts(spark, str(tmp_path))
    assert store.merge(make_file_batch(spark, "a", "b"), Stopwords()) == 2
    assert store.merge(make_file_batch(spark, "b", "c"), Stopwords()) == 1
    assert store.merge(make_file_batch(spark, "a", "c"), Stopwords()) == 0
    assert_rows_equal(store.counts.read(), expected_counts(6))
    assert_rows_equal(store.merged_files(), [("a",), ("b",), ("c",)])


def test_initial_counts_are_aggregated_but_not_repaired(spark, tmp_path):
    store = IncrementalCounts(spark, str(tmp_path))
    malformed_rows = [
        ("T", "stray", "zero", 0),
        ("TC", None, "plot", 9),
        ("X", "A", "plot", 9),
    ]
    initial_df = make_df(
        spark, expected_counts(1) + expected_counts(2) + malformed_rows, COUNT_SCHEMA
    )
    store.start_from(initial_df)
    store.merge(make_file_batch(spark, "a"), Stopwords())
    assert_rows_equal(
        store.counts.read(), [*expected_counts(5), ("T", None, "zero", 0)]
    )
    with pytest.raises(FileExistsError):
        store.start_from(initial_df)


@pytest.mark.parametrize("table", ["merged_files", "counts"])
def test_interrupted_merge_is_not_committed(spark, tmp_path, table):
    store = IncrementalCounts(spark, str(tmp_path))
    store.merge(make_file_batch(spark, "a"), Stopwords())
    with stop_before_finishing(table), pytest.raises(Stopped):
        store.merge(make_file_batch(spark, "b"), Stopwords())
    assert_rows_equal(store.counts.read(), expected_counts(2))

    store = IncrementalCounts(spark, str(tmp_path))
    assert store.merge(make_file_batch(spark, "c"), Stopwords()) == 1
    assert store.merge(make_file_batch(spark, "b"), Stopwords()) == 1
    assert_rows_equal(store.counts.read(), expected_counts(6))


def test_interrupted_and_overlapping_edit_batches_match_full_recompute(
    spark, odd_dir, tmp_path
):
    edits_df = read_table(spark, odd_dir, "review_edits")
    store = EditableCorpus(spark, str(tmp_path), Stopwords())
    initial_counts = collect_sorted_rows(
        store.load(read_table(spark, odd_dir, "reviews"))
    )

    with stop_before_finishing("counts"), pytest.raises(Stopped):
        store.apply(edits_df)
    assert_rows_equal(build_count_table(Corpus.of(store.reviews())), initial_counts)

    store.apply(edits_df.where(F.col("edit_id") >= 60))
    store.apply(edits_df.where(F.col("edit_id") < 70))
    reviews_df = store.reviews().select(
        "review_id", "category", "review_text", "edit_id"
    )
    assert_matches_sql(reviews_df, f"WITH {EDITED_REVIEWS} FROM edited", odd_dir)
    assert_rows_equal(
        store.counts.read(),
        collect_sorted_rows(build_count_table(Corpus.of(reviews_df))),
    )

    files_before_replay = set(tmp_path.rglob("*"))
    assert store.apply(edits_df) == 0
    assert set(tmp_path.rglob("*")) == files_before_replay


def test_edit_preserves_other_columns(spark, tmp_path):
    timestamp = datetime(2025, 1, 1)
    store = EditableCorpus(spark, str(tmp_path), Stopwords())
    store.load(
        make_df(
            spark,
            [(1, 20, 30, "A", "old", "headline", 5, timestamp, timestamp)],
            SCHEMAS["reviews"],
        )
    )
    store.apply(
        make_df(spark, [(9, 1, False, None, "new", timestamp)], SCHEMAS["review_edits"])
    )
    assert_rows_equal(
        store.reviews(),
        [(1, 20, 30, None, "new", "headline", 5, timestamp, timestamp, 9, timestamp)],
    )
