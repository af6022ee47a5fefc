"""Streaming jobs recover from mid-batch failures without losing or duplicating records."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from termsieve import Stopwords, select_terms
from termsieve.functions.text import join_words
from termsieve.queries import streams
from termsieve.queries.inputs import load_review_counts, load_standard_stopwords
from termsieve.queries.selection import MERGED_DICTIONARY_SQL
from termsieve.sources.tables import read_table
from termsieve.streaming.counts import RunningSelection
from termsieve.streaming.edits import ReviewUpsertJob
from termsieve.streaming.job import StreamJob
from termsieve.streaming.lines import IngestReviewsJob
from termsieve.streaming.monitors import EmergingTermsJob, MonthlyTermCountsJob
from termsieve.streaming.replay import replay
from tests.brute_force import classify_line
from tests.builders import make_df
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.failures import stop_before_finishing

FIRST_BATCH_PREDICATE = "arrived_at < TIMESTAMP_NTZ '2023-01-01 00:00:00'"


def run_with_failure_and_restart(
    make_job, df, first_batch_predicate: str, failing_table: str, tmp_path
):
    """Stream ``df`` in two micro-batches, fail the second at ``failing_table``, then restart to retry it."""
    source_dir = str(tmp_path / "inbox")

    def run_available_now():
        job = make_job(str(tmp_path / "job"))
        stream = df.sparkSession.readStream.schema(df.schema).parquet(source_dir)
        job.start(stream, availableNow=True).awaitTermination()
        return job

    df.where(first_batch_predicate).write.parquet(source_dir)
    run_available_now()
    df.where(f"NOT ({first_batch_predicate})").write.mode("append").parquet(source_dir)
    expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
    with stop_before_finishing(failing_table), expect_failure:
        run_available_now()
    return run_available_now()


@pytest.fixture
def stopwords(spark, odd_dir):
    return load_standard_stopwords(spark, odd_dir)


def test_ingest_routes_each_line_to_exactly_one_table(
    spark, odd_dir, stopwords, tmp_path
):
    lines = read_table(spark, odd_dir, "review_lines")
    make_job = partial(IngestReviewsJob, spark, stopwords=stopwords)
    job = run_with_failure_and_restart(
        make_job, lines, "line_id < 100", "quarantine", tmp_path
    )
    ingested_df = job.result().withColumn("terms", join_words("terms"))
    assert_matches_sql(ingested_df, streams.STREAM_INGEST_REVIEWS_SQL, odd_dir)
    invalid_rows = [
        row for row in collect_sorted_rows(lines) if classify_line(row[2]) != "valid"
    ]
    assert_rows_equal(job.quarantine.read().select(lines.columns), invalid_rows)


def test_retry_after_publish_failure_does_not_double_count(
    spark, odd_dir, stopwords, tmp_path
):
    reviews = read_table(spark, odd_dir, "reviews")
    make_job = partial(RunningSelection, spark, stopwords=stopwords)
    job = run_with_failure_and_restart(
        make_job, reviews, FIRST_BATCH_PREDICATE, "selection", tmp_path
    )
    assert_matches_sql(job.result(), streams.STREAM_TOP_TERMS_SQL, odd_dir)
    dictionary_sql = f"SELECT term, term_index FROM ({MERGED_DICTIONARY_SQL})"
    assert_matches_sql(job.dictionary.read(), dictionary_sql, odd_dir)
    first_version_df = job.selection.read(1).select("n_docs").distinct()
    assert_rows_equal(
        first_version_df, [(reviews.where(FIRST_BATCH_PREDICATE).count(),)]
    )


def test_late_arriving_reviews_update_existing_monthly_counts(spark, odd_dir, tmp_path):
    watch_list = select_terms(load_review_counts(spark, odd_dir))
    make_job = partial(MonthlyTermCountsJob, spark, watch_list=watch_list)
    reviews = read_table(spark, odd_dir, "reviews")
    job = run_with_failure_and_restart(
        make_job, reviews, "review_id < 300", "counts", tmp_path
    )
    assert_matches_sql(job.result(), streams.STREAM_MONTHLY_TERM_COUNTS_SQL, odd_dir)


def test_monthly_counts_of_edge_case_reviews_are_read_in_one_pass(spark, tmp_path):
    # Synthetic reviews covering nulls, empty values, a duplicate and a late arrival.
    may = datetime(2020, 5, 9)
    june = datetime(2020, 6, 9)
    reviews = [
        (1, "A", "aa bb", may),
        (1, "A", "aa bb", may),
        (1, None, "aa", may),
        (2, "A", None, may),
        (2, "A", "aa", None),
        (2, "", "aa", june),
        (3, "A", "", june),
        (3, "unwatched", "aa", june),
        (3, "A", "aa", may),
    ]
    schema = (
        "delivery int, category string, review_text string, reviewed_at timestamp_ntz"
    )
    watched_pairs = [
        ("A", "aa"),
        ("A", "bb"),
        ("A", None),
        (None, "aa"),
        ("Unknown", "aa"),
        ("", "aa"),
    ]
    watch_list = make_df(spark, watched_pairs, "category string, term string")
    job = MonthlyTermCountsJob(spark, str(tmp_path), watch_list)
    counts = replay(make_df(spark, reviews, schema), "delivery", job)

    plan = get_physical_plan(counts)
    assert plan.count("FileScan") == len(list((tmp_path / "counts").iterdir())) == 3
    assert plan.count("Exchange") == 1
    expected = [
        (date(2020, 5, 1), "A", "aa", 3, 4),
        (date(2020, 5, 1), "A", "bb", 2, 4),
        (date(2020, 5, 1), "Unknown", "aa", 1, 1),
        (date(2020, 6, 1), "", "aa", 1, 1),
    ]
    assert_rows_equal(counts, expected)


def test_announcements_recover_from_failure_after_counts_commit(
    spark, odd_dir, stopwords, tmp_path
):
    reviews = read_table(spark, odd_dir, "reviews")
    make_job = partial(EmergingTermsJob, spark, stopwords=stopwords)
    job = run_with_failure_and_restart(
        make_job, reviews, FIRST_BATCH_PREDICATE, "announcements", tmp_path
    )
    emerging_terms = job.result().withColumnRenamed(
        "deciding_review_id", "tenth_review_id"
    )
    assert_matches_sql(emerging_terms, streams.STREAM_EMERGING_TERMS_SQL, odd_dir)


def test_upsert_ignores_stale_out_of_order_edits(spark, odd_dir, stopwords, tmp_path):
    make_job = partial(ReviewUpsertJob, spark, stopwords=stopwords)
    make_job(str(tmp_path / "job")).load(read_table(spark, odd_dir, "reviews"))
    edits = read_table(spark, odd_dir, "review_edits")
    job = run_with_failure_and_restart(
        make_job, edits, "edit_id > 60", "reviews", tmp_path
    )
    current_df = job.result().withColumn("terms", join_words("terms")).drop("edited_at")
    current_df = current_df.withColumnRenamed("edit_id", "last_edit_id")
    assert_matches_sql(current_df, streams.STREAM_REVIEW_EDITS_SQL, odd_dir)


def test_batch_without_valid_lines_leaves_selection_unchanged(spark, tmp_path):
    lines = ['{"category":"A","reviewText":"aa"}', '{"category":"B"}', "junk"]
    df = make_df(spark, enumerate(lines), "line_id bigint, raw_line string")
    job = RunningSelection(spark, str(tmp_path), Stopwords())
    assert_rows_equal(
        replay(df, "line_id", job, as_text=True), [("A", 1, "aa", 2.0, 2)]
    )


class BatchRecorder(StreamJob):
    """Streaming job that records the values in each micro-batch."""

    def __init__(self, job_dir):
        super().__init__(job_dir)
        self.batches = {}

    def process(self, batch_df, version):
        self.batches[version] = sorted(row.value for row in batch_df.collect())

    def result(self):
        return self.batches


def test_replay_delivers_rows_exactly_once_and_in_order(spark, tmp_path):
    df = spark.range(12).select((F.col("id") % 6).alias("value"))
    batches = replay(df, "value", BatchRecorder(str(tmp_path)))
    assert batches == {1: [0, 0, 1, 1], 2: [2, 2, 3, 3], 3: [4, 4, 5, 5]}
