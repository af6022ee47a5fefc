"""Streaming queries that replay a table in micro-batches, restarting the job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.text import join_words
from termsieve.models.naive_bayes import fit_naive_bayes
from termsieve.operators.selection import select_terms
from termsieve.queries.inputs import (
    load_review_corpus,
    load_review_counts,
    load_standard_stopwords,
)
from termsieve.queries.sql_parts import (
    VALIDATED_LINES,
    CORPUS,
    EDITED_REVIEWS,
    FULL_MODEL,
    LINE_CORPUS,
    SELECTION,
    STOPWORD_LISTS,
    count_table_sql,
    prediction_ctes,
    preprocessing_ctes,
)
from termsieve.session import new_scratch_path
from termsieve.sources.tables import read_table
from termsieve.streaming.counts import StreamingCountsJob, RunningSelection
from termsieve.streaming.edits import ReviewUpsertJob
from termsieve.streaming.lines import ClassifyReviewsJob, IngestReviewsJob
from termsieve.streaming.monitors import EmergingTermsJob, MonthlyTermCountsJob
from termsieve.streaming.replay import replay


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and preprocess incoming lines into a table, quarantining invalid ones."""
    job = IngestReviewsJob(
        spark,
        new_scratch_path(spark, "ingest"),
        load_standard_stopwords(spark, data_dir),
    )
    ingested_reviews = replay(
        read_table(spark, data_dir, "review_lines"), "line_id", job
    )
    return ingested_reviews.withColumn("terms", join_words("terms"))


STREAM_INGEST_REVIEWS_SQL = f"""WITH {LINE_CORPUS}
SELECT line_id, file_name, category, array_to_string(terms, ' ') AS terms FROM corpus"""


def stream_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update all four kinds of counts as JSON Lines files arrive in a folder."""
    job = StreamingCountsJob(
        spark,
        new_scratch_path(spark, "counts"),
        load_standard_stopwords(spark, data_dir),
    )
    return replay(
        read_table(spark, data_dir, "review_lines"), "line_id", job, as_text=True
    )


STREAM_FEATURE_COUNTS_SQL = f"WITH {LINE_CORPUS} {count_table_sql('corpus')}"


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each category's top 75 terms and the dictionary as new reviews arrive."""
    stopwords = load_standard_stopwords(spark, data_dir)
    job = RunningSelection(spark, new_scratch_path(spark, "selection"), stopwords)
    return replay(_read_reviews_for_replay(spark, data_dir), "arrived_at", job)


STREAM_TOP_TERMS_SQL = (
    f"WITH {SELECTION} SELECT category, rank, term, chi2, n_docs FROM selection"
)


def stream_monthly_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected terms by event-time month, handling late and out-of-order reviews."""
    selected_terms = select_terms(load_review_counts(spark, data_dir))
    parallelism = spark.sparkContext.defaultParallelism
    job = MonthlyTermCountsJob(
        spark, new_scratch_path(spark, "monthly"), selected_terms, parallelism
    )
    return replay(_read_reviews_for_replay(spark, data_dir), "arrived_at", job)


STREAM_MONTHLY_TERM_COUNTS_SQL = f"""WITH {SELECTION},
dated AS (
    SELECT date_trunc('month', reviewed_at)::DATE AS review_month, category, terms,
        count(*) OVER (PARTITION BY review_month, category) AS n_c
    FROM corpus WHERE reviewed_at IS NOT NULL
)
SELECT review_month, category, term, count(*) AS n_tc, n_c
FROM (SELECT review_month, category, n_c, unnest(terms) AS term FROM dated)
SEMI JOIN selection USING (category, term) GROUP BY ALL"""


def stream_emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each (category, term) pair once, when it reaches ten reviews and is worth scoring."""
    stopwords = load_standard_stopwords(spark, data_dir)
    job = EmergingTermsJob(spark, new_scratch_path(spark, "emerging"), stopwords)
    emerging_terms = replay(
        _read_reviews_for_replay(spark, data_dir), "arrived_at", job
    )
    return emerging_terms.withColumnRenamed("deciding_review_id", "tenth_review_id")


STREAM_EMERGING_TERMS_SQL = f"""WITH {CORPUS}
SELECT category, term, ids[1] AS first_review_id, ids[10] AS tenth_review_id
FROM (
    SELECT category, term, list(review_id ORDER BY arrived_at, review_id) AS ids
    FROM (SELECT review_id, arrived_at, category, unnest(terms) AS term FROM corpus) GROUP BY ALL
)
WHERE len(ids) >= 10"""


def stream_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert or delete preprocessed reviews, handling duplicate and out-of-order edits."""
    job = ReviewUpsertJob(
        spark,
        new_scratch_path(spark, "edited"),
        load_standard_stopwords(spark, data_dir),
    )
    job.load(read_table(spark, data_dir, "reviews"))
    current_reviews = replay(
        read_table(spark, data_dir, "review_edits"), "edit_id", job
    )
    return current_reviews.select(
        "review_id",
        "category",
        join_words("terms").alias("terms"),
        F.col("edit_id").alias("last_edit_id"),
    )


STREAM_REVIEW_EDITS_SQL = f"""WITH {STOPWORD_LISTS}, {EDITED_REVIEWS}, {preprocessing_ctes("edited")}
SELECT review_id, category, array_to_string(terms, ' ') AS terms, edit_id AS last_edit_id
FROM corpus"""


def stream_classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each incoming line using a model trained and saved beforehand."""
    model_folder = new_scratch_path(spark, "model")
    fit_naive_bayes(load_review_corpus(spark, data_dir)).save(model_folder)
    job = ClassifyReviewsJob(spark, new_scratch_path(spark, "classified"), model_folder)
    return replay(read_table(spark, data_dir, "review_lines"), "line_id", job)


STREAM_CLASSIFY_REVIEWS_SQL = f"""WITH {FULL_MODEL},
{VALIDATED_LINES}, {preprocessing_ctes("valid", "arrived")},
{prediction_ctes("SELECT 0 AS part, line_id AS id, category, terms FROM arrived")}
SELECT id AS line_id, category, predicted, probability FROM predictions"""


def _read_reviews_for_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews")
    return reviews.select(
        "review_id", "category", "review_text", "reviewed_at", "arrived_at"
    )
