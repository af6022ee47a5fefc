"""Streaming jobs that monitor reviews: monthly term counts and alerts for emerging terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsieve.operators.corpus import Corpus
from termsieve.operators.joins import SideTable
from termsieve.operators.ranking import top_k_per_group
from termsieve.operators.stopwords import Stopwords
from termsieve.session import checkpoint
from termsieve.sources.versioned import KeyedTable, VersionedTable
from termsieve.streaming.job import StreamJob

_PAIR_KEYS = ["category", "term"]
_CATEGORY_MONTH_KEYS = ["review_month", "category"]

# Terms are never empty, so the empty string can represent all reviews in a category.
_ALL_REVIEWS_SENTINEL = ""

_MONTHLY_SCHEMA = "review_month date, category string, term string, n bigint"
_ALERT_SCHEMA = (
    "category string, term string, first_review_id bigint, deciding_review_id bigint"
)


class MonthlyTermCountsJob(StreamJob):
    """Counts the (category, term) pairs in ``watch_list`` by the month of ``reviewed_at``.

    There is no watermark, because a review that arrives years late must still update its month. The
    state stays small regardless: one count per month and watched pair.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        watch_list: DataFrame,
        n_partitions: int | None = None,
    ) -> None:
        super().__init__(job_dir, n_partitions)
        key = ["review_month", *_PAIR_KEYS]
        self._counts = KeyedTable(
            spark, f"{job_dir}/counts", _MONTHLY_SCHEMA, key, _CATEGORY_MONTH_KEYS
        )
        term_and_sentinel = F.explode(
            F.array("term", F.lit(_ALL_REVIEWS_SENTINEL))
        ).alias("term")
        self._watched = SideTable(
            watch_list.select("category", term_and_sentinel).distinct()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        corpus = Corpus.of(stream).where(F.col("reviewed_at").isNotNull())
        corpus = corpus.with_columns(review_month=F.trunc("reviewed_at", "month"))
        return (
            corpus.word_rows("review_month", "category", review_marker=True)
            .fillna({"term": _ALL_REVIEWS_SENTINEL})
            .join(self._watched.for_join(), _PAIR_KEYS)
            .groupBy(self._counts.key)
            .agg(F.count("*").alias("n"))
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self._counts.append(batch, version)
        self._counts.tidy()

    def result(self) -> DataFrame:
        """Return monthly review counts per watched pair (``n_tc``) and its category (``n_c``)."""
        counts = self._counts.read()
        is_total = F.col("term") == _ALL_REVIEWS_SENTINEL
        # Each window partition has one row per watched term, regardless of the number of reviews.
        n_c = F.max(F.when(is_total, F.col("n"))).over(
            Window.partitionBy(*_CATEGORY_MONTH_KEYS)
        )
        return (
            counts.withColumn("n_c", n_c)
            .where(~is_total)
            .withColumnRenamed("n", "n_tc")
        )


class EmergingTermsJob(StreamJob):
    """Emits one alert per (category, term) pair, in the batch where it hits ``threshold`` reviews.

    Reviews are counted in ``arrived_at``, ``review_id`` order, which batches must follow. Running
    counts are stored in a table rather than in per-key state, so that each task can limit a
    frequent term to ``threshold`` rows before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        stopwords: Stopwords,
        threshold: int = 10,
    ) -> None:
        super().__init__(job_dir)
        self.announcements = VersionedTable(
            spark, f"{job_dir}/announcements", _ALERT_SCHEMA
        )
        self._tally = KeyedTable(
            spark, f"{job_dir}/tally", f"{_ALERT_SCHEMA}, n int", _PAIR_KEYS
        )
        self._stopwords = stopwords
        self._threshold = threshold

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("review_id", "arrived_at", "category", "review_text")

    def process(self, batch: DataFrame, version: int) -> None:
        order_cols = ["arrived_at", "review_id"]
        occurrences = Corpus.of(batch, self._stopwords).term_rows(
            "category", *order_cols
        )
        earliest = checkpoint(
            top_k_per_group(
                occurrences, _PAIR_KEYS, order_cols, self._threshold
            ).select(*_PAIR_KEYS, "rank", "review_id")
        )
        previous_counts = self._tally.look_up(earliest.where("rank = 1"), version - 1)
        running_count = F.coalesce("n", F.lit(0)) + F.col("rank")

        def get_review_id_at(position: int) -> Column:
            return F.max(F.when(running_count == position, F.col("review_id")))

        updated_counts = (
            earliest.join(previous_counts, _PAIR_KEYS, "left")
            .where(running_count <= self._threshold)
            .groupBy(_PAIR_KEYS)
            .agg(
                F.coalesce(F.max("first_review_id"), get_review_id_at(1)).alias(
                    "first_review_id"
                ),
                get_review_id_at(self._threshold).alias("deciding_review_id"),
                F.max(running_count).alias("n"),
            )
        )
        updated_counts = self._tally.append(updated_counts, version)
        self.announcements.append(
            updated_counts.where(F.col("n") == self._threshold), version
        )
        self._tally.tidy()
        self.announcements.tidy()

    def result(self) -> DataFrame:
        return self.announcements.read()
