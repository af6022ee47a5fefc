"""Apply a stream of edits to a table of preprocessed reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.operators.corpus import Corpus
from termsieve.operators.edits import (
    EDIT_METADATA_SCHEMA,
    get_unapplied_edits,
    with_null_edit_metadata,
)
from termsieve.operators.stopwords import Stopwords
from termsieve.sources.versioned import KeyedTable
from termsieve.streaming.job import INITIAL_VERSION, StreamJob

_REVIEW_SCHEMA = (
    f"review_id bigint, category string, terms array<string>, {EDIT_METADATA_SCHEMA}"
)


class ReviewUpsertJob(StreamJob):
    """Upserts and deletes reviews as edits arrive, tolerating duplicate and out-of-order edits.

    A batch writes only the reviews that it changes. Call ``load`` once, before the first start.
    """

    def __init__(self, spark: SparkSession, job_dir: str, stopwords: Stopwords) -> None:
        super().__init__(job_dir)
        self.table = KeyedTable(
            spark, f"{job_dir}/reviews", _REVIEW_SCHEMA, ["review_id"]
        )
        self._stopwords = stopwords

    def load(self, reviews: DataFrame) -> None:
        """Write the initial snapshot of reviews that the edits apply to."""
        self.table.replace(
            self._preprocessed(with_null_edit_metadata(reviews)), INITIAL_VERSION
        )

    def process(self, batch: DataFrame, version: int) -> None:
        new_edits = get_unapplied_edits(
            batch, lambda edits: self.table.look_up(edits, version - 1)
        )
        self.table.append(self._preprocessed(new_edits), version)
        self.table.tidy()

    def result(self) -> DataFrame:
        """Return the non-deleted reviews; ``edit_id`` is the last edit applied to each, if any."""
        return self.table.read().where(~F.col("is_delete")).drop("is_delete")

    def _preprocessed(self, reviews: DataFrame) -> DataFrame:
        return Corpus.of(reviews, self._stopwords).terms()
