"""Stateless streaming jobs that ingest and classify review lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.models.classifier import Classifier
from termsieve.operators.corpus import Corpus
from termsieve.operators.stopwords import Stopwords
from termsieve.plans.ingest import QUARANTINE_SCHEMA
from termsieve.sources import dumps
from termsieve.sources.versioned import VersionedTable
from termsieve.streaming.job import StreamJob

INGESTED_SCHEMA = (
    "line_id bigint, file_name string, category string, terms array<string>"
)
PREDICTION_SCHEMA = (
    "line_id bigint, category string, predicted string, probability double"
)


class IngestReviewsJob(StreamJob):
    """Appends preprocessed valid lines to ``reviews`` and raw rejected lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, job_dir: str, stopwords: Stopwords) -> None:
        super().__init__(job_dir)
        self.reviews = VersionedTable(spark, f"{job_dir}/reviews", INGESTED_SCHEMA)
        self.quarantine = VersionedTable(
            spark, f"{job_dir}/quarantine", QUARANTINE_SCHEMA
        )
        self._stopwords = stopwords

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Keep the raw text only for rejected lines, which halves the size of the cached batch.
        rejected_text = F.when(F.col("verdict") != dumps.VALID, F.col("raw_line"))
        return dumps.validate_lines(stream).withColumn("raw_line", rejected_text)

    def process(self, batch: DataFrame, version: int) -> None:
        is_valid = F.col("verdict") == dumps.VALID
        batch.persist()
        try:
            self.reviews.append(
                Corpus.of(batch.where(is_valid), self._stopwords).terms(), version
            )
            self.quarantine.append(batch.where(~is_valid), version)
        finally:
            batch.unpersist()
        self.reviews.tidy()
        self.quarantine.tidy()

    def result(self) -> DataFrame:
        return self.reviews.read()


class ClassifyReviewsJob(StreamJob):
    """Appends a predicted category for each valid line, using the model saved in ``model_dir``."""

    def __init__(self, spark: SparkSession, job_dir: str, model_dir: str) -> None:
        super().__init__(job_dir)
        self.predictions = VersionedTable(
            spark, f"{job_dir}/predictions", PREDICTION_SCHEMA
        )
        self._model = Classifier.load(spark, model_dir)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return dumps.parse_valid_reviews(stream).select("line_id", *dumps.REVIEW_FIELDS)

    def process(self, batch: DataFrame, version: int) -> None:
        predictions = self._model.classify(Corpus.of(batch), "line_id", "category")
        self.predictions.append(predictions, version)
        self.predictions.tidy()

    def result(self) -> DataFrame:
        return self.predictions.read()
