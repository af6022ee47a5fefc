"""Streaming jobs that maintain the count table and the term selection derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.corpus import Corpus
from termsieve.operators.count_table import build_count_table, join_stored_totals
from termsieve.operators.dictionary import DICTIONARY_SCHEMA
from termsieve.operators.scoring import score
from termsieve.operators.selection import (
    SELECTION_SCHEMA,
    TERMS_PER_CATEGORY,
    select_top_terms,
    merge_selections,
)
from termsieve.operators.stopwords import Stopwords
from termsieve.sources.dumps import REVIEW_FIELDS, parse_valid_reviews
from termsieve.sources.versioned import CountTable, VersionedTable
from termsieve.streaming.job import StreamJob


class StreamingCountsJob(StreamJob):
    """Appends each batch's counts to a count table, which the scoring stage can read at any time.

    The stream has either JSON lines in ``raw_line``, or ``category`` and ``review_text``. A batch
    writes only its own counts, so its cost does not grow with the table's history.
    """

    def __init__(self, spark: SparkSession, job_dir: str, stopwords: Stopwords) -> None:
        super().__init__(job_dir)
        self.counts = CountTable(spark, f"{job_dir}/counts")
        self._stopwords = stopwords

    def prepare(self, stream: DataFrame) -> DataFrame:
        reviews = (
            parse_valid_reviews(stream) if "raw_line" in stream.columns else stream
        )
        return reviews.select(*REVIEW_FIELDS)

    def process(self, batch: DataFrame, version: int) -> None:
        self.counts.append(
            build_count_table(Corpus.of(batch, self._stopwords)), version
        )
        self.counts.tidy()

    def result(self) -> DataFrame:
        return self.counts.read()


class RunningSelection(StreamingCountsJob):
    """Updates the counts and publishes a full ``selection`` and ``dictionary`` after each batch.

    Every new review changes the total review count N and therefore every score, so all stored
    counts are rescored.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        stopwords: Stopwords,
        k: int = TERMS_PER_CATEGORY,
    ) -> None:
        super().__init__(spark, job_dir, stopwords)
        schema = f"{SELECTION_SCHEMA}, n_docs bigint"
        self.selection = VersionedTable(spark, f"{job_dir}/selection", schema)
        self.dictionary = VersionedTable(
            spark, f"{job_dir}/dictionary", DICTIONARY_SCHEMA
        )
        self._k = k

    def process(self, batch: DataFrame, version: int) -> None:
        super().process(batch, version)
        scores = score(join_stored_totals(self.counts.read_as_input()))
        selection = self.selection.replace(select_top_terms(scores, self._k), version)
        self.dictionary.replace(merge_selections(selection), version)
        self.selection.tidy()
        self.dictionary.tidy()

    def result(self) -> DataFrame:
        return self.selection.read()
