"""Keep stored reviews and their counts in sync across inserts, updates and deletes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.operators.corpus import Corpus
from termsieve.operators.count_table import build_count_table, sum_counts
from termsieve.operators.edits import (
    EDIT_METADATA_SCHEMA,
    get_unapplied_edits,
    with_null_edit_metadata,
)
from termsieve.operators.stopwords import Stopwords
from termsieve.session import checkpoint
from termsieve.sources.tables import SCHEMAS
from termsieve.sources.versioned import CountTable, KeyedTable


class EditableCorpus:
    """A review table and its count table. Edits reprocess only the affected reviews.

    The count table's version is the commit point. Reviews are written first and read as of that
    version, so the two tables stay consistent if a job is interrupted at any point.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, stopwords: Stopwords
    ) -> None:
        schema = f"{SCHEMAS['reviews']}, {EDIT_METADATA_SCHEMA}"
        self._reviews = KeyedTable(spark, f"{base_dir}/reviews", schema, ["review_id"])
        self.counts = CountTable(spark, f"{base_dir}/counts")
        self._stopwords = stopwords

    def load(self, reviews: DataFrame) -> DataFrame:
        """Overwrite the review table with ``reviews``, then rebuild and return the counts."""
        version = self._next_version()
        stored = self._reviews.replace(with_null_edit_metadata(reviews), version)
        return self.counts.replace(
            build_count_table(Corpus.of(stored, self._stopwords)), version
        )

    def reviews(self) -> DataFrame:
        """Return current reviews with the ``edit_id`` and ``edited_at`` of their latest edit."""
        return (
            self._reviews.read(self._version())
            .where(~F.col("is_delete"))
            .drop("is_delete")
        )

    def apply(self, edits: DataFrame) -> int:
        """Apply edits not yet reflected in the table and return the number applied."""
        look_up = partial(self._reviews.look_up, version=self._version())
        pending = checkpoint(get_unapplied_edits(edits, look_up))
        n_pending = pending.count()
        if n_pending == 0:
            return 0

        version = self._next_version()
        before = checkpoint(look_up(pending))
        unchanged_columns = [
            name for name in before.columns if name not in pending.columns
        ]
        edited = pending.join(
            before.select("review_id", *unchanged_columns), "review_id", "left"
        )
        after = self._reviews.append(edited, version)

        deltas = before.withColumn("sign", F.lit(-1)).unionByName(
            after.withColumn("sign", F.lit(1))
        )
        corpus = Corpus.of(deltas.where(~F.col("is_delete")), self._stopwords)
        new_counts = sum_counts(
            self.counts.read().unionByName(build_count_table(corpus, "sign"))
        )
        self.counts.replace(new_counts.where(F.col("n") != 0), version)
        return n_pending

    def _version(self) -> int:
        version = self.counts.version()
        if version is None:
            raise FileNotFoundError(
                f"No reviews have been loaded into {self._reviews.path}"
            )
        return version

    def _next_version(self) -> int:
        version = self.counts.version()
        return 0 if version is None else version + 1
