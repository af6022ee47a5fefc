"""Incrementally merge new review files into a stored count table without a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.corpus import Corpus
from termsieve.operators.count_table import build_count_table, sum_counts
from termsieve.operators.joins import SideTable
from termsieve.operators.stopwords import Stopwords
from termsieve.sources.dumps import parse_valid_reviews
from termsieve.sources.versioned import CountTable, VersionedTable


class IncrementalCounts:
    """A count table and a manifest of the files merged into it.

    The count table's version is the commit point. File names are written first and read as of
    that version, so an interrupted merge has no effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.counts = CountTable(spark, f"{base_dir}/counts")
        self._files = VersionedTable(
            spark, f"{base_dir}/merged_files", "file_name string"
        )

    def start_from(self, counts: DataFrame) -> DataFrame:
        """Initialize the table from ``counts``, summed across batches; return the stored counts."""
        if self.counts.version() is not None:
            raise FileExistsError(f"{self.counts.path} already holds counts")
        return self.counts.replace(sum_counts(counts), version=0)

    def merged_files(self) -> DataFrame:
        """Return the ``file_name`` of every file included in the counts."""
        return self._files.read(self._version())

    def merge(self, lines: DataFrame, stopwords: Stopwords) -> int:
        """Merge counts from complete files, given as rows of ``file_name`` and ``raw_line``.

        Previously merged file names are skipped. Returns the number of files added.
        """
        input_files = lines.select("file_name").distinct()
        new_files = SideTable(
            input_files.join(self.merged_files(), "file_name", "left_anti")
        )
        if new_files.n_rows > 0:
            new_lines = lines.join(new_files.for_join(), "file_name", "left_semi")
            deltas = build_count_table(
                Corpus.of(parse_valid_reviews(new_lines), stopwords)
            )
            version = self._version() + 1
            self._files.append(new_files.rows, version)
            self.counts.replace(
                sum_counts(self.counts.read().unionByName(deltas)), version
            )
        return new_files.n_rows

    def _version(self) -> int:
        return self.counts.version() or 0
