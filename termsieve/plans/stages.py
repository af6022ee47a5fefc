"""Term selection in four stages: count, score, select and report.

Each stage writes its output and can run independently. ``run_term_selection`` runs them in order
and can resume an interrupted run. Only the first stage reads the reviews, in a single pass.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.corpus import Corpus
from termsieve.operators.count_table import build_count_table, join_stored_totals
from termsieve.operators.report import build_report_lines
from termsieve.operators.scoring import SCORE_SCHEMA, score
from termsieve.operators.selection import (
    SELECTION_SCHEMA,
    TERMS_PER_CATEGORY,
    select_top_terms,
    filter_valid_scores,
)
from termsieve.sources.dumps import parse_valid_reviews
from termsieve.sources.filesystem import FileSystem
from termsieve.sources.lines import read_lines, write_single_file
from termsieve.sources.stopword_files import read_stopwords
from termsieve.sources.versioned import CountTable, VersionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunFolder:
    """Output paths for the stages of a run."""

    root: str

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def scores(self) -> str:
        return f"{self.root}/scores"

    @property
    def selection(self) -> str:
        return f"{self.root}/selection"

    @property
    def report(self) -> str:
        return f"{self.root}/report.txt"


def get_score_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of the scoring stage."""
    return VersionedTable(spark, path, SCORE_SCHEMA)


def get_selection_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of the selection stage."""
    return VersionedTable(spark, path, SELECTION_SCHEMA)


def count_stage(
    spark: SparkSession,
    reviews_path: str,
    output_path: str,
    stopwords_path: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Build and write a count table from JSON Lines review files, skipping invalid lines."""
    reviews = parse_valid_reviews(read_lines(spark, reviews_path))
    corpus = Corpus.of(reviews, read_stopwords(spark, stopwords_path))
    return CountTable(spark, output_path).replace(build_count_table(corpus), version)


def score_stage(
    spark: SparkSession, counts_path: str, output_path: str, version: int | None = None
) -> DataFrame:
    """Compute and write chi-square scores from one or more batches of stored counts."""
    pairs = join_stored_totals(CountTable(spark, counts_path).read_as_input())
    return get_score_table(spark, output_path).replace(score(pairs), version)


def select_stage(
    spark: SparkSession,
    scores_path: str,
    output_path: str,
    k: int = TERMS_PER_CATEGORY,
    version: int | None = None,
) -> DataFrame:
    """Write the top ``k`` terms per category from the stored scores, skipping invalid rows."""
    scores = filter_valid_scores(get_score_table(spark, scores_path).read_as_input())
    return get_selection_table(spark, output_path).replace(
        select_top_terms(scores, k), version
    )


def run_report_stage(
    spark: SparkSession, selection_path: str, report_path: str
) -> DataFrame:
    """Write a stored selection as a text report to ``report_path`` and return its lines."""
    lines = build_report_lines(
        filter_valid_scores(get_selection_table(spark, selection_path).read_as_input())
    )
    write_single_file(lines, "report_line", "line_no", report_path)
    return lines


def run_term_selection(
    spark: SparkSession,
    reviews_path: str,
    output_folder: str,
    stopwords_path: str | None = None,
    *,
    k: int = TERMS_PER_CATEGORY,
    resume: bool = False,
) -> DataFrame:
    """Run the full pipeline (``run_stages``, then the report stage) and return the report lines."""
    paths = run_stages(
        spark, reviews_path, output_folder, stopwords_path, k=k, resume=resume
    )
    return run_report_stage(spark, paths.selection, paths.report)


def run_stages(
    spark: SparkSession,
    reviews_path: str,
    output_folder: str,
    stopwords_path: str | None = None,
    *,
    k: int = TERMS_PER_CATEGORY,
    resume: bool = False,
    until: str = "select",
) -> RunFolder:
    """Run the 'count', 'score' and 'select' stages in order, up to and including ``until``.

    With ``resume``, stages completed by the previous run in this folder are skipped. Execution
    restarts from the first stage that is incomplete or whose arguments have changed.
    """
    paths = RunFolder(output_folder)
    stages = {
        "count": _Stage(
            CountTable(spark, paths.counts),
            partial(count_stage, spark, reviews_path, paths.counts, stopwords_path),
            settings=(reviews_path, stopwords_path),
        ),
        "score": _Stage(
            get_score_table(spark, paths.scores),
            partial(score_stage, spark, paths.counts, paths.scores),
        ),
        "select": _Stage(
            get_selection_table(spark, paths.selection),
            partial(select_stage, spark, paths.scores, paths.selection, k),
            settings=(k,),
        ),
    }
    if until not in stages:
        raise ValueError(f"until must be one of {', '.join(stages)}, not {until}")

    # Writing a version newer than any in the folder invalidates all downstream outputs.
    new_version = max(stage.table.next_version() for stage in stages.values())
    input_version = 0
    for name, stage in stages.items():
        if resume and stage.is_finished(input_version):
            logger.info("Keeping %s", stage.table.path)
        else:
            stage.run(new_version)
        if name == until:
            break
        input_version = stage.table.version()
    return paths


@dataclass(frozen=True)
class _Stage:
    """A pipeline stage whose ``job`` writes a version of ``table`` and depends on ``settings``."""

    table: VersionedTable
    job: Callable[[int], DataFrame]
    settings: tuple = ()

    def run(self, version: int) -> None:
        logger.info("Writing %s", self.table.path)
        self.job(version)
        FileSystem(self.table.spark).touch(self._receipt(version))

    def is_finished(self, input_version: int) -> bool:
        """Return whether the latest attempt completed with the current input and settings."""
        version = self.table.next_version() - 1
        has_success_marker = FileSystem(self.table.spark).exists(self._receipt(version))
        return has_success_marker and version >= input_version

    def _receipt(self, version: int) -> str:
        digest = hashlib.sha256(repr(self.settings).encode()).hexdigest()
        return f"{self.table.path}/_run-{version}-{digest[:16]}"
