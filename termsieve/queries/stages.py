"""Queries for the full pipeline from raw files to report, and for each stage on stored input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.count_table import (
    audit_counts,
    build_count_table,
    join_stored_totals,
)
from termsieve.operators.scoring import get_unscorable_pairs
from termsieve.plans import stages
from termsieve.queries.inputs import (
    load_review_corpus,
    temp_review_files,
    temp_stopword_file,
)
from termsieve.queries.sql_parts import (
    CHI2,
    LINE_CORPUS,
    REPORT_LINES,
    SELECTION,
    CLEANED_COUNTS,
    count_table_sql,
    rank_sql,
    selection_ctes,
)
from termsieve.session import new_scratch_path
from termsieve.sources.tables import read_table, get_table_path
from termsieve.sources.versioned import CountTable


def term_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on JSON Lines files and a stopword file; return the report lines."""
    with temp_review_files(spark, data_dir) as reviews_path, temp_stopword_file(
        spark, data_dir
    ) as stopwords_path:
        return stages.run_term_selection(
            spark, reviews_path, new_scratch_path(spark, "run"), stopwords_path
        )


TERM_SELECTION_REPORT_SQL = f"""WITH {LINE_CORPUS},
{selection_ctes("SELECT 0 AS part, category, terms FROM corpus")}, {REPORT_LINES}
SELECT line_no, category, terms, best_chi2, report_line FROM report"""


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting stage: scan the raw files once and store all four kinds of counts."""
    with temp_review_files(spark, data_dir) as reviews_path, temp_stopword_file(
        spark, data_dir
    ) as stopwords_path:
        return stages.count_stage(
            spark, reviews_path, new_scratch_path(spark, "counts"), stopwords_path
        )


FEATURE_COUNTS_SQL = f"WITH {LINE_CORPUS} {count_table_sql('corpus')}"

_SAVED_PAIRS = f"""{CLEANED_COUNTS},
summed AS (SELECT kind, category, term, sum(n)::BIGINT AS n FROM usable GROUP BY ALL),
counted AS (
    SELECT pair.category, pair.term, pair.n AS n_tc,
        coalesce(t.n, 0) AS n_t, coalesce(c.n, 0) AS n_c,
        coalesce((SELECT n FROM summed WHERE kind = 'N'), 0) AS n_docs
    FROM summed AS pair
    LEFT JOIN summed AS t ON t.kind = 'T' AND t.term = pair.term
    LEFT JOIN summed AS c ON c.kind = 'C' AND c.category = pair.category
    WHERE pair.kind = 'TC'
)"""


def score_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stage: write scores from stored counts without reading the reviews."""
    counts_path = get_table_path(data_dir, "saved_counts")
    return stages.score_stage(spark, counts_path, new_scratch_path(spark, "scores"))


SCORE_SAVED_COUNTS_SQL = f"""WITH {_SAVED_PAIRS}
SELECT category, term, {CHI2} AS chi2
FROM counted WHERE 0 < n_t AND n_t < n_docs AND 0 < n_c AND n_c < n_docs"""


def unscorable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pairs that the scoring stage silently drops, with the reason for each."""
    pairs = join_stored_totals(read_table(spark, data_dir, "saved_counts"))
    return get_unscorable_pairs(pairs).select("category", "term", "n_tc", "reason")


UNSCORABLE_PAIRS_SQL = f"""WITH {_SAVED_PAIRS}
SELECT category, term, n_tc,
    CASE
        WHEN n_t <= 0 THEN 'no_term_total' WHEN n_c <= 0 THEN 'no_category_total'
        WHEN n_docs <= 0 THEN 'no_corpus_total' WHEN n_t >= n_docs THEN 'term_everywhere'
        WHEN n_c >= n_docs THEN 'single_category'
    END AS reason
FROM counted WHERE reason IS NOT NULL"""


def saved_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies in stored counts before they are merged or scored."""
    return audit_counts(read_table(spark, data_dir, "saved_counts"))


SAVED_COUNTS_AUDIT_SQL = f"""WITH {CLEANED_COUNTS},
summed AS (SELECT batch_id, kind, category, term, sum(n) AS n FROM usable GROUP BY ALL),
checks(batch_id, check_name, subject, stated, derived) AS (
    SELECT batch_id, 'corpus', '', sum(n) FILTER (kind = 'N'), sum(n) FILTER (kind = 'C')
    FROM summed GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'term', term, sum(n) FILTER (kind = 'T'), sum(n) FILTER (kind = 'TC')
    FROM summed WHERE term IS NOT NULL GROUP BY batch_id, term
    UNION ALL
    SELECT batch_id, 'category', category, sum(n) FILTER (kind = 'C'), max(n) FILTER (kind = 'TC')
    FROM summed WHERE category IS NOT NULL GROUP BY batch_id, category
)
SELECT batch_id, check_name, subject, coalesce(stated, 0)::BIGINT AS stored_n,
    coalesce(derived, 0)::BIGINT AS derived_n
FROM checks WHERE if(check_name = 'category', stored_n < derived_n, stored_n <> derived_n)"""

_SAVED_SELECTION = f"""
selection AS (
    SELECT category, {rank_sql("category")}, term, chi2 FROM saved_scores
    WHERE category IS NOT NULL AND term IS NOT NULL AND isfinite(chi2) QUALIFY rank <= 75
)"""


def select_saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the selection stage: keep each category's top 75 stored scores, skipping invalid rows."""
    scores_path = get_table_path(data_dir, "saved_scores")
    return stages.select_stage(spark, scores_path, new_scratch_path(spark, "selection"))


SELECT_SAVED_SCORES_SQL = f"WITH {_SAVED_SELECTION} SELECT * FROM selection"


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report stage: write a stored selection to one text file and return its lines."""
    run_folder = stages.RunFolder(new_scratch_path(spark, "run"))
    stages.select_stage(
        spark, get_table_path(data_dir, "saved_scores"), run_folder.selection
    )
    lines = stages.run_report_stage(spark, run_folder.selection, run_folder.report)
    return lines.select("line_no", "category", "report_line")


WRITE_REPORT_SQL = f"""WITH {_SAVED_SELECTION}, {REPORT_LINES}
SELECT line_no, category, report_line FROM report"""


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the counts of ``reviews``, then score and select using only the stored tables."""
    run_folder = stages.RunFolder(new_scratch_path(spark, "run"))
    CountTable(spark, run_folder.counts).replace(
        build_count_table(load_review_corpus(spark, data_dir))
    )
    stages.score_stage(spark, run_folder.counts, run_folder.scores)
    return stages.select_stage(spark, run_folder.scores, run_folder.selection)


STAGE_TABLES_SQL = f"WITH {SELECTION} SELECT category, rank, term, chi2 FROM selection"
