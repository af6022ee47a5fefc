"""Queries that load stopword lists and evaluate their effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.analysis import stopword_lists
from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import count_terms
from termsieve.operators.stopwords import normalize_stopword_entries
from termsieve.queries.inputs import (
    STANDARD_LIST_NAME,
    load_review_corpus,
    load_review_counts,
)
from termsieve.queries.sql_parts import (
    CORPUS,
    OVERALL_SCORES,
    SEPARATORS,
    STOPWORD_LISTS,
    selection_ctes,
)
from termsieve.session import new_scratch_path
from termsieve.sources.lines import write_lines
from termsieve.sources.stopword_files import read_stopword_lists
from termsieve.sources.tables import read_table


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each stopword list from text files as the normalized word set that text jobs use."""
    folder = new_scratch_path(spark, "stopwords")
    write_lines(
        read_table(spark, data_dir, "stopword_lines"), folder, subfolder_per="list_name"
    )
    return read_stopword_lists(spark, folder).select("list_name", "word")


READ_STOPWORDS_SQL = f"WITH {STOPWORD_LISTS} SELECT list_name, word FROM lists"


def stopword_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each list's stopwords and flag whether each can ever remove a term."""
    stopword_entries = normalize_stopword_entries(
        read_table(spark, data_dir, "stopword_lines").drop("line_id")
    )
    return stopword_lists.compute_stopword_usage(
        load_review_corpus(spark, data_dir), stopword_entries
    )


STOPWORD_USAGE_SQL = f"""WITH {CORPUS}
SELECT list_name, word, count(review_id) AS n_occurrences, count(DISTINCT review_id) AS n_reviews,
    length(word) > 1 AND NOT regexp_matches(word, '[{SEPARATORS}]') AS can_remove
FROM lists LEFT JOIN (SELECT review_id, unnest(tokens) AS word FROM corpus) USING (word)
GROUP BY list_name, word"""


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag frequent terms that are nearly independent of the category as stopword candidates."""
    return stopword_lists.stopword_candidates(load_review_counts(spark, data_dir))


STOPWORD_CANDIDATES_SQL = f"""WITH {OVERALL_SCORES}
SELECT term, n_t, if(n_t = n_docs, 0, sqrt(chi2 / n_docs)) AS cramers_v,
    cramers_v <= 0.1 AS is_candidate
FROM overall WHERE 50 * n_t >= n_docs"""


def stopword_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select terms with each stopword list and with none; flag pairs selected with 'standard'."""
    counts = count_terms(Corpus.of(read_table(spark, data_dir, "reviews")))
    lines = read_table(spark, data_dir, "stopword_lines")
    comparison = stopword_lists.compare_stopword_lists(
        counts, lines, STANDARD_LIST_NAME
    )
    return comparison.withColumnRenamed("in_baseline", "in_standard")


_UNDER_EACH_LIST = """
SELECT [list_name] AS part, category,
    list_filter(words, lambda t: NOT list_contains(entries, t)) AS terms
FROM corpus, choices"""

STOPWORD_LIST_COMPARISON_SQL = f"""WITH {CORPUS},
names AS (SELECT list_name FROM stopword_lines UNION SELECT NULL UNION SELECT 'standard'),
choices AS (
    SELECT list_name, list(coalesce(word, '')) AS entries
    FROM names LEFT JOIN lists USING (list_name) GROUP BY list_name
),
{selection_ctes(_UNDER_EACH_LIST)}
SELECT part[1] AS list_name, category, rank, term, chi2,
    bool_or(part[1] IS NOT DISTINCT FROM 'standard') OVER (PARTITION BY category, term)
        AS in_standard
FROM selection QUALIFY part[1] IS NULL OR part[1] IN (SELECT list_name FROM stopword_lines)"""
