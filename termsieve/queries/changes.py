"""Queries for corpus edits, drift over time and selection stability under resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.analysis import deliveries, drift
from termsieve.operators.count_table import compare_counts
from termsieve.plans.corrections import EditableCorpus
from termsieve.queries.inputs import load_review_corpus, load_standard_stopwords
from termsieve.queries.sql_parts import (
    VALIDATED_LINES,
    CHI2,
    CORPUS,
    EDITED_REVIEWS,
    count_table_sql,
    preprocessing_ctes,
    rank_sql,
    selection_ctes,
)
from termsieve.session import new_scratch_path
from termsieve.sources.tables import read_table

_BOTH_STATES = (
    f"{CORPUS}, {EDITED_REVIEWS}, {preprocessing_ctes('edited', 'corrected')}"
)


def apply_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reviews and their counts, apply edits to both, and return the changed counts."""
    stopwords = load_standard_stopwords(spark, data_dir)
    store = EditableCorpus(spark, new_scratch_path(spark, "corpus"), stopwords)
    before = store.load(read_table(spark, data_dir, "reviews"))
    store.apply(read_table(spark, data_dir, "review_edits"))
    return compare_counts(before, store.counts.read()).where(
        F.col("n_before") != F.col("n_after")
    )


APPLY_REVIEW_EDITS_SQL = f"""WITH {_BOTH_STATES}
SELECT kind, category, term, sum(old)::BIGINT AS n_before, sum(new)::BIGINT AS n_after
FROM (
    SELECT *, n AS old, 0 AS new FROM ({count_table_sql("corpus")})
    UNION ALL SELECT *, 0, n FROM ({count_table_sql("corrected")})
)
GROUP BY kind, category, term HAVING n_before <> n_after"""


def selection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's selected terms and ranks before and after applying the edits."""
    return drift.selection_changes(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "review_edits"),
        load_standard_stopwords(spark, data_dir),
    )


_OLD_AND_NEW = """
SELECT 'old' AS part, category, terms FROM corpus
UNION ALL SELECT 'new', category, terms FROM corrected"""

SELECTION_CHANGES_SQL = f"""WITH {_BOTH_STATES}, {selection_ctes(_OLD_AND_NEW)}
SELECT category, term, old.rank AS old_rank, new.rank AS new_rank,
    old.chi2 AS old_chi2, new.chi2 AS new_chi2,
    CASE
        WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
        WHEN old_rank <> new_rank THEN 'moved' ELSE 'same'
    END AS movement
FROM (FROM selection WHERE part = 'old') AS old
FULL JOIN (FROM selection WHERE part = 'new') AS new USING (category, term)"""


def yearly_selection_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare selections year over year to detect when a dictionary becomes stale."""
    return drift.compute_yearly_drift(load_review_corpus(spark, data_dir)).select(
        "review_year", "category", "rank", "term", "chi2", "previous_rank", "n_years"
    )


_BY_YEAR = """
SELECT year(reviewed_at)::INTEGER AS part, category, terms FROM corpus WHERE part IS NOT NULL"""

YEARLY_SELECTION_DRIFT_SQL = f"""WITH {CORPUS}, {selection_ctes(_BY_YEAR)}
SELECT part AS review_year, category, rank, term, chi2, previous_rank,
    count(*) OVER (PARTITION BY category, term) AS n_years
FROM selection
LEFT JOIN (SELECT part + 1 AS part, category, term, rank AS previous_rank FROM selection)
    USING (part, category, term)"""


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top rising terms per category and quarter, relative to the prior four quarters."""
    return drift.trending_terms(load_review_corpus(spark, data_dir)).select(
        "category", "quarter_start", "rank", "term", "n_now", "n_before", "chi2"
    )


TRENDING_TERMS_SQL = f"""WITH {CORPUS},
periods AS (
    SELECT category, terms, age = 0 AS is_now,
        (date_trunc('quarter', reviewed_at) + to_months(3 * age::INTEGER))::DATE AS quarter_start
    FROM corpus, range(5) AS ages(age) WHERE reviewed_at IS NOT NULL
),
sizes AS (
    SELECT category, quarter_start, count(*) FILTER (is_now) AS n_c, count(*) AS n_docs
    FROM periods GROUP BY ALL
),
pairs AS (
    SELECT category, quarter_start, term, count(*) FILTER (is_now) AS n_tc, count(*) AS n_t
    FROM (SELECT category, quarter_start, is_now, unnest(terms) AS term FROM periods) GROUP BY ALL
),
rising AS (
    SELECT *, {CHI2} AS chi2 FROM pairs JOIN sizes USING (category, quarter_start)
    WHERE n_tc * (n_docs - n_c) > (n_t - n_tc) * n_c
)
SELECT category, quarter_start, {rank_sql("category, quarter_start")}, term,
    n_tc AS n_now, n_t - n_tc AS n_before, chi2
FROM rising QUALIFY rank <= 75"""


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently terms are selected when each of five folds is held out."""
    return drift.compute_selection_stability(load_review_corpus(spark, data_dir))


_WITHOUT_EACH_FOLD = """
SELECT part, category, terms FROM corpus, range(-1, 5) AS folds(part)
WHERE (review_id % 5 + 5) % 5 <> part"""

SELECTION_STABILITY_SQL = f"""WITH {CORPUS}, {selection_ctes(_WITHOUT_EACH_FOLD)}
SELECT category, term, min(rank) FILTER (part < 0) AS full_rank,
    (count(*) FILTER (part >= 0))::INTEGER AS n_selected,
    min(rank) FILTER (part >= 0) AS best_rank, max(rank) FILTER (part >= 0) AS worst_rank
FROM selection GROUP BY category, term"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each input file's divergence from the corpus to detect anomalies before merging."""
    lines = read_table(spark, data_dir, "review_lines")
    return deliveries.delivery_drift(lines, load_review_corpus(spark, data_dir))


DELIVERY_DRIFT_SQL = f"""WITH {CORPUS}, {VALIDATED_LINES}, {preprocessing_ctes("valid", "delivered")},
items AS (
    SELECT file_name, false AS is_term, category AS name FROM delivered
    UNION ALL SELECT file_name, true, unnest(terms) FROM delivered
    UNION ALL SELECT NULL, false, category FROM corpus
    UNION ALL SELECT NULL, true, unnest(terms) FROM corpus
),
mixes AS (
    SELECT file_name, is_term, name, count(*) AS n,
        n / sum(n) OVER (PARTITION BY file_name, is_term) AS share
    FROM items GROUP BY file_name, is_term, name
),
files AS (SELECT DISTINCT file_name FROM review_lines),
usual AS (
    SELECT files.file_name, is_term, name, share AS q
    FROM files, mixes WHERE mixes.file_name IS NULL
),
kinds AS (
    SELECT file_name, is_term, sum(n)::BIGINT AS total, count(n) AS n_items,
        count(*) FILTER (q IS NULL) AS n_new,
        (sum(share * log2(2 * share / (share + coalesce(q, 0))))
            + sum(q * log2(2 * q / (coalesce(share, 0) + q)))) / 2 AS divergence
    FROM mixes FULL JOIN usual USING (file_name, is_term, name) GROUP BY file_name, is_term
)
SELECT file_name, coalesce(c.total, 0) AS n_reviews, coalesce(t.n_items, 0) AS n_terms,
    coalesce(t.n_new, 0) AS n_new_terms, coalesce(c.n_new, 0) AS n_new_categories,
    c.divergence AS category_divergence, t.divergence AS term_divergence
FROM files
LEFT JOIN (FROM kinds WHERE NOT is_term) AS c USING (file_name)
LEFT JOIN (FROM kinds WHERE is_term) AS t USING (file_name)"""
