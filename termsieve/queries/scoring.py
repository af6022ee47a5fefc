"""Queries for each counting and scoring step on the ``reviews`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.analysis.significance import compute_pair_significance
from termsieve.operators import scoring
from termsieve.operators.counting import count_pairs, count_vocabulary
from termsieve.queries.inputs import load_review_corpus, load_review_counts
from termsieve.queries.sql_parts import SELECTION


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus size N, including duplicate reviews and reviews without terms."""
    return load_review_corpus(spark, data_dir).reviews.agg(F.count("*").alias("n_docs"))


DOCUMENT_COUNT_SQL = "SELECT count(*) AS n_docs FROM reviews"


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance: each category's review count and share of the corpus."""
    totals = load_review_counts(spark, data_dir).label_totals()
    return totals.withColumn("share", F.col("n_c") / F.col("n_docs"))


CATEGORY_COUNTS_SQL = f"""WITH {SELECTION}
SELECT category, n_c, n_docs, n_c / n_docs AS share FROM sizes"""


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's document frequency and the number of categories it occurs in."""
    return count_vocabulary(count_pairs(load_review_corpus(spark, data_dir)))


TERM_COUNTS_SQL = f"""WITH {SELECTION}
SELECT term, count(*) AS n_t, count(DISTINCT category) AS n_categories FROM uses GROUP BY term"""


def term_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that contain each term, per category."""
    return count_pairs(load_review_corpus(spark, data_dir))


TERM_CATEGORY_COUNTS_SQL = f"WITH {SELECTION} SELECT category, term, n_tc FROM pairs"


def join_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each (category, term) count with the term's corpus-wide document frequency."""
    counts = load_review_counts(spark, data_dir)
    return counts.with_term_totals(counts.pairs)


JOIN_TERM_TOTALS_SQL = f"WITH {SELECTION} SELECT category, term, n_tc, n_t FROM pairs"


def join_corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each (category, term) count with the category and corpus totals."""
    counts = load_review_counts(spark, data_dir)
    return counts.with_label_totals(counts.pairs)


JOIN_CORPUS_TOTALS_SQL = (
    f"WITH {SELECTION} SELECT category, term, n_tc, n_c, n_docs FROM counted"
)


def scorable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose chi-square score is defined, with all four counts."""
    pairs = scoring.filter_scorable_pairs(
        load_review_counts(spark, data_dir).with_totals()
    )
    return pairs.select("category", "term", "n_tc", "n_t", "n_c", "n_docs")


SCORABLE_PAIRS_SQL = (
    f"WITH {SELECTION} SELECT category, term, n_tc, n_t, n_c, n_docs FROM scores"
)


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-vs-rest contingency table for each observed (category, term) pair."""
    cells = scoring.with_contingency_cells(
        load_review_counts(spark, data_dir).with_totals()
    )
    return cells.select("category", "term", "a", "b", "c", "d")


_CELLS = "n_tc AS a, n_t - a AS b, n_c - a AS c, n_docs - a - b - c AS d"

CONTINGENCY_TABLE_SQL = f"WITH {SELECTION} SELECT category, term, {_CELLS} FROM counted"


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's chi-square score for every category it occurs in."""
    scores = scoring.score(load_review_counts(spark, data_dir).with_totals())
    return scores.select("category", "term", "chi2")


CHI_SQUARE_SQL = f"WITH {SELECTION} SELECT category, term, chi2 FROM scores"


def association_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phi, PMI, log odds ratio and information gain for each scored pair."""
    measures = scoring.with_association_measures(
        load_review_counts(spark, data_dir).with_totals()
    )
    return measures.select(
        "category", "term", "phi", "pmi", "log_odds", "information_gain"
    )


ASSOCIATION_MEASURES_SQL = f"""WITH {SELECTION}
SELECT category, term, (a * d - b * c) / sqrt((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) AS phi,
    ln(a * n / ((a + b) * (a + c))) AS pmi,
    ln((a + 0.5)::DOUBLE * (d + 0.5) / ((b + 0.5)::DOUBLE * (c + 0.5))) AS log_odds,
    list_sum([
        if(x[1] = 0, 0, x[1] / n * ln(x[1] * n / (x[2] * x[3])))
        FOR x IN [[a, a + b, a + c], [b, a + b, b + d], [c, c + d, a + c], [d, c + d, b + d]]
    ]) AS information_gain
FROM (SELECT category, term, n_docs AS n, {_CELLS} FROM scores)"""


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair for significance, controlling the overall false discovery rate at 5%."""
    return compute_pair_significance(load_review_counts(spark, data_dir))
