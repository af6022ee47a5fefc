"""Term selection queries on the ``reviews`` table, and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.analysis import contrasts
from termsieve.operators import report
from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import count_phrases, count_terms
from termsieve.operators.selection import (
    SELECTION_COLUMNS,
    merge_selections,
    select_terms,
)
from termsieve.operators.stopwords import Stopwords
from termsieve.queries.inputs import load_review_corpus, load_review_counts
from termsieve.queries.sql_parts import (
    CHI2,
    CORPUS,
    FULL_GRID,
    OVERALL_SCORES,
    REPORT_LINES,
    SELECTION,
    preprocessing_ctes,
    rank_sql,
    selection_ctes,
)
from termsieve.sources.tables import read_table

DOCUMENT_STOPWORDS = ["the", "was", "in", "for", "fun"]


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 75 terms per category by one-vs-rest chi-square score."""
    return select_terms(load_review_counts(spark, data_dir)).select(SELECTION_COLUMNS)


TOP_TERMS_SQL = f"WITH {SELECTION} SELECT category, rank, term, chi2 FROM selection"


def merged_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all categories' selected terms into one indexed dictionary of classifier features."""
    return merge_selections(top_terms(spark, data_dir)).select(
        "term", "term_index", "n_categories"
    )


MERGED_DICTIONARY_SQL = (
    f"WITH {SELECTION} SELECT term, term_index, n_categories FROM dictionary"
)


def category_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each category's report line: its name, then term:score entries in rank order."""
    return report.build_category_lines(top_terms(spark, data_dir)).select(
        "category", "report_line"
    )


CATEGORY_LINES_SQL = f"""WITH {SELECTION}, {REPORT_LINES}
SELECT category, report_line FROM report WHERE category IS NOT NULL"""


def dictionary_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's last line: the distinct selected terms in code-point order."""
    return report.dictionary_line(top_terms(spark, data_dir))


DICTIONARY_LINE_SQL = f"""WITH {SELECTION}, {REPORT_LINES}
SELECT report_line FROM report WHERE category IS NULL"""


def top_terms_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top terms per language from the ``documents`` table."""
    documents = read_table(spark, data_dir, "documents")
    stopwords = Stopwords.of(spark, DOCUMENT_STOPWORDS)
    corpus = Corpus.of(documents, stopwords, text="text", category="lang")
    return select_terms(count_terms(corpus)).select(SELECTION_COLUMNS)


TOP_TERMS_BY_LANGUAGE_SQL = f"""
WITH texts AS (SELECT lang AS category, text AS review_text FROM documents),
{preprocessing_ctes("texts", stopwords=str(DOCUMENT_STOPWORDS))},
{selection_ctes("SELECT 0 AS part, category, terms FROM corpus")}
SELECT category, rank, term, chi2 FROM selection"""


def top_terms_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top terms per product, a high-cardinality and heavily skewed label."""
    counts = count_terms(load_review_corpus(spark, data_dir), label="product_id")
    return select_terms(counts).select("product_id", "rank", "term", "n_tc", "chi2")


_BY_PRODUCT = "SELECT 0 AS part, product_id AS category, terms FROM corpus WHERE product_id NOTNULL"

TOP_TERMS_BY_PRODUCT_SQL = f"""WITH {CORPUS}, {selection_ctes(_BY_PRODUCT)}
SELECT category AS product_id, rank, term, n_tc, chi2 FROM selection"""


def top_terms_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top terms per star rating, scored one-vs-rest within each category."""
    rated_corpus = load_review_corpus(spark, data_dir).where(
        F.col("rating").between(1, 5)
    )
    counts = count_terms(rated_corpus, label="rating", within=["category"])
    return select_terms(counts).select("category", "rating", "rank", "term", "chi2")


_BY_RATING = """
SELECT c.category AS part, rating AS category, terms
FROM corpus AS c WHERE rating BETWEEN 1 AND 5"""

TOP_TERMS_BY_RATING_SQL = f"""WITH {CORPUS}, {selection_ctes(_BY_RATING)}
SELECT part AS category, s.category AS rating, rank, term, chi2 FROM selection AS s"""


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top bigrams per category by chi-square score."""
    selection = select_terms(count_phrases(load_review_corpus(spark, data_dir)))
    return selection.select(
        "category", "rank", F.col("term").alias("phrase"), "n_tc", "chi2"
    )


_PHRASES = """
SELECT 0 AS part, category, list_distinct([
    tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))
    IF list_contains(c.terms, tokens[i]) AND list_contains(c.terms, tokens[i + 1])
]) AS terms
FROM corpus AS c"""

TOP_BIGRAMS_SQL = f"""WITH {CORPUS}, {selection_ctes(_PHRASES)}
SELECT category, rank, term AS phrase, n_tc, chi2 FROM selection"""


def pruned_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top terms among those in at least five reviews and at most 10% of reviews."""
    selection = contrasts.select_within_frequency_bounds(
        load_review_counts(spark, data_dir)
    )
    return selection.select("category", "rank", "term", "n_t", "chi2")


PRUNED_TOP_TERMS_SQL = f"""WITH {SELECTION}
SELECT category, {rank_sql("category")}, term, n_t, chi2
FROM scores WHERE n_t >= 5 AND 10 * n_t <= n_docs QUALIFY rank <= 75"""


def signed_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each category's top overrepresented and underrepresented (or absent) terms."""
    selection = contrasts.select_by_direction(load_review_counts(spark, data_dir))
    return selection.select("category", "direction", "rank", "term", "n_tc", "chi2")


SIGNED_TOP_TERMS_SQL = f"""WITH {FULL_GRID},
directed AS (
    SELECT *, if(n_docs * n_tc > n_t * n_c, 'over', 'under') AS direction, {CHI2} AS chi2
    FROM grid WHERE n_t < n_docs AND n_c < n_docs AND n_docs * n_tc <> n_t * n_c
)
SELECT category, direction, {rank_sql("category, direction")}, term, n_tc, chi2
FROM directed QUALIFY rank <= 75"""


def category_pair_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top one-vs-one terms for each pair of categories."""
    selection = contrasts.select_one_vs_one(load_review_counts(spark, data_dir))
    return selection.select("category", "rival", "rank", "term", "chi2")


CATEGORY_PAIR_TERMS_SQL = f"""WITH {SELECTION},
contests AS (
    SELECT own.category, rivals.category AS rival, own.term, own.n_tc, own.n_c,
        own.n_tc + coalesce(theirs.n_tc, 0) AS n_t, own.n_c + rivals.n_c AS n_docs
    FROM counted AS own JOIN sizes AS rivals ON rivals.category <> own.category
    LEFT JOIN pairs AS theirs ON theirs.category = rivals.category AND theirs.term = own.term
)
SELECT category, rival, {rank_sql("category, rival")}, term, chi2
FROM (SELECT *, {CHI2} AS chi2 FROM contests WHERE n_docs * n_tc > n_t * n_c)
QUALIFY rank <= 75"""


def global_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 2,000 terms across all categories and flag those in the merged dictionary."""
    counts = load_review_counts(spark, data_dir).stored()
    dictionary = (
        select_terms(counts)
        .select("term", F.lit(True).alias("in_dictionary"))
        .distinct()
    )
    global_features = contrasts.select_global_features(counts)
    flagged_features = global_features.join(dictionary, "term", "left").fillna(False)
    return flagged_features.select("rank", "term", "n_t", "chi2", "in_dictionary")


GLOBAL_TOP_TERMS_SQL = f"""WITH {OVERALL_SCORES}
SELECT (row_number() OVER (ORDER BY round(chi2, 6) DESC, term))::INTEGER AS rank, term, n_t, chi2,
    term IN (SELECT term FROM dictionary) AS in_dictionary
FROM overall WHERE n_t < n_docs AND (SELECT count(*) FROM sizes) > 1 QUALIFY rank <= 2000"""
