"""Preprocessing queries, one per step from a review's raw category and text to its terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.analysis import text_profile
from termsieve.functions.text import join_words
from termsieve.queries.inputs import load_review_corpus
from termsieve.queries.sql_parts import CORPUS


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from each review's category and replace nulls with 'Unknown'."""
    return load_review_corpus(spark, data_dir).reviews.select("review_id", "category")


NORMALIZE_CATEGORY_SQL = f"WITH {CORPUS} SELECT review_id, category FROM corpus"


def review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text used for term extraction: the review body only, or '' if it is null."""
    return load_review_corpus(spark, data_dir).reviews.select("review_id", "text")


REVIEW_TEXT_SQL = "SELECT review_id, coalesce(review_text, '') AS text FROM reviews"


def casefold_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply full Unicode case folding to each review's text."""
    return (
        load_review_corpus(spark, data_dir).folded().select("review_id", "folded_text")
    )


CASEFOLD_TEXT_SQL = f"WITH {CORPUS} SELECT review_id, folded_text FROM corpus"


def normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized category and case-folded text used for matching and counting."""
    return (
        load_review_corpus(spark, data_dir)
        .folded()
        .select("review_id", "category", "folded_text")
    )


NORMALIZE_REVIEWS_SQL = (
    f"WITH {CORPUS} SELECT review_id, category, folded_text FROM corpus"
)


def _format_tokens(reviews: DataFrame) -> DataFrame:
    tokens = F.col("tokens")
    token_columns = [
        join_words(tokens).alias("tokens"),
        F.size(tokens).alias("n_tokens"),
    ]
    return reviews.select("review_id", *token_columns)


def _format_tokens_sql(tokens: str) -> str:
    return f"""WITH {CORPUS}
SELECT review_id, array_to_string(kept, ' ') AS tokens, len(kept)::INTEGER AS n_tokens
FROM (SELECT review_id, {tokens} AS kept FROM corpus)"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's full token sequence, for jobs that need frequencies or adjacency."""
    return _format_tokens(load_review_corpus(spark, data_dir).tokens())


TOKENIZE_SQL = _format_tokens_sql("tokens")


def filter_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove single-code-point tokens from each review's token sequence."""
    corpus = load_review_corpus(spark, data_dir)
    return _format_tokens(corpus.tokens(corpus.min_length))


FILTER_SHORT_TOKENS_SQL = _format_tokens_sql(
    "list_filter(tokens, lambda t: length(t) > 1)"
)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the standard stopwords from each review's token sequence."""
    corpus = load_review_corpus(spark, data_dir)
    return _format_tokens(corpus.stopwords.drop_elements(corpus.tokens(), "tokens"))


REMOVE_STOPWORDS_SQL = _format_tokens_sql(
    "list_filter(tokens, lambda t: NOT list_contains(stopwords, t))"
)


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first occurrence of each token of two or more code points, including stopwords."""
    return _format_tokens(load_review_corpus(spark, data_dir).words("tokens"))


DISTINCT_TOKENS_SQL = _format_tokens_sql("words")


def category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's normalized category and terms, the inputs to counting."""
    reviews = load_review_corpus(spark, data_dir).terms()
    return reviews.select("review_id", "category", join_words("terms").alias("terms"))


CATEGORY_TOKENS_SQL = f"""WITH {CORPUS}
SELECT review_id, category, array_to_string(terms, ' ') AS terms FROM corpus"""


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode reviews into one row per term for counting, numbered by first occurrence."""
    term_rows = load_review_corpus(spark, data_dir).term_rows("review_id", "category")
    return term_rows.select("review_id", "term", "category", "pos")


DOCUMENT_TERMS_SQL = f"""WITH {CORPUS}
SELECT review_id, unnest(terms) AS term, category, generate_subscripts(terms, 1)::INTEGER AS pos
FROM corpus"""


def token_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens each filter removes and the reviews left without terms, per category."""
    return text_profile.compute_filter_funnel(load_review_corpus(spark, data_dir))


TOKEN_FILTER_FUNNEL_SQL = f"""WITH {CORPUS}
SELECT category, count(*) AS n_reviews, sum(len(tokens))::BIGINT AS n_tokens,
    sum(short)::BIGINT AS n_short, sum(stopped)::BIGINT AS n_stopword,
    sum(len(tokens) - short - stopped - len(terms))::BIGINT AS n_repeat,
    sum(len(terms))::BIGINT AS n_kept, count(*) FILTER (len(terms) = 0) AS n_without_terms
FROM (
    SELECT *, len(list_filter(tokens, lambda t: length(t) = 1)) AS short,
        len(list_filter(tokens, lambda t: length(t) > 1 AND list_contains(stopwords, t))) AS stopped
    FROM corpus
)
GROUP BY category"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth in terms and (category, term) pairs, to size the count tables."""
    return text_profile.compute_vocabulary_growth(load_review_corpus(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""WITH {CORPUS},
dated AS (
    SELECT date_trunc('month', reviewed_at)::DATE AS month, category, terms
    FROM corpus WHERE reviewed_at IS NOT NULL
),
uses AS (SELECT DISTINCT month, category, unnest(terms) AS term FROM dated),
months AS (SELECT month AS review_month, count(*) AS n_reviews FROM dated GROUP BY month)
SELECT review_month, n_reviews, count(DISTINCT term) FILTER (month = review_month) AS n_terms,
    count(DISTINCT term) - count(DISTINCT term) FILTER (month < review_month) AS new_terms,
    count(DISTINCT term) AS total_terms,
    count(DISTINCT (category, term)) FILTER (term IS NOT NULL) AS total_pairs
FROM months LEFT JOIN uses ON month <= review_month GROUP BY review_month, n_reviews"""
