"""Selection diagnostics: coverage, supporting evidence, term redundancy and category similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.analysis import (
    categories,
    correspondence,
    coverage,
    evidence,
    merge_tree,
    redundancy,
    spelling,
)
from termsieve.operators.counting import count_vocabulary
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.selection import select_terms
from termsieve.queries.inputs import (
    load_corpus_and_dictionary,
    load_corpus_and_selection,
    load_review_corpus,
    load_review_counts,
)
from termsieve.queries.sql_parts import CORPUS, SELECTION, selection_ctes


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews covered by the dictionary at 10, 25, 75 and 200 terms per category."""
    return coverage.dictionary_coverage(load_review_corpus(spark, data_dir))


_FOR_EACH_SIZE = (
    "SELECT unnest([10, 25, 75, 200]) AS part, review_id, category, terms FROM corpus"
)

DICTIONARY_COVERAGE_SQL = f"""WITH {CORPUS}, {selection_ctes(_FOR_EACH_SIZE, k="part")},
hits AS (
    SELECT part, category, review_id, rank
    FROM (SELECT part, review_id, category, unnest(terms) AS term FROM members)
    JOIN dictionary USING (part, term) LEFT JOIN selection USING (part, category, term)
)
SELECT part AS k, category,
    (SELECT count(*) FROM dictionary WHERE dictionary.part = sizes.part) AS dictionary_size,
    n_c AS n_reviews, count(DISTINCT review_id) FILTER (rank IS NOT NULL) AS n_own,
    count(DISTINCT review_id) AS n_any
FROM sizes LEFT JOIN hits USING (part, category) GROUP BY sizes.part, category, n_c"""


def greedy_cover_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily choose up to ten selected terms per category to maximize review coverage."""
    return coverage.select_greedy_cover(*load_corpus_and_selection(spark, data_dir))


def term_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each selected term is in one product or a few reviewers."""
    return evidence.compute_term_concentration(
        *load_corpus_and_selection(spark, data_dir)
    )


TERM_CONCENTRATION_SQL = f"""WITH {SELECTION},
chosen AS (SELECT * FROM uses SEMI JOIN selection USING (category, term)),
leaders AS (
    SELECT category, term, product_id AS top_product_id, count(*) AS n_top
    FROM chosen WHERE product_id IS NOT NULL GROUP BY category, term, product_id
    QUALIFY row_number() OVER (PARTITION BY category, term ORDER BY n_top DESC, product_id) = 1
)
SELECT category, term, count(*) AS n_tc, count(DISTINCT product_id) AS n_products,
    count(DISTINCT reviewer_id) AS n_reviewers, top_product_id, n_top / n_tc AS top_product_share
FROM chosen LEFT JOIN leaders USING (category, term)
GROUP BY category, term, top_product_id, n_top"""


def term_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract snippets from each selected term's three latest reviews for manual inspection."""
    return evidence.term_examples(*load_corpus_and_selection(spark, data_dir))


TERM_EXAMPLES_SQL = f"""WITH {SELECTION},
examples AS (
    SELECT category, term, review_id, (row_number() OVER latest_first)::INTEGER AS example_no
    FROM uses SEMI JOIN selection USING (category, term)
    WINDOW latest_first AS (
        PARTITION BY category, term ORDER BY reviewed_at DESC NULLS LAST, review_id
    )
    QUALIFY example_no <= 3
)
SELECT category, term, example_no, review_id,
    array_to_string(tokens[greatest(place - 5, 1):place + 5], ' ') AS snippet
FROM (
    SELECT examples.*, tokens, list_position(tokens, term) AS place
    FROM examples JOIN corpus USING (review_id)
)"""


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often dictionary terms co-occur in a review, to find redundant features."""
    return redundancy.compute_term_cooccurrence(
        *load_corpus_and_dictionary(spark, data_dir)
    ).drop("n_either")


_SHARED_REVIEWS = f"""{SELECTION},
hits AS (SELECT review_id, term, n_t, n_docs FROM uses JOIN dictionary USING (term)),
shared AS (
    SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_both,
        n_both / (a.n_t + b.n_t - n_both) AS jaccard, a.n_docs * n_both / (a.n_t * b.n_t) AS lift
    FROM hits AS a JOIN hits AS b ON a.review_id = b.review_id AND a.term < b.term
    GROUP BY a.term, b.term, a.n_t, b.n_t, a.n_docs HAVING n_both >= 3
)"""

TERM_COOCCURRENCE_SQL = f"WITH {_SHARED_REVIEWS} SELECT * FROM shared"


def term_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dictionary terms that frequently co-occur and can be treated as one feature."""
    return redundancy.term_groups(*load_corpus_and_dictionary(spark, data_dir))


TERM_GROUPS_SQL = f"""WITH RECURSIVE {_SHARED_REVIEWS},
links AS MATERIALIZED (
    SELECT unnest([term_a, term_b]) AS here, unnest([term_b, term_a]) AS there
    FROM shared WHERE jaccard >= 0.3
),
reachable(term, here) AS (
    SELECT term, term FROM dictionary
    UNION SELECT term, there FROM reachable JOIN links USING (here)
)
SELECT term, min(here) AS group_term, count(*) AS group_size FROM reachable GROUP BY term"""


def low_redundancy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 15 selected terms per category with high relevance and low redundancy."""
    return redundancy.low_redundancy_terms(*load_corpus_and_selection(spark, data_dir))


def category_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise category similarity over the full vocabulary and the selected terms."""
    return categories.category_similarity(load_review_counts(spark, data_dir))


CATEGORY_SIMILARITY_SQL = f"""WITH {SELECTION},
profiles AS (
    SELECT category, term, n_tc * ln(n_docs / n_t) AS weight,
        weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY category)), 0) AS unit, rank
    FROM counted LEFT JOIN (SELECT category, term, rank FROM selection) USING (category, term)
),
shared AS (
    SELECT a.category AS category_a, b.category AS category_b, term,
        a.unit * b.unit AS product, a.rank + b.rank AS ranks
    FROM profiles AS a JOIN profiles AS b USING (term)
)
SELECT a.category AS category_a, b.category AS category_b, coalesce(sum(product), 0) AS cosine,
    count(term) AS n_shared_terms, count(ranks) AS n_shared_selected
FROM sizes AS a JOIN sizes AS b ON a.category < b.category
LEFT JOIN shared ON shared.category_a = a.category AND shared.category_b = b.category
GROUP BY a.category, b.category"""


def category_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster categories hierarchically by vocabulary similarity."""
    return merge_tree.category_merge_tree(load_review_counts(spark, data_dir))


def category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project categories and dictionary terms into a shared space using correspondence analysis."""
    counts = load_review_counts(spark, data_dir).stored()
    return correspondence.category_map(
        counts, Dictionary.of_selection(select_terms(counts))
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare terms one edit away from a much more frequent term; flag dictionary members."""
    counts = load_review_counts(spark, data_dir).stored()
    selected = (
        select_terms(counts)
        .select("term", F.lit(True).alias("in_dictionary"))
        .distinct()
    )
    variants = spelling.spelling_variants(count_vocabulary(counts.pairs))
    return variants.join(selected, "term", "left").fillna(False)
