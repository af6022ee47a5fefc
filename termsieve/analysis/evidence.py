"""Supporting evidence for selected terms: reviewer and product counts, and example snippets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.functions.text import join_words
from termsieve.operators.corpus import Corpus
from termsieve.operators.joins import SideTable
from termsieve.operators.ranking import top_k_per_group

_PAIR_KEY_COLUMNS = ["category", "term"]


def compute_term_concentration(corpus: Corpus, selection: DataFrame) -> DataFrame:
    """Compute distinct product and reviewer counts and the top product's share per selected pair.

    Reviews are pre-aggregated by product and by reviewer, so a hot key reduces to a single row.
    """
    source_counts = (
        _find_selected_term_occurrences(selection, corpus, "product_id", "reviewer_id")
        .groupingSets(
            [[*_PAIR_KEY_COLUMNS, "product_id"], [*_PAIR_KEY_COLUMNS, "reviewer_id"]],
            *_PAIR_KEY_COLUMNS,
            "product_id",
            "reviewer_id",
        )
        .agg(
            F.count("*").alias("n"),
            (F.grouping("product_id") == 0).alias("is_per_product"),
        )
    )
    product_sort_key = F.struct((-F.col("n")).alias("minus_n"), "product_id")
    return (
        source_counts.groupBy(_PAIR_KEY_COLUMNS)
        .agg(
            F.sum(F.when(F.col("is_per_product"), F.col("n"))).alias("n_tc"),
            F.count("product_id").alias("n_products"),
            F.count("reviewer_id").alias("n_reviewers"),
            F.min(F.when(F.col("product_id").isNotNull(), product_sort_key)).alias(
                "top"
            ),
        )
        .withColumn("top_product_id", F.col("top.product_id"))
        .withColumn("top_product_share", -F.col("top.minus_n") / F.col("n_tc"))
        .drop("top")
    )


def term_examples(
    corpus: Corpus, selection: DataFrame, n_examples: int = 3, context_size: int = 5
) -> DataFrame:
    """Extract a ``snippet`` from the latest reviews matching each selected (category, term) pair.

    The snippet is the term's first occurrence with up to ``context_size`` tokens on either side.
    Only review IDs are ranked; the text of each top review is joined back afterwards and tokenized
    once for all its terms.
    """
    occurrences = _find_selected_term_occurrences(
        selection, corpus, "review_id", "reviewed_at"
    )
    latest_first = [F.desc_nulls_last("reviewed_at"), "review_id"]
    examples = SideTable(
        top_k_per_group(
            occurrences, _PAIR_KEY_COLUMNS, latest_first, n_examples, "example_no"
        )
    )
    examples_by_review = examples.rows.groupBy("review_id").agg(
        F.collect_list(F.struct("term", "example_no")).alias("examples")
    )
    example_reviews = corpus.reviews.join(
        examples.hint(examples_by_review), "review_id"
    )

    def with_snippet(example: Column) -> Column:
        position = F.array_position("tokens", example["term"]).cast("int")
        start = F.greatest(position - context_size, F.lit(1))
        snippet = F.slice("tokens", start, position + context_size - start + 1)
        return example.withField("snippet", join_words(snippet))

    return (
        replace(corpus, reviews=example_reviews)
        .tokens()
        .select(
            "category", "review_id", F.inline(F.transform("examples", with_snippet))
        )
        .select(*_PAIR_KEY_COLUMNS, "example_no", "review_id", "snippet")
    )


def _find_selected_term_occurrences(
    selection: DataFrame, corpus: Corpus, *columns: str
) -> DataFrame:
    """Return a row with ``columns`` per review and matching term selected for its category."""
    pairs = SideTable(selection.select(_PAIR_KEY_COLUMNS))
    return corpus.word_rows("category", *columns).join(
        pairs.for_join(), _PAIR_KEY_COLUMNS, "left_semi"
    )
