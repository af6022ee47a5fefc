"""Pairwise category similarity based on vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.operators.counting import Counts
from termsieve.operators.cross_products import compute_cross_products
from termsieve.operators.joins import SideTable, cross_join_summaries
from termsieve.operators.selection import TERMS_PER_CATEGORY, select_terms
from termsieve.session import checkpoint


def build_category_pairs(categories: SideTable) -> DataFrame:
    """Return all ordered pairs of distinct numbered categories.

    The second category's columns are ``rival``, ``rival_n_c`` and ``rival_no``.
    """
    column_mapping = {
        "category": "rival",
        "n_c": "rival_n_c",
        "category_no": "rival_no",
    }
    rivals = SideTable(
        categories.rows.withColumnsRenamed(column_mapping), is_stored=True
    )
    all_pairs = cross_join_summaries(categories.rows, rivals)
    return all_pairs.where(F.col("category_no") != F.col("rival_no"))


def compute_category_dot_products(
    pairs: DataFrame, categories: SideTable, weight: Column
) -> DataFrame:
    """Compute dot products between categories from weighted (``category``, ``term``) rows.

    ``i`` and ``j`` are category numbers. A term's vector has at most one entry per category.
    """
    entry = F.struct(
        F.col("category_no").cast("int").alias("index"), weight.alias("value")
    )
    term_entries = (
        pairs.join(categories.for_join("category", "category_no"), "category")
        .groupBy("term")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    sparse_vectors = term_entries.select("entries.index", "entries.value").toDF(
        "indices", "values"
    )
    return compute_cross_products(sparse_vectors)


def compute_profile_dot_products(counts: Counts, categories: SideTable) -> DataFrame:
    """Compute and checkpoint dot products of TF-IDF category profiles (``n_tc * ln(N / n_t)``)."""
    weight = F.col("n_tc") * F.ln(counts.n_docs / F.col("n_t"))
    return checkpoint(
        compute_category_dot_products(
            counts.with_term_totals(counts.pairs), categories, weight
        )
    )


def with_cosine_similarity(dot_products: DataFrame) -> DataFrame:
    """Return rows with ``i < j`` and add ``cosine``, which is 0 if either vector is all zeros."""
    norms = dot_products.where(F.col("i") == F.col("j")).select("i", F.sqrt("dot"))
    cosine = F.try_divide("dot", F.col("length_i") * F.col("length_j"))
    return (
        dot_products.where(F.col("i") < F.col("j"))
        .join(norms.toDF("i", "length_i"), "i")
        .join(norms.toDF("j", "length_j"), "j")
        .withColumn("cosine", F.least(F.coalesce(cosine, F.lit(0.0)), F.lit(1.0)))
    )


def category_similarity(counts: Counts, k: int = TERMS_PER_CATEGORY) -> DataFrame:
    """Compute profile cosine similarity and term overlap for each pair of categories.

    ``n_shared_terms`` counts terms used by both; ``n_shared_selected`` counts those selected
    for both.
    """
    counts = counts.stored()
    categories = counts.numbered_labels()
    join_keys = ["category_no", "rival_no"]
    cosines = with_cosine_similarity(compute_profile_dot_products(counts, categories))
    similarities = cosines.select("i", "j", "cosine", "n_both")
    selection_overlap = compute_category_dot_products(
        select_terms(counts, k), categories, F.lit(1.0)
    ).drop("dot")
    return (
        build_category_pairs(categories)
        .where(F.col("category_no") < F.col("rival_no"))
        .join(
            similarities.toDF(*join_keys, "cosine", "n_shared_terms"), join_keys, "left"
        )
        .join(
            selection_overlap.toDF(*join_keys, "n_shared_selected"), join_keys, "left"
        )
        .select("category", "rival", "cosine", "n_shared_terms", "n_shared_selected")
        .withColumnsRenamed({"category": "category_a", "rival": "category_b"})
        .fillna(0)
    )
