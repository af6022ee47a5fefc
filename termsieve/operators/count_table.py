"""Build and query the count table, which holds four kinds of additive review counts.

- ``N`` counts all reviews and has no key.
- ``C`` counts the reviews in a ``category``.
- ``T`` counts the reviews that contain a ``term``.
- ``TC`` counts the reviews in a ``category`` that contain a ``term``.

Key columns that a kind does not use are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import Counts
from termsieve.operators.joins import SideTable
from termsieve.session import checkpoint

COUNT_KEYS = ["kind", "category", "term"]
COUNT_SCHEMA = "kind string, category string, term string, n bigint"

_KINDS_BY_KEY_COLUMN = {"category": ("C", "TC"), "term": ("T", "TC")}


def build_count_table(corpus: Corpus, weight: str | None = None) -> DataFrame:
    """Compute all four kinds of counts in a single pass over the reviews.

    Each review counts once, or ``weight`` times; a weight of -1 retracts a review.
    """
    weighted_corpus = corpus.with_columns(n=F.col(weight) if weight else F.lit(1))
    word_rows = weighted_corpus.word_rows("category", "n", review_marker=True)
    per_category = word_rows.groupBy("category", "term").agg(F.sum("n").alias("n"))
    # Rolling up over category derives N from C, and T from TC.
    with_totals = (
        corpus.stopwords.drop_rows(per_category)
        .groupingSets([["category", "term"], ["term"]], "category", "term")
        .agg(F.sum("n").alias("n"))
    )
    has_category = F.col("category").isNotNull()
    has_term = F.col("term").isNotNull()
    kind = (
        F.when(has_category & has_term, "TC")
        .when(has_term, "T")
        .when(has_category, "C")
    )
    return with_totals.select(
        kind.otherwise("N").alias("kind"), "category", "term", "n"
    )


def clean_counts(counts: DataFrame) -> DataFrame:
    """Drop rows with an unknown kind, null count or null required key, and null out unused keys."""
    kind = F.col("kind")
    counts = counts.where(kind.isin("N", "C", "T", "TC") & F.col("n").isNotNull())
    for key, kinds in _KINDS_BY_KEY_COLUMN.items():
        is_required = kind.isin(*kinds)
        counts = counts.where(~is_required | F.col(key).isNotNull())
        counts = counts.withColumn(key, F.when(is_required, F.col(key)))
    return counts


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum counts by key across batches. The batches must have no reviews in common."""
    return clean_counts(counts).groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"))


def join_stored_totals(counts: DataFrame) -> DataFrame:
    """Return every TC pair with ``n_tc``, ``n_t``, ``n_c`` and ``n_docs``, summed over batches.

    Totals come from the stored rows and are never recomputed from the pairs. Missing totals are 0.
    """
    counts, kind = clean_counts(counts), F.col("kind")

    def sum_for_kind(count_kind: str, output_col: str, *keys: str) -> DataFrame:
        return (
            counts.where(kind == count_kind)
            .groupBy(*keys)
            .agg(F.sum("n").alias(output_col))
        )

    totals = SideTable(
        counts.where(kind.isin("N", "C"))
        .groupBy("kind", "category")
        .agg(F.sum("n").alias("n")),
        n_docs=F.sum(_count_for_kind("N")),
    )
    # The N row has a null category, so it matches no pair in the join.
    category_totals = totals.for_join("category", F.col("n").alias("n_c"))
    term_totals = sum_for_kind("T", "n_t", "term")
    if not totals.is_small:
        # With this many categories a common term is a hot key, and Spark's skew join optimization
        # only applies when the join does not read directly from an aggregation.
        term_totals = checkpoint(term_totals)
    return (
        sum_for_kind("TC", "n_tc", "category", "term")
        .join(category_totals, "category", "left")
        .join(term_totals, "term", "left")
        .withColumn("n_docs", F.lit(totals.summary.n_docs or 0).cast("bigint"))
        .fillna(0, ["n_t", "n_c"])
        .select("category", "term", "n_tc", "n_t", "n_c", "n_docs")
    )


def counts_from_table(counts: DataFrame) -> Counts:
    """Convert a stored count table to ``Counts``, so analyses can run without reading reviews.

    Only the C and TC rows are used; the totals are derived by summing them.
    """
    summed, kind = sum_counts(counts), F.col("kind")
    return Counts.of(
        pairs=summed.where(kind == "TC").select(
            "category", "term", F.col("n").alias("n_tc")
        ),
        labels=summed.where(kind == "C").select("category", F.col("n").alias("n_c")),
    )


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``n_before`` and ``n_after`` for every key in either table; missing counts are 0."""
    zero = F.lit(0)
    merged = before.select(
        *COUNT_KEYS, F.col("n").alias("n_before"), zero.alias("n_after")
    ).union(after.select(*COUNT_KEYS, zero, "n"))
    return merged.groupBy(*COUNT_KEYS).agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    )


def audit_counts(counts: DataFrame) -> DataFrame:
    """Run consistency checks within each ``batch_id`` and return one row per failed check.

    ``corpus``: N differs from the sum of the C counts. ``term``: a T count differs from the sum of
    the term's TC counts. ``category``: a C count is below the category's largest TC count.
    In each case ``stored_n`` is the first value and ``derived_n`` the second; missing values are 0.
    """
    # Explode each count into the checks that use it, so a single aggregation runs them all.
    checks = F.array(
        _build_check_struct("corpus", F.lit(""), stored_kind="N", part_kind="C"),
        _build_check_struct("term", F.col("term"), stored_kind="T", part_kind="TC"),
        _build_check_struct(
            "category", F.col("category"), stored_kind="C", part_kind="TC"
        ),
    )
    is_bound_check = F.col("check_name") == "category"
    stored_n = F.col("stored_n")
    derived_n = F.col("derived_n")
    return (
        clean_counts(counts)
        .groupBy("batch_id", *COUNT_KEYS)
        .agg(F.sum("n").alias("n"))
        .select("batch_id", F.inline(checks))
        .dropna(how="all", subset=["stored", "part"])
        .groupBy("batch_id", "check_name", "subject")
        .agg(
            F.sum("stored").alias("stored_n"),
            F.when(is_bound_check, F.max("part"))
            .otherwise(F.sum("part"))
            .alias("derived_n"),
        )
        .fillna(0, ["stored_n", "derived_n"])
        .where(
            F.when(is_bound_check, stored_n < derived_n).otherwise(
                stored_n != derived_n
            )
        )
    )


def _build_check_struct(
    check_name: str, subject: Column, stored_kind: str, part_kind: str
) -> Column:
    return F.struct(
        F.lit(check_name).alias("check_name"),
        subject.alias("subject"),
        _count_for_kind(stored_kind).alias("stored"),
        _count_for_kind(part_kind).alias("part"),
    )


def _count_for_kind(kind: str) -> Column:
    return F.when(F.col("kind") == kind, F.col("n"))
