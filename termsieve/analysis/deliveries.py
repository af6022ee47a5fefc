"""Category and vocabulary drift of each delivered file against a baseline corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.operators.corpus import Corpus
from termsieve.operators.joins import SideTable
from termsieve.session import checkpoint
from termsieve.sources.dumps import VALID, validate_lines

_ITEM_KEY_COLUMNS = ["is_term", "name"]


def delivery_drift(lines: DataFrame, baseline: Corpus) -> DataFrame:
    """Return one row of drift metrics per ``file_name``, including files with no valid lines.

    The metrics are the number of reviews and distinct terms, the number of terms and categories
    missing from ``baseline``, and the Jensen-Shannon divergence (in bits) of the category and term
    distributions from the baseline's. A divergence is null if either distribution is empty.

    Items found on only one side contribute their full probability mass to the divergence, so only
    shared items need to be matched and no file is cross joined with the full vocabulary.
    """
    is_valid = F.col("verdict") == VALID
    validated = validate_lines(lines.select("file_name", "raw_line"))
    validated = validated.withColumn(
        "review_text", F.when(is_valid, F.col("review_text"))
    )
    # Keep invalid lines as reviews with a null category so their file still appears in the result.
    incoming = Corpus.of(validated, baseline.stopwords, min_length=baseline.min_length)
    incoming = incoming.with_columns(category=F.when(is_valid, F.col("category")))
    file_counts = _count_categories_and_terms(incoming, "file_name")
    baseline_counts = _count_categories_and_terms(baseline)

    is_term = F.col("is_term")
    n = F.when(F.col("name").isNotNull(), F.col("n"))
    file_totals = SideTable(
        file_counts.groupBy("file_name", is_term).agg(F.sum(n).alias("total"))
    )
    baseline_totals = dict(baseline_counts.groupBy(is_term).agg(F.sum("n")).collect())
    baseline_total = F.when(is_term, baseline_totals.get(True)).otherwise(
        baseline_totals.get(False)
    )

    p = n / F.col("total")
    q = F.col("usual_n") / baseline_total
    overlap = (p * F.log2(1 + q / p) + q * F.log2(1 + p / q)) / 2
    is_new = n.isNotNull() & F.col("usual_n").isNull()

    def js_divergence(item_filter: Column) -> Column:
        is_comparable = item_filter & n.isNotNull() & baseline_total.isNotNull()
        return F.abs(1 - F.sum(F.when(is_comparable, F.coalesce(overlap, F.lit(0.0)))))

    return (
        file_counts.join(file_totals.for_join(), ["file_name", "is_term"])
        .join(
            baseline_counts.withColumnRenamed("n", "usual_n"), _ITEM_KEY_COLUMNS, "left"
        )
        .groupBy("file_name")
        .agg(
            F.coalesce(F.sum(F.when(~is_term, n)), F.lit(0)).alias("n_reviews"),
            F.count_if(is_term).alias("n_terms"),
            F.count_if(is_new & is_term).alias("n_new_terms"),
            F.count_if(is_new & ~is_term).alias("n_new_categories"),
            js_divergence(~is_term).alias("category_divergence"),
            js_divergence(is_term).alias("term_divergence"),
        )
    )


def _count_categories_and_terms(corpus: Corpus, *keys: str) -> DataFrame:
    """Count reviews (``n``) per category and per term, grouped by ``keys``, in a single pass."""
    term = F.col("term")
    counts = (
        corpus.word_rows(*keys, "category", review_marker=True)
        .groupBy(
            *keys, term, F.when(term.isNull(), F.col("category")).alias("category")
        )
        .agg(F.count("*").alias("n"))
    )
    item_keys = [
        term.isNotNull().alias("is_term"),
        F.coalesce(term, "category").alias("name"),
    ]
    return checkpoint(corpus.stopwords.drop_rows(counts).select(*keys, *item_keys, "n"))
