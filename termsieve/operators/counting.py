"""Review counts per label and per label-term pair, as document frequencies, not occurrences."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.operators.corpus import Corpus
from termsieve.operators.joins import SideTable, with_group_total
from termsieve.operators.ranking import with_global_row_number
from termsieve.session import checkpoint

# Above this many labels, a label-term pair rarely repeats within an input split.
HIGH_CARDINALITY_THRESHOLD = 1_000

# Target number of reviews per task when counting pairs for high-cardinality labels.
REVIEWS_PER_TASK_SETTING = "spark.termsieve.reviewsPerTask"
DEFAULT_REVIEWS_PER_TASK = 10_000


@dataclass(frozen=True)
class Counts:
    """Pair and label counts. Each review has one label, so all other counts derive from these.

    ``pairs`` has the ``keys``, ``term`` and ``n_tc``; ``labels`` has the ``keys`` and ``n_c``.
    Each value of the ``within`` columns, such as a year, is a separate corpus with its own totals.
    ``n_partitions`` is the partition count for sorting the pairs, or None to let Spark decide.
    """

    pairs: DataFrame
    labels: SideTable
    label: str
    within: tuple[str, ...]
    n_partitions: int | None = None

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        labels: DataFrame,
        label: str = "category",
        within: Sequence[str] = (),
    ) -> Counts:
        """Build counts from two DataFrames. ``labels`` is evaluated eagerly, ``pairs`` lazily."""
        return cls(pairs, SideTable(labels, n_docs=F.sum("n_c")), label, tuple(within))

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a corpus and a label within it."""
        return [*self.within, self.label]

    @property
    def n_docs(self) -> int:
        """The total number of reviews across all labels."""
        return self.labels.summary.n_docs or 0

    def stored(self) -> Counts:
        """Return a copy with ``pairs`` checkpointed, for jobs that read them more than once."""
        return replace(self, pairs=checkpoint(self.pairs))

    def numbered_labels(self, output_col: str = "category_no") -> SideTable:
        """Return ``labels`` with a zero-based index in ``output_col``, ordered by ``keys``."""
        return SideTable(
            with_global_row_number(self.labels.rows, self.keys, output_col),
            is_stored=True,
        )

    def label_totals(self) -> DataFrame:
        """Return one row per label with ``n_c`` and ``n_docs``, the size of its corpus."""
        if not self.within:
            return self.labels.rows.withColumn(
                "n_docs", F.lit(self.n_docs).cast("bigint")
            )
        return with_group_total(
            self.labels.rows,
            self.within,
            "n_c",
            "n_docs",
            largest_group=self.labels.n_rows,
        )

    def with_term_totals(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_t`` to the complete set of pairs. A term has at most one row per label."""
        return with_group_total(
            pairs,
            [*self.within, "term"],
            "n_tc",
            "n_t",
            largest_group=self.labels.n_rows,
            n_partitions=self.n_partitions,
        )

    def with_label_totals(self, df: DataFrame) -> DataFrame:
        """Add ``n_c`` and ``n_docs`` to ``df`` by joining on ``keys``."""
        return df.join(self.labels.hint(self.label_totals()), self.keys)

    def with_totals(self) -> DataFrame:
        """Return the pairs with all four counts: ``n_tc``, ``n_t``, ``n_c`` and ``n_docs``."""
        if self.n_partitions and self.labels.is_small:
            # A broadcast join needs no shuffle, so run it last to keep its columns out of the sort.
            totals = self.with_label_totals(self.with_term_totals(self.pairs))
            return totals.select(*self.pairs.columns, "n_c", "n_docs", "n_t")
        # Add term totals last, so the result is partitioned by term instead of the skewed label.
        return self.with_term_totals(self.with_label_totals(self.pairs))


def count_labels(corpus: Corpus, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Compute ``n_c`` grouped by ``keys``. Columnar sources prune the text column for this."""
    return corpus.reviews.groupBy(*keys).agg(F.count("*").alias("n_c"))


def count_pairs(corpus: Corpus, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Compute ``n_tc`` by ``keys`` and ``term``, with partial aggregation before the shuffle."""
    pairs = (
        corpus.word_rows(*keys).groupBy(*keys, "term").agg(F.count("*").alias("n_tc"))
    )
    return corpus.stopwords.drop_rows(pairs)


def count_vocabulary(pairs: DataFrame) -> DataFrame:
    """Count the reviews (``n_t``) and categories (``n_categories``) containing each ``term``."""
    return pairs.groupBy("term").agg(
        F.sum("n_tc").alias("n_t"), F.count("*").alias("n_categories")
    )


def count_terms(
    corpus: Corpus, label: str = "category", within: Sequence[str] = ()
) -> Counts:
    """Count a corpus by ``label``, excluding reviews with a null in ``label`` or ``within``.

    Labels are counted in a separate scan, which is very cheap on a columnar table.
    For raw files, ``count_table.build_count_table`` needs only a single pass.
    """
    keys = [*within, label]
    for key in keys:
        corpus = corpus.where(F.col(key).isNotNull())
    counts = Counts.of(
        count_pairs(corpus, keys), count_labels(corpus, keys), label, within
    )
    return (
        _repartition_counts_by_label(corpus, counts)
        if counts.labels.n_rows > HIGH_CARDINALITY_THRESHOLD
        else counts
    )


def _repartition_counts_by_label(corpus: Corpus, counts: Counts) -> Counts:
    """Return the same counts, partitioned so each task handles a target number of reviews.

    With many labels, map-side aggregation needs an entry for nearly every word in a split. Reviews
    are therefore repartitioned by label first, so their pairs aggregate without another shuffle.
    Labels that are too large for one task still use map-side aggregation, in a second scan.
    """
    spark = corpus.reviews.sparkSession
    keys = counts.keys
    per_task = max(
        int(spark.conf.get(REVIEWS_PER_TASK_SETTING, str(DEFAULT_REVIEWS_PER_TASK))), 1
    )
    n_partitions = max(
        math.ceil(counts.n_docs / per_task), spark.sparkContext.defaultParallelism
    )
    large_labels = counts.labels.rows.where(F.col("n_c") > per_task)
    hot_keys = SideTable(large_labels, is_stored=True).for_join(*keys)

    regular_df = corpus.reviews.join(hot_keys, keys, "left_anti").repartition(
        n_partitions, *keys
    )
    skewed_df = corpus.reviews.join(hot_keys, keys, "left_semi")
    regular_pairs = count_pairs(replace(corpus, reviews=regular_df), keys)
    skewed_pairs = count_pairs(replace(corpus, reviews=skewed_df), keys)
    return replace(
        counts, pairs=regular_pairs.unionByName(skewed_pairs), n_partitions=n_partitions
    )


def count_subsets(
    corpus: Corpus, subset_col: str, subsets: Mapping[int | str, Column]
) -> Counts:
    """Count a few overlapping subsets of a corpus by category, tokenizing each text only once.

    ``subsets`` maps each value of the new ``within`` column ``subset_col`` to the predicate that
    selects the reviews in that subset.
    """
    flags = {
        f"_in_{index}": condition for index, condition in enumerate(subsets.values())
    }
    flagged = corpus.with_columns(**flags)

    def count_flags(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.count_if(flag).alias(flag) for flag in flags))

    def unpivot_subsets(df: DataFrame, count_col: str) -> DataFrame:
        structs = [
            F.struct(F.lit(value).alias(subset_col), F.col(flag).alias(count_col))
            for value, flag in zip(subsets, flags, strict=True)
        ]
        return (
            df.select("*", F.inline(F.array(*structs)))
            .drop(*flags)
            .where(F.col(count_col) > 0)
        )

    pairs = count_flags(flagged.word_rows("category", *flags), "category", "term")
    return Counts.of(
        unpivot_subsets(corpus.stopwords.drop_rows(pairs), "n_tc"),
        unpivot_subsets(count_flags(flagged.reviews, "category"), "n_c"),
        within=[subset_col],
    )


def count_phrases(corpus: Corpus) -> Counts:
    """Count bigrams by category, with the bigram in ``term``.

    A bigram is two terms that are adjacent in a review's unfiltered tokens, so a stopword or a
    single letter between two terms breaks the bigram, while punctuation does not.
    """

    def build_bigram(left: Column, right: Column) -> Column:
        meets_min_length = F.least(F.length(left), F.length(right)) >= corpus.min_length
        return F.when(meets_min_length, F.concat(left, F.lit(" "), right))

    tokens = F.col("tokens")
    bigrams = F.zip_with(tokens, F.slice(tokens, 2, F.size(tokens)), build_bigram)
    pairs = (
        corpus.stopwords.mask_elements(corpus.tokens(), "tokens")
        .select("category", F.explode(F.array_distinct(bigrams)).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("category", "term")
        .agg(F.count("*").alias("n_tc"))
    )
    return Counts.of(pairs, count_labels(corpus))
