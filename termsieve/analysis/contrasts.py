"""Alternative term selection strategies: frequency-bounded, directional, one-vs-one and global."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.analysis.categories import build_category_pairs
from termsieve.functions.statistics import ContingencyTable, share_at_most
from termsieve.operators.counting import Counts, count_vocabulary
from termsieve.operators.joins import SideTable
from termsieve.operators.ranking import with_global_row_number, top_k_per_group
from termsieve.operators.scoring import (
    filter_scorable_pairs,
    score,
    score_multiclass_chi2,
)
from termsieve.operators.selection import TERMS_PER_CATEGORY, select_top_terms
from termsieve.session import checkpoint

# The first pass probes this many terms per requested term in each category. The value does not
# affect the result; a larger one prunes more in the second pass but costs more in the first.
_PROBE_FACTOR = 4


def select_within_frequency_bounds(
    counts: Counts,
    min_reviews: int = 5,
    max_share: Fraction = Fraction(1, 10),
    k: int = TERMS_PER_CATEGORY,
) -> DataFrame:
    """Select the top ``k`` terms per category within document frequency bounds.

    A term must occur in at least ``min_reviews`` reviews and at most ``max_share`` of all reviews.
    """
    within_bounds = (F.col("n_t") >= min_reviews) & share_at_most(
        "n_t", "n_docs", max_share
    )
    return select_top_terms(
        score(counts.with_totals().where(within_bounds)), k, counts.keys
    )


def select_global_features(counts: Counts, size: int = 2000) -> DataFrame:
    """Select the top ``size`` terms by multiclass ``chi2`` across all categories."""
    scores = score_multiclass_chi2(filter_scorable_pairs(counts.with_totals()))
    # Floating-point sums depend on summation order, so round to keep that noise from breaking ties.
    return top_k_per_group(scores, [], [F.round("chi2", 6).desc(), "term"], size)


def select_by_direction(counts: Counts, k: int = TERMS_PER_CATEGORY) -> DataFrame:
    """Select the top ``k`` overrepresented and top ``k`` underrepresented terms per category.

    ``direction`` is 'over' or 'under'. Terms absent from a category are also candidates. Their
    score increases with their frequency in other categories, so only the ``k`` most frequent
    absent terms per category need to be scored.
    """
    pairs = checkpoint(counts.pairs)
    vocabulary = (
        count_vocabulary(pairs)
        .where(F.col("n_t") < counts.n_docs)
        .select("term", "n_t")
    )
    vocabulary = with_global_row_number(vocabulary, [F.desc("n_t"), "term"], "place")
    present = pairs.join(vocabulary, "term")
    absent = _find_first_unused_positions(present, counts.labels.rows, k).join(
        vocabulary, "place"
    )
    candidates = present.unionByName(absent.withColumn("n_tc", F.lit(0)))

    excess = ContingencyTable().excess
    scores = score(counts.with_label_totals(candidates).where(excess != 0))
    with_direction = scores.withColumn(
        "direction", F.when(excess > 0, "over").otherwise("under")
    )
    return select_top_terms(with_direction, k, ["category", "direction"])


def select_one_vs_one(counts: Counts, k: int = TERMS_PER_CATEGORY) -> DataFrame:
    """Select the top ``k`` terms overrepresented in each ``category`` relative to each ``rival``.

    Each comparison uses only the reviews of those two categories. Scoring every term against
    every rival would multiply the pair table by the number of categories. Instead, a first pass
    scores a few strong candidates to get a lower bound on the top-k scores, and a second pass
    scores the terms that could reach that bound if absent from the rival. The result is exact.
    """
    counts = counts.stored()
    comparisons = SideTable(
        build_category_pairs(counts.numbered_labels()), is_stored=True
    )
    keys = ["category", "rival"]
    n_docs = F.col("n_c") + F.col("rival_n_c")
    rival_counts = counts.pairs.withColumnsRenamed(
        {"category": "rival", "n_tc": "rival_n_tc"}
    )

    def select_top_candidates(candidates: DataFrame) -> DataFrame:
        n_t = F.col("n_tc") + F.coalesce("rival_n_tc", F.lit(0))
        contingency = candidates.join(rival_counts, ["rival", "term"], "left")
        contingency = contingency.withColumns({"n_t": n_t, "n_docs": n_docs})
        return select_top_terms(
            score(contingency.where(ContingencyTable().excess > 0)), k, keys
        )

    overrepresented = counts.with_totals().where(ContingencyTable().excess > 0)
    probe_terms = select_top_terms(score(overrepresented), _PROBE_FACTOR * k).select(
        "category", "term", "n_tc"
    )
    thresholds = select_top_candidates(
        probe_terms.join(comparisons.for_join(), "category")
    ).where(F.col("rank") == k)

    # Solve chi2 for n_tc, assuming the rival lacks the term; floor allows for floating-point error.
    scaled_chi2 = F.coalesce("chi2", F.lit(0.0)) * F.col("n_c")
    min_n_tc = F.floor(
        scaled_chi2
        * n_docs
        / (n_docs.cast("double") * F.col("rival_n_c") + scaled_chi2)
    )
    min_counts = comparisons.rows.join(
        thresholds.select(*keys, "chi2"), keys, "left"
    ).select(*keys, "n_c", "rival_n_c", min_n_tc.alias("min_n_tc"))
    return select_top_candidates(
        contest_entrants(counts.pairs, checkpoint(min_counts), k)
    )


def contest_entrants(pairs: DataFrame, entry_rules: DataFrame, k: int) -> DataFrame:
    """Return the candidate pairs for each comparison in ``entry_rules``, joined to its columns.

    A term must occur in at least ``min_n_tc`` reviews. It also cannot reach the top ``k`` if ``k``
    more frequent terms are absent from the rival, which is guaranteed once its frequency rank
    exceeds ``k`` plus the rival's vocabulary size. Each comparison therefore needs only its
    category's most frequent terms. These are bucketed into rank bands that double in size, and
    each comparison joins only the bands it needs, so at most half of the joined rows are discarded.
    """
    min_counts = SideTable(
        entry_rules.groupBy("category").agg(F.min("min_n_tc").alias("lowest"))
    )
    candidates = pairs.join(min_counts.for_join(), "category").where(
        F.col("n_tc") >= F.col("lowest")
    )
    ranked = with_global_row_number(
        candidates.drop("lowest"), ["category", F.desc("n_tc"), "term"], "place"
    )
    offsets = ranked.groupBy("category").agg(F.min("place").alias("first"))
    rank = F.col("place") - F.col("first") + 1
    banded = ranked.join(min_counts.hint(offsets), "category").select(
        "category",
        "term",
        "n_tc",
        rank.alias("place"),
        F.length(F.bin(rank)).alias("band"),
    )

    is_eligible = (F.col("n_tc") >= F.col("min_n_tc")) & (
        F.col("place") <= k + F.col("n_rival_terms")
    )
    band_bounds = banded.groupBy("category", "band").agg(
        F.max("n_tc").alias("n_tc"), F.min("place").alias("place")
    )
    rival_vocab_sizes = pairs.groupBy("category").count().toDF("rival", "n_rival_terms")
    required_bands = SideTable(
        entry_rules.join(rival_vocab_sizes, "rival", "left")
        .fillna({"n_rival_terms": 0})
        .join(band_bounds, "category")
        .where(is_eligible)
        .drop("n_tc", "place")
    )
    return banded.join(required_bands.for_join(), ["category", "band"]).where(
        is_eligible
    )


def _find_first_unused_positions(
    used: DataFrame, categories: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` smallest non-negative ``place`` values per ``category`` not in ``used``.

    Positions are grouped into blocks of at least ``k``. One empty block has enough unused
    positions, so only block 0, the used blocks and their successors need to be checked.
    """
    block_size = max(k, 1024)
    block = F.col("block")
    used_blocks = used.groupBy(
        "category", F.expr(f"place div {block_size}").alias("block")
    ).agg(F.collect_list("place").alias("places"))
    next_blocks = used_blocks.select("category", block + 1, F.array())
    first_blocks = categories.select("category", F.lit(0), F.array())
    non_full_blocks = (
        used_blocks.union(next_blocks)
        .union(first_blocks)
        .groupBy("category", "block")
        .agg(F.flatten(F.collect_list("places")).alias("places"))
        .where(F.size("places") < block_size)
    )
    unused = F.array_except(
        F.sequence(block * block_size, block * block_size + block_size - 1), "places"
    )
    candidates = top_k_per_group(non_full_blocks, ["category"], ["block"], k).select(
        "category", F.explode(F.slice(unused, 1, k)).alias("place")
    )
    return top_k_per_group(candidates, ["category"], ["place"], k).drop("rank")
