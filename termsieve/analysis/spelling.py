"""Find rare terms at edit distance 1 from a much more frequent term."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsieve.operators.joins import with_row_ids
from termsieve.operators.ranking import top_k_per_group

_PATTERNS_PER_TASK = 250_000

# Splitting patterns into more segments gives smaller blocks, but more rows to shuffle.
_NUMBERS_OF_PIECES = (2, 4, 8, 16)


def spelling_variants(
    vocabulary: DataFrame, min_length: int = 4, min_ratio: int = 10
) -> DataFrame:
    """Map each rare ``term`` to its most frequent neighbour, ``usual_term``.

    ``vocabulary`` has ``term`` and ``n_t``. Two terms of at least ``min_length`` code points are
    neighbours if they differ by one insertion, deletion or substitution. The neighbour must be at
    least ``min_ratio`` times as frequent, and ties are broken by code point order.

    Terms are neighbours if and only if both match a single-wildcard pattern, such as ``wo_d``. Each
    pattern keeps only its most frequent term, which avoids enumerating all neighbour pairs.

    Terms that match the same pattern share the half without the wildcard. Partitioning by halves
    co-locates them in one task, so the far more numerous patterns are never shuffled.
    """
    if min_ratio < 2:
        raise ValueError(f"ratio must be at least 2, not {min_ratio}")
    eligible_terms = vocabulary.where(F.length("term") >= min_length)
    terms = with_row_ids(eligible_terms.select("term", "n_t"), "id")
    frequency_order = [F.desc("usual_n_t"), "usual_term"]
    frequent_terms = terms.where(F.col("n_t") >= min_ratio)
    term_lookup = frequent_terms.toDF("usual_term", "usual_n_t", "usual_id")

    # Terms can be very long, so patterns carry only their ids, and the terms are joined back last.
    pattern_window = Window.partitionBy("block", "pattern").orderBy("standing")
    top_term_cols = {
        "usual_id": F.first("id").over(pattern_window),
        "most": F.first("n_t").over(pattern_window),
    }
    matches = (
        _hash_gap_patterns(_filter_by_frequency_ratio(_in_blocks(terms), min_ratio))
        .withColumns(top_term_cols)
        .where(F.col("most") >= min_ratio * F.col("n_t"))
        .select("id", "usual_id")
        .distinct()
    )
    top_matches = top_k_per_group(
        matches.join(term_lookup, "usual_id"), ["id"], frequency_order, 1
    )
    return terms.join(top_matches, "id").select(
        "term", "n_t", "usual_term", "usual_n_t"
    )


def _in_blocks(terms: DataFrame) -> DataFrame:
    """Partition term segments by ``block``, a hash of the segment's width, prefix and suffix.

    Each pattern is split into two segments, or more if partition skew would overload a task.
    """
    # Spark would size the tasks by the shuffled rows, not by the patterns they explode into.
    (n_patterns,) = terms.agg(F.sum(2 * F.length("term") + 1)).first()
    n_cores = terms.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil((n_patterns or 0) / _PATTERNS_PER_TASK), n_cores)
    block_key = F.xxhash64("width", *_prefix_and_suffix())
    for n_segments in _NUMBERS_OF_PIECES:
        segments = _pieces(terms, n_segments)
        task_sizes = segments.groupBy(F.pmod(block_key, n_tasks)).agg(
            F.sum("width").alias("n_patterns")
        )
        if task_sizes.where(F.col("n_patterns") > 2 * _PATTERNS_PER_TASK).isEmpty():
            break
    return segments.repartition(n_tasks, block_key).withColumn("block", block_key)


def _pieces(terms: DataFrame, n_segments: int) -> DataFrame:
    """Return a row per segment of a term's patterns, which are as long as the term or one longer.

    A segment has ``width`` wildcard positions, between ``n_before`` and ``n_after`` characters.
    """
    length = F.length("term")
    start = F.expr(f"whole * piece div {n_segments}")
    stop = F.expr(f"whole * (piece + 1) div {n_segments}")
    return (
        terms.withColumn(
            "whole", F.explode(F.array(length, length + 1).cast("array<bigint>"))
        )
        .withColumn("piece", F.explode(F.lit(list(range(n_segments)))))
        .withColumns(
            {"n_before": start, "width": stop - start, "n_after": F.col("whole") - stop}
        )
        .where(F.col("width") > 0)
        .drop("whole", "piece")
    )


def _prefix_and_suffix() -> tuple[Column, Column]:
    return F.left("term", "n_before"), F.right("term", "n_after")


def _filter_by_frequency_ratio(blocks: DataFrame, min_ratio: int) -> DataFrame:
    """Keep terms at least ``min_ratio`` times more or less frequent than another in their block.

    ``standing`` is the row number within a block, by descending frequency and then code point.
    """
    block_window = Window.partitionBy("block").orderBy(F.desc("n_t"), "term")
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_t = F.col("n_t")
    max_n_t = F.max("n_t").over(full_window)
    min_n_t = F.min("n_t").over(full_window)
    is_candidate = (max_n_t >= min_ratio * n_t) | (n_t >= min_ratio * min_n_t)
    ranked = blocks.withColumns(
        {"standing": F.row_number().over(block_window), "contends": is_candidate}
    )
    return ranked.where("contends").drop("contends")


def _hash_gap_patterns(segments: DataFrame) -> DataFrame:
    """Compute a 128-bit ``pattern`` hash for each wildcard position in a segment.

    The hash combines the segment's prefix and suffix, the characters before the wildcard, hashed
    with their offset from the start, and those after it, hashed with their offset from the end.
    These are cumulative XORs, so the cost per term is linear in its length.
    """
    seeds = (0, 1)
    df = segments.select(
        "*",
        (F.length("term") - F.col("n_before") - F.col("n_after"))
        .cast("int")
        .alias("length"),
        *(
            F.xxhash64(F.lit(seed), *_prefix_and_suffix()).alias(f"around_{seed}")
            for seed in seeds
        ),
    )
    text = F.substring("term", F.col("n_before") + 1, F.col("length"))
    # Pad with one character so that the last wildcard position also gets a row.
    characters = F.posexplode(F.split(F.concat(text, F.lit(" ")), "")).alias(
        "place", "character"
    )
    df = df.select("*", characters).drop("term")
    segment_window = Window.partitionBy("block", "standing").orderBy("place")
    running_window = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_pattern(seed: int) -> Column:
        forward_hash = F.xxhash64(F.lit(seed), "character", "place")
        backward_hash = F.xxhash64(
            F.lit(seed), "character", F.col("place") - F.col("length") - 1
        )
        left_hash = (
            F.bit_xor(forward_hash).over(running_window).bitwiseXOR(forward_hash)
        )
        right_hash = (
            F.bit_xor(backward_hash)
            .over(full_window)
            .bitwiseXOR(F.bit_xor(backward_hash).over(running_window))
        )
        substitution_hash = (
            F.col(f"around_{seed}").bitwiseXOR(left_hash).bitwiseXOR(right_hash)
        )
        insertion_hash = substitution_hash.bitwiseXOR(backward_hash)
        return F.when(F.col("width") == F.col("length"), substitution_hash).otherwise(
            insertion_hash
        )

    pattern = F.struct(*map(hash_pattern, seeds)).alias("pattern")
    return df.select("block", "standing", "id", "n_t", pattern)
