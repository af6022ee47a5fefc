"""Ranking and cumulative aggregates that never sort a whole table or skewed group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsieve.session import checkpoint

_SALT_BUCKETS_PER_GROUP = 256
_ROWS_PER_BLOCK = 100_000

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_NUMBER_BITS = 33


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1 in ``rank_col``; drop ties beyond ``k``.

    Spark limits every group to ``k`` rows per task before the shuffle, so a skewed group costs no
    more than any other. That optimization only applies up to a configured ``k``; above it, groups
    are salted and each salt bucket is limited first.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, not {k}")

    def take_top_k(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)

    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), _SALT_BUCKETS_PER_GROUP)
        df = take_top_k(df, *group_cols, salt).drop(rank_col)
    return take_top_k(df, *group_cols)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers, ordered by ``order_by`` and beginning at ``start``.

    Rows are range-partitioned, sorted and numbered within each partition. Only one count per
    partition is collected, to compute the partition offsets. The result is backed by a checkpoint.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_NUMBER_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset = F.split(F.lit(" ".join(map(str, offsets))), " ").cast("array<bigint>")[
        partition_id
    ]
    row_number = offset + F.col("_id") % 2**_ROW_NUMBER_BITS
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def with_reverse_cumulative_min(
    df: DataFrame,
    pos_col: str,
    value: Column,
    min_col: str,
    rows_per_block: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``min_col``: the minimum ``value`` over the current row and all following rows.

    ``pos_col`` must come from ``with_global_row_number``. The running minimum is computed within
    each block of consecutive positions, then combined with the minimum of all later blocks.
    """
    blocks = df.withColumns(
        {"_block": F.expr(f"`{pos_col}` div {rows_per_block}"), min_col: value}
    )
    later_blocks = Window.orderBy(F.desc("_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_block_mins = (
        blocks.groupBy("_block")
        .agg(F.min(min_col).alias(min_col))
        .select("_block", F.min(min_col).over(later_blocks).alias("_carried"))
    )
    block_window = Window.partitionBy("_block").orderBy(F.desc(pos_col))
    return (
        blocks.withColumn(min_col, F.min(min_col).over(block_window))
        .join(later_block_mins, "_block")
        .select(*df.columns, F.least(min_col, "_carried").alias(min_col))
    )
