"""Scalable join helpers: size-checked broadcasts, salted joins and skew-safe group totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from termsieve.session import SKEW_JOIN_SETTING, checkpoint, set_defaults

# Maximum bytes to broadcast to executors or collect into one process.
MEMORY_LIMIT_SETTING = "spark.termsieve.maxBroadcastBytes"
DEFAULT_MEMORY_LIMIT = 64 * 2**20

# Maximum rows per key that a window may process in one task.
WINDOW_LIMIT_SETTING = "spark.termsieve.maxWindowRows"
DEFAULT_WINDOW_LIMIT = 100_000

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 32


def fits_in_memory(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether data of this size may be broadcast or collected."""
    return n_bytes <= int(
        spark.conf.get(MEMORY_LIMIT_SETTING, str(DEFAULT_MEMORY_LIMIT))
    )


class SideTable:
    """A lookup table that is usually small but not guaranteed to be, such as one row per category.

    The table is checkpointed and its size estimated. ``for_join`` broadcasts it if it fits;
    otherwise the join shuffles, and adaptive query execution handles skew. Aggregates passed as
    keyword arguments are computed along with the size and exposed in ``summary``. Set ``is_stored``
    to skip the checkpoint for rows read directly from a table or an existing checkpoint.
    """

    def __init__(
        self, rows: DataFrame, *, is_stored: bool = False, **aggregates: Column
    ) -> None:
        self.rows = rows if is_stored else checkpoint(rows)
        self._aggregates = aggregates

    @cached_property
    def summary(self) -> Row:
        """Table statistics: ``n_rows``, ``n_bytes`` and the requested aggregates."""
        varlen_cols = [
            name for name, dtype in self.rows.dtypes if dtype in ("string", "binary")
        ]
        fixed_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(self.rows.columns))
        row_bytes = sum(
            (F.coalesce(F.octet_length(c), F.lit(0)) for c in varlen_cols), fixed_bytes
        )
        return self.rows.agg(
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum(row_bytes), F.lit(0)).alias("n_bytes"),
            *(expr.alias(name) for name, expr in self._aggregates.items()),
        ).collect()[0]

    @property
    def n_rows(self) -> int:
        """The exact number of rows."""
        return self.summary.n_rows

    @property
    def is_small(self) -> bool:
        """Whether the table may be broadcast or collected."""
        return fits_in_memory(self.rows.sparkSession, self.summary.n_bytes)

    def for_join(self, *columns: Column | str) -> DataFrame:
        """Return the table, or the given columns, for use as the right side of a join."""
        return self.hint(self.rows.select(*columns) if columns else self.rows)

    def hint(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if this table is small. ``df`` must be no larger than this table."""
        if self.is_small:
            return F.broadcast(df)
        # By default, Spark skips skew join optimization if it would add a shuffle downstream.
        set_defaults(df.sparkSession, {SKEW_JOIN_SETTING: "true"})
        return df

    def in_memory(self) -> pa.Table:
        """Collect all rows to the driver, raising ``ValueError`` if the table is too large."""
        if not self.is_small:
            raise ValueError(
                f"{self.n_rows} rows of {', '.join(self.rows.columns)} are more than "
                f"{MEMORY_LIMIT_SETTING} allows in one process."
            )
        return self.rows.toArrow()


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    total_col: str,
    *,
    largest_group: int,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add ``total_col``: the sum of ``value_col`` over the rows with the same non-null ``keys``.

    ``largest_group`` is an upper bound on the rows per key. Small groups are summed by a window,
    in one shuffle. A hot key's rows are never shuffled to one partition: its total is aggregated
    from partial sums and joined back. ``n_partitions`` sets the number of tasks for the window.
    """

    def with_window_total(input_df: DataFrame) -> DataFrame:
        partitioned = (
            input_df.repartition(n_partitions, *keys) if n_partitions else input_df
        )
        return partitioned.withColumn(
            total_col, F.sum(value_col).over(Window.partitionBy(*keys))
        )

    limit = _get_window_limit(df)
    if largest_group <= limit:
        return with_window_total(df)

    df, keys = checkpoint(df), list(keys)
    totals = df.groupBy(keys).agg(
        F.count("*").alias("_size"), F.sum(value_col).alias(total_col)
    )
    hot_totals = SideTable(
        totals.where(F.col("_size") > limit).drop("_size")
    ).for_join()
    regular_df = with_window_total(df.join(hot_totals, keys, "left_anti"))
    return regular_df.unionByName(df.join(hot_totals, keys)).select(
        *df.columns, total_col
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    n_uses: str,
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` on ``join_key``, salting hot keys.

    ``n_uses`` names the column of ``lookup_df`` that holds each key's row count in ``df``. Rows
    with a hot key are salted using the hash ``spread_by``, and the lookup row is replicated for
    each salt value. This works regardless of session settings and downstream operators.
    """
    n_salts = F.greatest(F.ceil(F.col(n_uses) / _get_window_limit(df)), F.lit(1))
    hot_keys = SideTable(
        lookup_df.where(n_salts > 1).select(join_key, n_salts), is_stored=True
    )
    if hot_keys.n_rows == 0:
        return df.join(lookup_df, join_key, how)
    salted = df.join(
        hot_keys.for_join().toDF(join_key, "_n_slices"), join_key, "left"
    ).withColumn("_slice", F.pmod(spread_by, F.coalesce("_n_slices", F.lit(1))))
    replicated = lookup_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [join_key, "_slice"], how).drop(
        "_n_slices", "_slice"
    )


def cross_join_summaries(left: DataFrame, right: SideTable) -> DataFrame:
    """Cross join two summary tables, for results that require the full Cartesian product.

    An example is a metric for every category pair, where cost is proportional to the output size.
    ``left`` is repartitioned first, and ``right`` is broadcast only if it is small.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(n_partitions, *left.columns).crossJoin(right.for_join())


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique id to join on. The checkpoint keeps ids stable when tasks are retried."""
    return checkpoint(df.withColumn(id_col, F.monotonically_increasing_id()))


def _get_window_limit(df: DataFrame) -> int:
    return max(
        int(df.sparkSession.conf.get(WINDOW_LIMIT_SETTING, str(DEFAULT_WINDOW_LIMIT))),
        1,
    )
