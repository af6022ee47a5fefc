"""Deterministic hash-based sampling. Inclusion depends on the row id and seed, not on row order."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsieve.operators.joins import SideTable
from termsieve.session import checkpoint

_HASH_BITS = 64
_UNIFORM_BITS = 53
_BUCKET_BITS = 12


def is_sampled(id_col: str, probability: float, seed: int) -> Column:
    """Return a Bernoulli sampling predicate that selects each row with ``probability``."""
    uniform = F.shiftrightunsigned(
        _sampling_hash(id_col, seed), _HASH_BITS - _UNIFORM_BITS
    )
    return uniform < probability * 2**_UNIFORM_BITS


def stratified_sample(
    df: DataFrame, stratum: str, id_col: str, share: Fraction, seed: int
) -> DataFrame:
    """Sample exactly ``share`` of the rows in each non-null ``stratum``, rounding the count up.

    The rows with the lowest hashes are selected. Sorting a stratum would put all of it in one task,
    so a histogram of the hashes locates the bucket containing the cutoff, and only that bucket is
    sorted. ``df`` is read twice and is never shuffled.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    sort_key = F.struct(_sampling_hash(id_col, seed).alias("lot"), id_col)
    hashed = checkpoint(df.select(stratum, sort_key.alias("_ticket")))
    hashed = hashed.withColumn(
        "bucket", F.shiftright("_ticket.lot", _HASH_BITS - _BUCKET_BITS)
    )

    window = Window.partitionBy(stratum)
    sample_size = F.expr(f"(total * {share.numerator} - 1) div {share.denominator} + 1")
    cutoff_buckets = SideTable(
        hashed.groupBy(stratum, "bucket")
        .agg(F.count("*").alias("size"))
        .withColumn("total", F.sum("size").over(window))
        .withColumn(
            "before", F.sum("size").over(window.orderBy("bucket")) - F.col("size")
        )
        .withColumn("wanted", sample_size - F.col("before"))
        .where(F.col("wanted").between(1, F.col("size")))
    )
    cutoff_keys = checkpoint(
        hashed.join(
            cutoff_buckets.for_join(stratum, "bucket", "wanted"), [stratum, "bucket"]
        )
        .withColumn("place", F.row_number().over(window.orderBy("_ticket")))
        .where(F.col("place") == F.col("wanted"))
        .select(stratum, "_ticket")
    )
    with_cutoff = df.join(cutoff_buckets.hint(cutoff_keys), stratum)
    return with_cutoff.where(sort_key <= F.col("_ticket")).select(df.columns)


def _sampling_hash(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), id_col)
