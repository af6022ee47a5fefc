"""Replay a stored table through a streaming job, to backfill it or test it on historical data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.sources.filesystem import temporary_folder
from termsieve.sources.lines import stream_lines
from termsieve.streaming.job import StreamJob


def replay(
    df: DataFrame,
    order_col: str,
    job: StreamJob,
    *,
    n_batches: int = 3,
    as_text: bool = False,
) -> DataFrame:
    """Feed ``df`` to ``job`` as batches of files, split by ranges of the non-null ``order_col``.

    After each batch is written, the job resumes from its checkpoint, processes the available data
    and stops, as it would under a scheduler. With ``as_text`` the files contain only ``raw_line``.
    Returns the job's result.
    """
    spark = df.sparkSession
    with temporary_folder(spark, "inbox") as input_dir:
        for batch in _split_into_ranges(df, order_col, n_batches):
            if as_text:
                batch.select("raw_line").write.mode("append").text(input_dir)
                stream = stream_lines(spark, input_dir)
            else:
                batch.write.mode("append").parquet(input_dir)
                stream = spark.readStream.schema(df.schema).parquet(input_dir)
            job.start(stream, availableNow=True).awaitTermination()
    return job.result()


def _split_into_ranges(
    df: DataFrame, order_col: str, n_ranges: int
) -> Iterator[DataFrame]:
    """Yield consecutive ranges of roughly equal size. Rows tied on ``order_col`` stay together."""
    quantiles = [i / n_ranges for i in range(1, n_ranges + 1)]
    # Collect the bounds as strings to avoid any time zone conversion of timestamps.
    (bounds,) = df.select(
        F.percentile_approx(order_col, quantiles).cast("array<string>")
    ).first()
    for bound in (bounds or [])[:-1]:
        in_range = F.col(order_col) <= F.lit(bound).cast(df.schema[order_col].dataType)
        yield df.where(in_range)
        df = df.where(~in_range)
    yield df
