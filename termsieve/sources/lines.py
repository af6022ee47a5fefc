"""Read and write UTF-8 text files as DataFrames with a ``raw_line`` column."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsieve.operators.joins import SideTable
from termsieve.session import changed_settings
from termsieve.sources.filesystem import FileSystem, temporary_folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into ``file_name`` and ``raw_line``, with any line ending.

    ``file_name`` is the full path, since daily directories often repeat the same base names.
    """
    return _with_file_name(spark.read.text(path))


def stream_lines(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream the files that arrive in ``input_dir``, with the same columns as ``read_lines``."""
    return _with_file_name(spark.readStream.options(**options).text(input_dir))


@contextmanager
def numbered_lines(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the ``read_lines`` columns plus a 1-based ``line_id`` across files in path order.

    Large files are read in many splits. A first scan counts the lines per split to compute its
    offset, so no line is copied or shuffled. Use the DataFrame inside the context, which keeps
    split boundaries stable if executors are added or removed between the scans.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    split_keys = ["file_name", "file_block_start"]
    pinned_conf = {
        conf_key: spark.conf.get(conf_key, None)
        or spark.sparkContext.defaultParallelism
    }
    with changed_settings(spark, pinned_conf):
        lines = _with_file_name(spark.read.text(path), "_metadata.file_block_start")
        lines = lines.withColumn("_id", F.monotonically_increasing_id())
        split_stats = lines.groupBy(*split_keys).agg(
            F.count("*").alias("size"), F.min("_id").alias("first")
        )
        # This unpartitioned window processes only one row per split.
        offset = (
            F.sum("size").over(Window.orderBy(split_keys))
            - F.col("size")
            - F.col("first")
            + 1
        )
        offsets = SideTable(split_stats.select(*split_keys, offset.alias("_shift")))
        yield lines.join(offsets.for_join(), split_keys).select(
            (F.col("_id") + F.col("_shift")).alias("line_id"), "file_name", "raw_line"
        )


def write_lines(
    lines: DataFrame, output_dir: str, subfolder_per: str | None = None
) -> None:
    """Write ``raw_line`` unchanged as text files to ``output_dir``, which must not exist yet."""
    partition_cols = [subfolder_per] if subfolder_per else []
    lines.select(*partition_cols, "raw_line").write.partitionBy(*partition_cols).text(
        output_dir
    )


def write_single_file(
    lines: DataFrame, line_col: str, order_col: str, path: str
) -> None:
    """Write ``line_col``, sorted by ``order_col``, to a single text file at ``path``.

    Spark writes sorted part files to the shared scratch directory, and these are then concatenated.
    An existing file at ``path`` stays intact until the new one is complete.
    """
    fs = FileSystem(lines.sparkSession)
    with temporary_folder(lines.sparkSession, "parts") as parts_dir:
        lines.orderBy(order_col).select(line_col).write.text(parts_dir)
        part_names = [
            name for name in fs.names_in(parts_dir) if name.startswith("part-")
        ]
        fs.concatenate([f"{parts_dir}/{name}" for name in part_names], path)


def _with_file_name(df: DataFrame, *extra_cols: str) -> DataFrame:
    file_name = F.col("_metadata.file_path").alias("file_name")
    return df.select(file_name, F.col("value").alias("raw_line"), *extra_cols)
