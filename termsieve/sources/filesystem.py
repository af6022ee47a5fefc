"""File utilities for any file system that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from itertools import count

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from termsieve.session import new_scratch_path

Materializer = Callable[[DataFrame], DataFrame]


class FileSystem:
    """A wrapper around the Hadoop FileSystem API.

    Paths are strings, as for ``spark.read``: ``hdfs://...``, ``s3a://...`` or a plain path.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._hadoop("fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if ``path`` is not a single file."""
        fs, hadoop_path = self._resolve(path)
        return (
            fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None
        )

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        # Join the paths in the JVM to keep the number of Py4J calls constant.
        paths = self._hadoop("fs.FileUtil").stat2Paths(fs.listStatus(hadoop_path))
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def touch(self, path: str) -> None:
        """Create an empty file, which must not exist yet."""
        fs, hadoop_path = self._resolve(path)
        overwrite = False
        fs.create(hadoop_path, overwrite).close()

    def total_size(self, directory: str) -> int:
        """Return the total size in bytes of all files under ``directory``."""
        fs, hadoop_path = self._resolve(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def concatenate(self, parts: list[str], target: str) -> None:
        """Stream ``parts`` into a temporary file, then rename it to overwrite ``target``."""
        fs, target_path = self._resolve(target)
        target_path = fs.makeQualified(target_path)
        temp_name = f".{target_path.getName()}.{uuid.uuid4().hex}"
        temp_path = self._path_class(f"{target_path.getParent()}/{temp_name}")
        try:
            with closing(fs.create(temp_path)) as output_stream:
                for part in parts:
                    part_fs, part_path = self._resolve(part)
                    with closing(part_fs.open(part_path)) as input_stream:
                        input_stream.transferTo(output_stream)
            self._move_over(temp_path, target_path)
        except Exception:
            recursive = False
            fs.delete(temp_path, recursive)
            raise

    def reserve(self, directory: str) -> str:
        """Register ownership of a directory about to be created. It must not exist yet."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._own_folders.add(directory)
        return directory

    def owns(self, directory: str) -> bool:
        """Return whether this instance reserved ``directory`` and has not removed it since."""
        return directory in self._own_folders

    def remove_own_folder(self, directory: str) -> None:
        """Recursively delete a reserved directory. Pre-existing data cannot be deleted this way."""
        if not self.owns(directory):
            raise PermissionError(f"{directory} was not created by this job")
        self._own_folders.remove(directory)
        fs, hadoop_path = self._resolve(directory)
        recursive = True
        fs.delete(hadoop_path, recursive)

    def _move_over(self, source: JavaObject, target: JavaObject) -> None:
        option_class = self._hadoop("fs.Options$Rename")
        options = self._gateway.new_array(option_class, 1)
        options[0] = option_class.OVERWRITE
        context = self._hadoop("fs.FileContext").getFileContext(
            target.toUri(), self._configuration
        )
        context.rename(source, target, options)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new path in the shared scratch directory and delete it on exit."""
    fs = FileSystem(spark)
    temp_dir = fs.reserve(new_scratch_path(spark, purpose))
    try:
        yield temp_dir
    finally:
        fs.remove_own_folder(temp_dir)


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet in the shared scratch directory.

    Unlike a checkpoint, the table is compressed, supports column pruning, is read in only as many
    tasks as its size requires, and is deleted as soon as the context exits.
    """
    table_ids = count()
    with temporary_folder(spark, purpose) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize
