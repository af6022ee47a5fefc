"""Versioned Parquet tables that support safe overwrites and appends on any file system.

Nothing is overwritten in place. Each write goes to a new subdirectory, such as
``v00000007.000-delta``, and is committed by creating a marker file there. A job that fails
mid-write thus leaves the table unchanged. Each table must have only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termsieve.operators.count_table import COUNT_SCHEMA, sum_counts
from termsieve.operators.joins import SideTable
from termsieve.operators.ranking import top_k_per_group
from termsieve.session import create_empty_df
from termsieve.sources.filesystem import FileSystem

FINISHED_MARKER = "_FINISHED"

# A write is a full snapshot, one version's delta, or the compacted deltas up to its own version.
FULL, DELTA, FOLDED = "full", "delta", "folded"

_FOLDER_NAME = re.compile(rf"v(\d+)\.(\d+)-({FULL}|{DELTA}|{FOLDED})(\d*)")


class WriteAttempt(NamedTuple):
    """An attempt to write a table version. The latest committed attempt takes precedence."""

    version: int
    attempt: int
    kind: str
    n_versions: int = 1

    def supersedes(self, earlier: WriteAttempt) -> bool:
        """Return whether this write's version range covers an earlier write."""
        return earlier.version > self.version - self.n_versions


class VersionedTable:
    """A table with a declared schema, read as its latest snapshot plus all later deltas."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._files = FileSystem(spark)

    def folder_of(self, write: WriteAttempt) -> str:
        """Return the directory containing a write's Parquet files."""
        span = write.n_versions if write.kind == FOLDED else ""
        return (
            f"{self.path}/v{write.version:08d}.{write.attempt:03d}-{write.kind}{span}"
        )

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        committed = (
            write for write in reversed(self._writes()) if self._is_finished(write)
        )
        return next((write.version for write in committed), None)

    def next_version(self) -> int:
        """Return the version after the highest one attempted, whether committed or not."""
        return max((write.version for write in self._writes()), default=-1) + 1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest); empty before the first write."""
        base, deltas = self._layers(version)
        return self._apply(base, deltas) if deltas else self._scan(base)

    def read_as_input(self) -> DataFrame:
        """Read the current snapshot and deltas unmerged, or else plain Parquet files at this path.

        Unlike ``read``, this fails if the path has no data or holds a different kind of table,
        whose missing columns would be read as nulls and produce an empty result.
        """
        base, deltas = self._layers(None)
        paths = [self.folder_of(write) for write in base + deltas]
        if not paths and self._writes():
            raise FileNotFoundError(f"{self.path} holds only unfinished writes")
        paths = paths or [self.path]
        actual_cols = self.spark.read.parquet(paths[-1]).columns
        if missing_cols := [
            name for name in self.schema.names if name not in actual_cols
        ]:
            raise ValueError(f"{self.path} lacks the columns {', '.join(missing_cols)}")
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows as stored."""
        return self._write(df, version, FULL)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` and return the rows as stored. Rewriting a version supersedes it."""
        return self._write(df, version, DELTA)

    def tidy(self, history: int = 8) -> None:
        """Compact deltas and delete expired writes to keep reads fast and storage bounded.

        Whenever the last ``history`` deltas each cover the same number of versions, they are
        compacted into one, so write and read amplification are logarithmic in the version count.
        If by then the deltas have reached their snapshot's size, a new snapshot is written instead.

        Directories written by this instance are deleted once none of the last ``history`` versions
        needs them.
        """
        base, deltas = self._layers(None)
        if to_compact := _select_deltas_to_compact(deltas, max(history, 2)):
            version = to_compact[-1].version
            first_version = to_compact[0].version - to_compact[0].n_versions + 1
            if self._size(deltas) >= self._size(base):
                self._write(self._apply(base, deltas), version, FULL)
            else:
                self._write(
                    self._apply([], to_compact),
                    version,
                    FOLDED,
                    version - first_version + 1,
                )

        cutoff_version = (self.version() or 0) - history
        base, deltas = self._layers(cutoff_version)
        for write in self._writes():
            is_expired = write.version <= cutoff_version and write not in base + deltas
            if is_expired and self._files.owns(self.folder_of(write)):
                self._files.remove_own_folder(self.folder_of(write))

    def _apply(
        self, base: Sequence[WriteAttempt], deltas: Sequence[WriteAttempt]
    ) -> DataFrame:
        return self._scan(base).union(self._scan(deltas))

    def _write(
        self, df: DataFrame, version: int | None, kind: str, n_versions: int = 1
    ) -> DataFrame:
        version = self.next_version() if version is None else version
        earlier_attempts = [
            write.attempt for write in self._writes() if write.version == version
        ]
        write = WriteAttempt(
            version, max(earlier_attempts, default=-1) + 1, kind, n_versions
        )
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        output_dir = self._files.reserve(self.folder_of(write))
        df.select(*columns).write.parquet(output_dir)
        self._files.touch(f"{output_dir}/{FINISHED_MARKER}")
        return self._scan([write])

    def _scan(self, writes: Sequence[WriteAttempt]) -> DataFrame:
        if not writes:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.folder_of, writes))

    def _layers(
        self, version: int | None
    ) -> tuple[list[WriteAttempt], list[WriteAttempt]]:
        """Return the latest snapshot as of ``version``, if any, and its deltas, oldest first."""
        deltas: list[WriteAttempt] = []
        for write in reversed(self._writes()):
            if version is not None and write.version > version:
                continue
            if (deltas and deltas[0].supersedes(write)) or not self._is_finished(write):
                continue
            if write.kind == FULL:
                return [write], deltas
            deltas.insert(0, write)
        return [], deltas

    def _writes(self) -> list[WriteAttempt]:
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, self._files.names_in(self.path))
        )
        return sorted(
            WriteAttempt(int(m[1]), int(m[2]), m[3], int(m[4] or 1)) for m in matches
        )

    def _size(self, writes: Sequence[WriteAttempt]) -> int:
        return sum(self._files.total_size(self.folder_of(write)) for write in writes)

    def _is_finished(self, write: WriteAttempt) -> bool:
        return self._files.exists(f"{self.folder_of(write)}/{FINISHED_MARKER}")


class KeyedTable(VersionedTable):
    """A merge-on-read table in which appended rows are upserted by a non-null key.

    An upsert writes only the changed rows, regardless of table size. Reads do not shuffle the
    unchanged rows as long as the changed keys can be broadcast.

    Changed rows are partitioned by their key, or by the key columns in ``spread_by``, which lets
    downstream operations on small groups of keys reuse the same shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        spread_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._spread_by = spread_by

    def look_up(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows as of ``version`` whose keys occur in the checkpointed ``keys_df``.

        The snapshot and deltas are filtered first, so when the keys can be broadcast, as those of
        a micro-batch can, only the row versions matching those keys are shuffled.
        """
        base, deltas = self._layers(version)
        keys = SideTable(keys_df.select(self.key), is_stored=True)
        matched = self._stacked(base + deltas).join(
            keys.for_join(), self.key, "left_semi"
        )
        return self._latest(matched)

    def _apply(
        self, base: Sequence[WriteAttempt], deltas: Sequence[WriteAttempt]
    ) -> DataFrame:
        changes = self._stacked(deltas)
        if not base:
            return self._latest(changes)
        changed_keys = SideTable(changes.select(self.key), is_stored=True)
        unchanged = self._scan(base).join(
            changed_keys.for_join(), self.key, "left_anti"
        )
        return unchanged.select(self.schema.names).union(self._latest(changes))

    def _stacked(self, writes: Sequence[WriteAttempt]) -> DataFrame:
        dfs = (
            self._scan([write]).withColumn("_version", F.lit(write.version))
            for write in writes
        )
        return reduce(
            DataFrame.union, dfs, self._scan([]).withColumn("_version", F.lit(0))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        if self._spread_by:
            df = df.repartition(*self._spread_by)
        latest = top_k_per_group(df, self.key, [F.desc("_version")], 1, "_rank")
        return latest.select(self.schema.names)


class CountTable(VersionedTable):
    """A versioned count table. Appended counts are summed with existing counts by key."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, COUNT_SCHEMA)

    def _apply(
        self, base: Sequence[WriteAttempt], deltas: Sequence[WriteAttempt]
    ) -> DataFrame:
        return sum_counts(super()._apply(base, deltas))


def _select_deltas_to_compact(
    deltas: Sequence[WriteAttempt], fanout: int
) -> Sequence[WriteAttempt]:
    """Return the longest suffix covering at least ``fanout`` times its first delta's versions."""
    for start, first_delta in enumerate(deltas):
        if (
            sum(write.n_versions for write in deltas[start:])
            >= fanout * first_delta.n_versions
        ):
            return deltas[start:]
    return []
