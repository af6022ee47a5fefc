"""Exact deduplication with stateful streaming, using only built-in SQL functions.

Texts are duplicates if they match after ASCII lowercasing; null text is treated as empty. For each
digest, the RocksDB state store holds the row count, the id and location of the retained row, and
the location of the first occurrence. State never expires and contains no text. To detect hash
collisions, a row that matches a known digest is compared with the first occurrence, with both
texts fetched by location.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termsieve.operators.joins import SideTable, salted_join
from termsieve.session import changed_settings, checkpoint, create_empty_df
from termsieve.sources.filesystem import FileSystem
from termsieve.sources.versioned import VersionedTable

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_COLUMNS = ["file", "row_no"]
_ARRIVAL_COLUMNS = ["doc_id", *_LOCATOR_COLUMNS, "digest", "intake"]
_ARRIVAL_SCHEMA = "doc_id bigint, file string, row_no bigint, digest binary, intake int"
_STATE_SCHEMA = (
    "digest binary, n_copies bigint, keeper struct<doc_id bigint, file string, row_no bigint>, "
    "first struct<intake int, file string, row_no bigint>"
)

# Text lookups use an IN filter to prune files when at most this many files are needed.
_MAX_LISTED_FILES = 1000

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # State stores on an executor share one memory budget and are unloaded after each commit.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
    # Tracking the row count would add a lookup to every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def normalize_text(text: Column) -> Column:
    """Normalize text for comparison: lowercase A-Z and replace null with an empty string."""
    return F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


class DedupIndex:
    """An incremental deduplication index of the Parquet path ``source``, stored in ``index_dir``.

    Files may be added to the source at any time, but are assumed immutable. Among duplicates, the
    row with the largest ``doc_id`` is retained. Null ids sort lowest, and ties go to the last row
    by file and row index, so exactly one row is retained per text.

    Spark fixes the number of state partitions on the first run, using the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        index_dir: str,
        hash_fn: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._source = source
        self._folder = index_dir
        self._digest = hash_fn
        self._files = FileSystem(spark)
        # Hash collisions: rows that differ from their digest's first row. One version per run.
        self._strangers = VersionedTable(
            spark, f"{index_dir}/strangers", _ARRIVAL_SCHEMA
        )

    @classmethod
    def of_table(cls, docs: DataFrame, index_dir: str) -> DedupIndex:
        """Create an index for any DataFrame.

        Rows are located by file, so anything but a plain Parquet scan is written out first.
        """
        source = _get_parquet_path(docs)
        if source is None:
            source = f"{index_dir}/documents"
            docs.write.parquet(source)
        return cls(docs.sparkSession, source, index_dir)

    def catch_up(self) -> DedupIndex:
        """Ingest files added since the last call. An interrupted call is safe to retry.

        One stream logs each row's digest and location, so texts are never rehashed. A second
        aggregates that log into the state; partial aggregation limits a hot key to one update per
        task. New digest matches are then checked for collisions. Each run has a sequence number
        (``intake``), so a digest's first occurrence never changes once it has been used, and no
        row is checked twice.
        """
        last_run_id = self._strangers.version()
        run_id = 0 if last_run_id is None else last_run_id + 1
        # File streams require a directory or glob, so convert a single file path to a glob.
        is_file = self._files.file_size(self._source) is not None
        pattern = (
            f"{self._source[:-1]}[{self._source[-1]}]" if is_file else self._source
        )
        documents = self._spark.readStream.schema(_DOCUMENT_SCHEMA).parquet(pattern)
        digest = self._digest(normalize_text(F.col("text")))
        arrivals = documents.select(
            "doc_id", *_locator_columns(documents), digest, F.lit(run_id)
        )
        self._run(arrivals.toDF(*_ARRIVAL_COLUMNS), "arrivals", "parquet", "append")

        log_df = self._spark.readStream.schema(_ARRIVAL_SCHEMA).parquet(
            f"{self._folder}/arrivals"
        )
        with changed_settings(self._spark, _STATE_STORE_CONFIG):
            self._run(_group_by_digest(log_df), "state", "noop", "update")

        vars(self).pop("_repeated", None)
        matches = _look_up(
            self._arrivals().where(F.col("intake") == run_id), self._repeated
        )
        self._strangers.append(self._unlike_the_first(matches), run_id)
        self._strangers.tidy()
        return self

    def state(self) -> DataFrame:
        """Read the state store as columns ``digest``, ``n_copies``, ``keeper`` and ``first``."""
        checkpoint_dir = self._progress("state")
        if not self._files.names_in(f"{checkpoint_dir}/commits"):
            return create_empty_df(self._spark, _STATE_SCHEMA)
        state_df = self._spark.read.format("statestore").load(checkpoint_dir)
        return state_df.select("key.*", "value.*").toDF(
            "digest", "n_copies", "keeper", "first"
        )

    def decisions(self) -> DataFrame:
        """Return each ingested row's id, location, digest, ``keep_id``, ``group_size``, ``kept``.

        The last ``catch_up`` must have completed. Text is only read if there are hash collisions.
        """
        grouped = _look_up(self._arrivals(), self._repeated, "left")
        retained_key = F.coalesce("keeper", _row_key())
        return self._told_apart(grouped, self._strangers.read()).select(
            *_ARRIVAL_COLUMNS,
            retained_key["doc_id"].alias("keep_id"),
            F.coalesce("n_copies", F.lit(1)).alias("group_size"),
            (retained_key == _row_key()).alias("kept"),
        )

    def kept_rows(self, schema: StructType) -> DataFrame:
        """Read the source with ``schema``, excluding known duplicates."""
        source_df = self._spark.read.schema(schema).parquet(self._source)
        duplicates = SideTable(
            self.decisions().where(~F.col("kept")).select(_LOCATOR_COLUMNS)
        )
        keyed_df = source_df.select(
            F.struct("*").alias("row"), *_locator_columns(source_df)
        )
        return keyed_df.join(
            duplicates.for_join(), _LOCATOR_COLUMNS, "left_anti"
        ).select("row.*")

    @cached_property
    def _repeated(self) -> DataFrame:
        with changed_settings(self._spark, _STATE_STORE_CONFIG):
            return checkpoint(self.state().where(F.col("n_copies") > 1))

    def _arrivals(self) -> DataFrame:
        return self._spark.read.schema(_ARRIVAL_SCHEMA).parquet(
            f"{self._folder}/arrivals"
        )

    def _told_apart(self, grouped: DataFrame, collisions: DataFrame) -> DataFrame:
        """Recursively split ``collisions`` into separate groups until none remain."""
        if collisions.isEmpty():
            return grouped

        def regroup(df: DataFrame) -> DataFrame:
            return checkpoint(
                _look_up(df.select(_ARRIVAL_COLUMNS), checkpoint(_group_by_digest(df)))
            )

        verified = regroup(grouped.join(collisions, _LOCATOR_COLUMNS, "left_anti"))
        collision_groups = regroup(collisions)
        remaining_collisions = checkpoint(self._unlike_the_first(collision_groups))
        return verified.unionByName(
            self._told_apart(collision_groups, remaining_collisions)
        )

    def _unlike_the_first(self, matches: DataFrame) -> DataFrame:
        candidates = checkpoint(
            matches.where(F.col("first") != _arrival_order_key()).select(
                *_ARRIVAL_COLUMNS, "first"
            )
        )
        first_rows = candidates.select("digest", "first.*").groupBy(
            "digest", *_LOCATOR_COLUMNS
        )
        originals = self._with_text(
            checkpoint(first_rows.agg(_count_copies())), "original"
        )
        pairs = _look_up(
            self._with_text(candidates.drop("first"), "text"),
            checkpoint(originals.drop(*_LOCATOR_COLUMNS)),
        )
        text, original = F.col("text"), F.col("original")
        is_collision = (text != original) & (
            normalize_text(text) != normalize_text(original)
        )
        return pairs.where(is_collision).select(_ARRIVAL_COLUMNS)

    def _with_text(self, locations: DataFrame, output_col: str) -> DataFrame:
        """Look up each row's source text by location and add it as ``output_col``."""
        documents = self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(self._source)
        texts = documents.select(
            *_locator_columns(documents),
            F.coalesce("text", F.lit("")).alias(output_col),
        )
        files = locations.select("file").distinct().take(_MAX_LISTED_FILES + 1)
        if len(files) <= _MAX_LISTED_FILES:
            texts = texts.where(F.col("file").isin([row.file for row in files]))
        return texts.join(
            SideTable(locations, is_stored=True).for_join(), _LOCATOR_COLUMNS
        )

    def _run(self, stream: DataFrame, name: str, sink: str, mode: str) -> None:
        writer = (
            stream.writeStream.format(sink).outputMode(mode).trigger(availableNow=True)
        )
        query = writer.start(
            f"{self._folder}/{name}", checkpointLocation=self._progress(name)
        )
        query.awaitTermination()

    def _progress(self, name: str) -> str:
        return f"{self._folder}/progress/{name}"


def _get_parquet_path(df: DataFrame) -> str | None:
    """Return the path if ``df`` is a plain scan of one unpartitioned Parquet table, else None."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    file_index = plan.relation().location()
    is_plain_scan = (
        file_index.rootPaths().size() == 1 and file_index.partitionSchema().isEmpty()
    )
    return file_index.rootPaths().head().toString() if is_plain_scan else None


def _locator_columns(df: DataFrame) -> list[Column]:
    metadata = df.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row_no")]


def _row_key() -> Column:
    return F.struct("doc_id", *_LOCATOR_COLUMNS)


def _arrival_order_key() -> Column:
    return F.struct("intake", *_LOCATOR_COLUMNS)


def _count_copies() -> Column:
    return F.count("*").alias("n_copies")


def _group_by_digest(df: DataFrame) -> DataFrame:
    retained = F.max(_row_key()).alias("keeper")
    first = F.min(_arrival_order_key()).alias("first")
    return df.groupBy("digest").agg(_count_copies(), retained, first)


def _look_up(df: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    salt = F.xxhash64(*_LOCATOR_COLUMNS)
    return salted_join(
        df, lookup_df, "digest", n_uses="n_copies", spread_by=salt, how=how
    )
