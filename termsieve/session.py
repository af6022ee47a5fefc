"""Spark session setup and the shared folder for intermediate job results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming and iterative jobs repeat their plans; cache the generated code for all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark remove a checkpoint once no DataFrame uses it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the caller, spark-submit or the cluster.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Larger input partitions allow more partial aggregation before the shuffle.
    "spark.sql.files.maxPartitionBytes": "512m",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    SKEW_JOIN_SETTING: "true",
    # Keep a sketch per category and year in memory instead of sorting the task's input.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Any vocabulary overflows the small first-level hash map, which then only adds a lookup.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("termsieve")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, SESSION_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each session setting that is not already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        sc.setCheckpointDir(configured_folder or _get_local_shared_folder(sc.master))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from the plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).limit(0)


def _get_local_shared_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors of {master} can reach."
        )
    folder = tempfile.mkdtemp(prefix="termsieve-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"
