"""Base class for streaming jobs, with checkpointing and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termsieve.session import changed_settings

# Version 0 of a job's tables is reserved for data loaded before the stream starts.
INITIAL_VERSION = 0


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint under ``job_dir``.

    Each micro-batch writes its own version of the job's tables, and reads them only as of the
    previous version. If the job fails mid-batch, Spark replays the batch and the second write
    supersedes the first, which gives exactly-once semantics.

    ``n_partitions`` overrides ``spark.sql.shuffle.partitions``. This matters for stateful jobs,
    where Spark fixes that number at the first start and then commits every partition in each batch.
    """

    output_mode = "append"

    def __init__(self, job_dir: str, n_partitions: int | None = None) -> None:
        self.folder = job_dir
        self._settings = (
            {"spark.sql.shuffle.partitions": n_partitions} if n_partitions else {}
        )

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(
                lambda df, batch_id: self.process(df, INITIAL_VERSION + 1 + batch_id)
            )
        )
        with changed_settings(stream.sparkSession, self._settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Process one micro-batch of ``prepare``'s output and write the result as ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""
