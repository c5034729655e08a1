"""Base classes for streaming jobs: query lifecycle and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spotwatt.sources.layout import TableLayout
from spotwatt.sources.tables import InputProgress, Table

# Spark sets this on the query's thread. It is stable across restarts from the same checkpoint.
QUERY_ID_PROPERTY = "sql.streaming.queryId"

POLL_SECONDS = 0.05

# The first batch runs immediately, so a very long trigger interval limits a query to one batch.
SINGLE_BATCH_TRIGGER_INTERVAL = "100000 days"


class StreamJob(ABC):
    """A streaming query that can be stopped at any point and resumed from its checkpoint."""

    @abstractmethod
    def writer(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformations and sink."""

    def start(
        self, stream_df: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query in the background, resuming from ``checkpoint`` if it exists.

        If ``every`` is a trigger interval such as "30 seconds", the query runs until stopped.
        Otherwise it processes all available data and terminates.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df, str(checkpoint)).trigger(**trigger)
        return writer.option("checkpointLocation", str(checkpoint)).start()

    def run(
        self, stream_df: DataFrame, checkpoint: str, every: str | None = None
    ) -> None:
        """Run the query, blocking until it terminates or is interrupted."""
        _wait_and_stop(self.start(stream_df, checkpoint, every))

    def run_one_batch(self, stream_df: DataFrame, checkpoint: str) -> None:
        """Process at most one micro-batch, then stop."""
        query = self.start(stream_df, checkpoint, every=SINGLE_BATCH_TRIGGER_INTERVAL)
        _wait_and_stop(query, is_done=lambda: query.lastProgress is not None)


class MicroBatchJob(StreamJob):
    """A ``foreachBatch`` job for what a file sink cannot do, such as multi-table writes or updates.

    On restart, Spark replays the batch that was in progress. :meth:`store` receives the same
    :class:`InputProgress` as before, which each table uses to detect the replay.
    """

    output_mode = "append"

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, progress: InputProgress) -> None:
        """Write one micro-batch of the transformed stream."""

    def writer(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Build a writer that passes each micro-batch from :meth:`transform` to :meth:`store`."""

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                QUERY_ID_PROPERTY
            )
            self.store(batch_df, InputProgress(query_id or checkpoint, batch_id))

        writer = self.transform(stream_df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(store_batch)


class MaterializedView(MicroBatchJob):
    """A job that maintains a result incrementally, with its tables and checkpoint in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job runs."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.run(stream_df, self.checkpoint)
        return self.result()

    def _table(self, name: str, layout: TableLayout) -> Table:
        return Table(self._spark, f"{self._folder}/{name}", layout)


def _wait_and_stop(
    query: StreamingQuery, is_done: Callable[[], bool] = lambda: False
) -> None:
    try:
        while not (query.awaitTermination(POLL_SECONDS) or is_done()):
            pass
    finally:
        query.stop()
