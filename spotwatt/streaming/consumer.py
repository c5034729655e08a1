"""Consumers that ingest messages from the two topics and quarantine invalid ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spotwatt import schemas
from spotwatt.feeds import TOPICS, Topics
from spotwatt.operators.messages import (
    decode,
    is_accepted,
    add_ingest_metadata,
    validate,
)
from spotwatt.scaling.joins import anti_join_null_safe
from spotwatt.sources.batches import BatchFolder
from spotwatt.sources.existing import ExistingTable
from spotwatt.sources.layout import TableLayout
from spotwatt.sources.records import RecordTable
from spotwatt.sources.scratch import cached
from spotwatt.sources.tables import InputProgress
from spotwatt.streaming.job import MicroBatchJob, StreamJob

QUARANTINE_LAYOUT = TableLayout(schemas.QUARANTINED_MESSAGES, by_day_of="sent_at")

READINGS_LAYOUT = TableLayout(
    """
    event_id string, production_type string, topic string, partition_no bigint, offset_no bigint,
    sent_at timestamp, hour_utc timestamp, payload string
    """,
    by_day_of="hour_utc",
)


@dataclass
class Consumer(StreamJob):
    """Appends one record per delivered message, including its full payload.

    Duplicate and late messages are kept. The job is stateless and needs no shuffle: all rows in a
    batch have the same ingest date, so each task writes the rows it read.
    """

    records: RecordTable
    topics: Topics = TOPICS

    def writer(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Decode messages from both feeds and route each to the record table or its quarantine."""
        return self.records.sink(
            add_ingest_metadata(decode(stream_df, self.topics)), checkpoint
        )


class TableConsumer(MicroBatchJob):
    """A :class:`Consumer` variant that writes to an existing table.

    Writes are exactly-once for files and at-least-once for databases. With ``keep_send_time``,
    ``ingested_at`` is set to the message's ``sent_at`` instead of the processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        records: ExistingTable,
        quarantine_path: str,
        topics: Topics = TOPICS,
        keep_send_time: bool = False,
    ) -> None:
        self.records = records
        self.topics = topics
        self.keep_send_time = keep_send_time
        self.quarantine = BatchFolder(
            spark, quarantine_path, TableLayout(QUARANTINE_LAYOUT.schema)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Decode messages from both feeds."""
        return decode(stream_df, self.topics)

    def store(self, batch_df: DataFrame, progress: InputProgress) -> None:
        """Quarantine invalid messages, then append the valid records.

        Records are written last because a database sink cannot detect a replayed batch.
        """
        records_df = add_ingest_metadata(batch_df.where(is_accepted()))
        if self.keep_send_time:
            records_df = records_df.withColumn("ingested_at", F.col("sent_at"))
        with cached(batch_df):
            self.quarantine.append(batch_df.where(~is_accepted()), progress)
            self.records.append(records_df, progress)


class IdempotentConsumer(MicroBatchJob):
    """Validates messages and deduplicates readings, no matter how late a duplicate arrives.

    A watermark would evict old keys from state, so batches are deduplicated against the target
    table instead. The deterministic event ID includes the delivery hour, so only the partitions for
    the batch's delivery dates are read. The ID does not include the production type, so that column
    is also part of the deduplication key.
    """

    KEY = ("event_id", "production_type")
    # Messages from file-based topics have no offset, so only the payload distinguishes them.
    QUARANTINE_KEY = (*schemas.MESSAGE_KEY, "payload")

    def __init__(
        self, spark: SparkSession, folder: str, topics: Topics = TOPICS
    ) -> None:
        self.topics = topics
        self.readings = BatchFolder(spark, f"{folder}/readings", READINGS_LAYOUT)
        self.quarantine = BatchFolder(spark, f"{folder}/quarantine", QUARANTINE_LAYOUT)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Assign each message a deterministic event ID or a rejection reason."""
        return validate(stream_df, self.topics)

    def store(self, batch_df: DataFrame, progress: InputProgress) -> None:
        """Append readings and quarantine invalid messages, skipping any already stored."""
        valid_df = batch_df.where(is_accepted())
        invalid_df = batch_df.where(~is_accepted())
        with cached(batch_df):
            existing_df = self.readings.read_days_of(valid_df)
            self.readings.append(
                _deduplicate_new_rows(valid_df, existing_df, self.KEY), progress
            )
            quarantined_df = self.quarantine.read_days_of(invalid_df)
            self.quarantine.append(
                _deduplicate_new_rows(invalid_df, quarantined_df, self.QUARANTINE_KEY),
                progress,
            )


def _deduplicate_new_rows(
    df: DataFrame, existing_df: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    """Deduplicate ``df`` on ``key_cols`` and drop keys already present in ``existing_df``."""
    return anti_join_null_safe(df.dropDuplicates(list(key_cols)), existing_df, key_cols)
