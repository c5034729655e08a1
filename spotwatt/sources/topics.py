"""Kafka and file-based brokers for topics of unkeyed UTF-8 JSON messages."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.feeds import TOPICS, Topics
from spotwatt.sources.archive import create_bounded_reader
from spotwatt.sources.files import Location

KAFKA_MAX_BATCH_MESSAGES = 10_000_000


class Broker(Protocol):
    """Message broker interface used by the producer and the consumers."""

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        """Send each row's ``payload`` to its ``topic``, blocking until all are delivered.

        ``delivery`` is an idempotency key for the batch, which lets a broker detect retries.
        """

    def subscribe(self, spark: SparkSession, topics: Topics = TOPICS) -> DataFrame:
        """Stream the topics from their earliest message, using the ``TOPIC_MESSAGES`` schema."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Batch-read the ``payload`` of every message in a topic."""


@dataclass(frozen=True)
class FolderBroker:
    """File-based broker with one folder per topic and one JSON Lines subfolder per delivery.

    Each delivery is staged and then renamed into place, so subscribers never see a partial write,
    and duplicate deliveries are ignored. This requires a file system with atomic folder renames.
    Messages have no offset. Their partition is a hash of the file path, and their ``sent_at`` is
    the file's modification time.
    """

    folder: str
    files_per_batch: int | None = None

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        """Publish the messages exactly once."""
        root = Location(messages_df.sparkSession, self.folder)
        with root.working_folder("_outbox") as outbox:
            staging_folder = outbox / "messages"
            messages_df.select("topic", "payload").write.partitionBy("topic").text(
                str(staging_folder)
            )
            for name in staging_folder.names():
                if name.startswith("topic="):
                    topic_folder = root / name.removeprefix("topic=")
                    topic_folder.make_folder()
                    if not (topic_folder / delivery).exists():
                        (staging_folder / name).move_to(topic_folder / delivery)

    def subscribe(self, spark: SparkSession, topics: Topics = TOPICS) -> DataFrame:
        """Stream all existing and new messages from the topics."""
        return reduce(DataFrame.union, (self._follow(spark, topic) for topic in topics))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Batch-read all payloads published to the topic so far."""
        return spark.read.text(self._open(spark, topic), recursiveFileLookup=True).toDF(
            "payload"
        )

    def _open(self, spark: SparkSession, topic: str) -> str:
        folder = Location(spark, self.folder) / topic
        folder.make_folder()
        return str(folder)

    def _follow(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = create_bounded_reader(spark, self.files_per_batch).option(
            "recursiveFileLookup", True
        )
        return reader.text(self._open(spark, topic)).select(
            F.lit(topic).alias("topic"),
            F.xxhash64("_metadata.file_path").alias("partition_no"),
            F.lit(None).cast("bigint").alias("offset_no"),
            F.col("_metadata.file_modification_time").alias("sent_at"),
            F.col("value").alias("payload"),
        )


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires the ``spark-sql-kafka`` package on Spark's classpath."""

    servers: str
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        """Publish the messages at least once; Spark's Kafka writer is not transactional."""
        to_kafka(messages_df).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def subscribe(self, spark: SparkSession, topics: Topics = TOPICS) -> DataFrame:
        """Stream from the earliest offsets, or resume from the query's checkpoint."""
        reader = spark.readStream.format("kafka").options(**self.reader_options(topics))
        return from_kafka(reader.load())

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Batch-read all payloads that Kafka still retains for the topic."""
        options = self.reader_options() | {"subscribe": topic}
        return from_kafka(spark.read.format("kafka").options(**options).load()).select(
            "payload"
        )

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }

    def reader_options(self, topics: Topics = TOPICS) -> dict[str, str]:
        """Return the Kafka source options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(
                self.messages_per_batch or KAFKA_MAX_BATCH_MESSAGES
            ),
        }
        return {**options, **self.options}


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    return messages_df.select("topic", F.encode("payload", "UTF-8").alias("value"))


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the ``TOPIC_MESSAGES`` schema."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )
