"""Batch and streaming readers for the market tables stored as plain Parquet."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spotwatt import schemas
from spotwatt.scaling.shuffles import has_too_few_splits, repartition_small_scan
from spotwatt.sources.files import Location

# Default micro-batch size limit per cluster core. Remaining input is left for later batches.
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024


def create_bounded_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in micro-batches of bounded size."""
    if files_per_batch is not None:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder, oldest file first, picking up new files as they arrive."""
    reader = create_bounded_reader(spark, files_per_batch).schema(schema)
    if not Location(spark, path).is_file():
        return reader.parquet(path)
    # A file stream treats a plain path as a folder, so use a glob pattern to match a single file.
    parent, slash, name = re.sub(r"([\\*?\[\]{},])", r"\\\1", path).rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


@dataclass(frozen=True)
class Archive:
    """A folder that stores each table as a file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def records(self) -> DataFrame:
        """Read the append-only record table, which has one row per consumed message."""
        return self._read("market_records", schemas.MARKET_RECORDS)

    def records_to_parse(self) -> DataFrame:
        """Read the record table, repartitioning if needed to parse payloads in parallel."""
        return repartition_small_scan(self.records())

    def hourly_facts(self) -> DataFrame:
        """Read the hourly fact table."""
        return self._read("hourly_facts", schemas.HOURLY_FACTS)

    def commits(self) -> DataFrame:
        """Read the log of offsets committed by consumer groups."""
        return self._read("consumer_offsets", schemas.CONSUMER_OFFSETS)

    def messages(self) -> DataFrame:
        """Read all messages from the broker, including redeliveries."""
        return self._read("topic_messages", schemas.TOPIC_MESSAGES)

    def messages_to_parse(self) -> DataFrame:
        """Read the messages, repartitioning if needed to parse payloads in parallel."""
        return repartition_small_scan(self.messages())

    def responses(self) -> DataFrame:
        """Read the saved API responses."""
        return repartition_small_scan(
            self._read("api_responses", schemas.API_RESPONSES)
        )

    def record_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read :meth:`records` as a stream."""
        return self._stream("market_records", schemas.MARKET_RECORDS, files_per_batch)

    def message_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read :meth:`messages` as a stream."""
        messages_df = self._stream(
            "topic_messages", schemas.TOPIC_MESSAGES, files_per_batch
        )
        return _repartition_small_stream(messages_df, self.messages())

    def message_stream_in_halves(self, staging_path: str) -> DataFrame:
        """Stream :meth:`messages` in two micro-batches, so a job can stop between them.

        A file is never split across micro-batches, so a single-file table is staged as two files.
        """
        messages_df = self.messages()
        if (n_files := len(messages_df.inputFiles())) > 1:
            return self.message_stream((n_files + 1) // 2)
        messages_df.repartition(2).write.parquet(staging_path)
        return stream_parquet(self.spark, staging_path, schemas.TOPIC_MESSAGES, 1)

    def response_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read :meth:`responses` as a stream."""
        responses_df = self._stream(
            "api_responses", schemas.API_RESPONSES, files_per_batch
        )
        return _repartition_small_stream(
            responses_df, self._read("api_responses", schemas.API_RESPONSES)
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _stream(
        self, table: str, schema: str, files_per_batch: int | None
    ) -> DataFrame:
        return stream_parquet(self.spark, self._path(table), schema, files_per_batch)


def _repartition_small_stream(stream_df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Repartition a stream whose source table has too few splits to use all cores.

    JSON compresses tenfold and is expensive to parse, so a few megabytes keep one core busy.
    """
    cores = stream_df.sparkSession.sparkContext.defaultParallelism
    return stream_df.repartition(cores) if has_too_few_splits(scan_df) else stream_df
