"""The record table: plain Parquet, partitioned by ingest date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from spotwatt import schemas
from spotwatt.functions.times import utc_date
from spotwatt.schemas import INGEST_DATE, conform_to_schema
from spotwatt.sources.archive import stream_parquet
from spotwatt.sources.files import Location

# Columns added by the consumer: source message metadata and the rejection reason, if any.
ORIGIN_SCHEMA = "partition_no bigint, offset_no bigint, sent_at timestamp"
CONSUMED_SCHEMA = f"{schemas.MARKET_RECORDS}, {ORIGIN_SCHEMA}, reason string"

STORED, QUARANTINED = "stored", "quarantined"
PARTITION_SCHEMA = f"verdict string, {INGEST_DATE} date"


@dataclass(frozen=True)
class RecordTable:
    """A record table at a path, written by a batch job or appended to by a stream.

    A stream also quarantines invalid messages here, so valid and invalid rows are written in one
    pass and published in one commit::

        <path>/verdict=stored/ingest_date=2022-05-01/part-*.parquet
        <path>/verdict=quarantined/ingest_date=2022-05-01/part-*.parquet
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the records. Filtering on ``ingest_date`` enables partition pruning."""
        return _exclude_quarantined(self._scan())

    def follow(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the records as a stream, starting with the oldest."""
        schema = f"{CONSUMED_SCHEMA}, {PARTITION_SCHEMA}"
        return _exclude_quarantined(
            stream_parquet(self.spark, str(self.path), schema, files_per_batch)
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantined messages with their payloads and rejection reasons."""
        quarantined_df = self._scan().where(F.col("verdict") == QUARANTINED)
        messages_df = quarantined_df.withColumnRenamed("source_topic", "topic")
        return conform_to_schema(messages_df, schemas.QUARANTINED_MESSAGES)

    def create(self, df: DataFrame) -> None:
        """Create the table from the given records. The table must not already exist."""
        dated_df = _with_ingest_date(conform_to_schema(df, schemas.MARKET_RECORDS))
        # Unlike repartition, rebalance splits a date partition that is too large for one task.
        sorted_df = dated_df.hint("rebalance", INGEST_DATE).sortWithinPartitions(
            INGEST_DATE, "ingested_at"
        )
        sorted_df.write.partitionBy(INGEST_DATE).parquet(str(self.path))

    def sink(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a file sink writer that appends a ``CONSUMED_SCHEMA`` stream exactly once.

        Raises:
            ValueError: If another stream has written to this path. The sink identifies batches by
                ID only, and would silently skip the first ones of a stream with a new checkpoint.
        """
        has_batches = (Location(self.spark, self.path) / "_spark_metadata").exists()
        if has_batches and not (Location(self.spark, checkpoint) / "metadata").exists():
            raise ValueError(
                f"{self.path} was written from another checkpoint than {checkpoint}"
            )
        status = F.when(F.col("reason").isNull(), STORED).otherwise(QUARANTINED)
        df = _with_ingest_date(
            conform_to_schema(stream_df, CONSUMED_SCHEMA)
        ).withColumn("verdict", status)
        writer = df.writeStream.format("parquet").option("path", str(self.path))
        return writer.partitionBy("verdict", INGEST_DATE)

    def _scan(self) -> DataFrame:
        # Use a nullable schema, since even the payload of a quarantined message may be null.
        schema = StructType.fromDDL(
            f"{CONSUMED_SCHEMA}, {PARTITION_SCHEMA}"
        ).toNullable()
        return self.spark.read.schema(schema).parquet(str(self.path))


def _with_ingest_date(df: DataFrame) -> DataFrame:
    return df.withColumn(INGEST_DATE, utc_date("ingested_at"))


def _exclude_quarantined(df: DataFrame) -> DataFrame:
    return df.where(~F.col("verdict").eqNullSafe(QUARANTINED)).drop("verdict", "reason")
