"""Consumer group support: resume from a group's committed offsets and commit new ones."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt import schemas
from spotwatt.feeds import AREA, TOPICS, Topics
from spotwatt.operators import offsets
from spotwatt.operators.messages import (
    add_record_columns,
    filter_topics,
    add_ingest_metadata,
    drop_redeliveries,
)
from spotwatt.operators.parsing import PAYLOAD, parse_json_document
from spotwatt.scaling.joins import Lookup, anti_join_null_safe
from spotwatt.schemas import MESSAGE_KEY, PARTITION_KEY
from spotwatt.sources.batches import BatchFolder
from spotwatt.sources.layout import TableLayout
from spotwatt.sources.records import ORIGIN_SCHEMA
from spotwatt.sources.scratch import cached
from spotwatt.sources.tables import InputProgress, Table
from spotwatt.streaming.consumer import QUARANTINE_LAYOUT
from spotwatt.streaming.job import MicroBatchJob

RECORDS_LAYOUT = TableLayout(
    f"{schemas.MARKET_RECORDS}, {ORIGIN_SCHEMA}", by_day_of="sent_at"
)
START_OFFSETS_LAYOUT = TableLayout(
    "topic string, partition_no bigint, resumed_from bigint"
)


class GroupConsumer(MicroBatchJob):
    """Consumes a consumer group's unread messages exactly once and commits its offsets.

    JSON objects are stored as records, with non-numeric measurements set to null. All other
    messages are quarantined. After each batch, offset commits are appended to the Parquet folder
    ``commit_log``, so a later run with a new ``folder`` does not reprocess the same messages.

    Messages may arrive out of order, so offsets alone cannot identify what an interrupted run has
    stored. Each run therefore persists its starting offsets and deduplicates each batch against its
    own output for the same dates, since a redelivered message keeps its original ``sent_at``. Let
    one run finish before starting another from the commit log. When processing a large backlog in
    a few batches, use ``monthly`` partitioning to reduce the file count.
    """

    def __init__(
        self,
        spark: SparkSession,
        commit_log: str,
        group: str,
        folder: str,
        topics: Topics = TOPICS,
        monthly: bool = False,
    ) -> None:
        self._spark, self.topics = spark, topics
        self.commit_log = str(commit_log)
        self.group = group
        self.records, self.quarantine = (
            BatchFolder(spark, f"{folder}/{name}", replace(layout, monthly=monthly))
            for name, layout in (
                ("records", RECORDS_LAYOUT),
                ("quarantine", QUARANTINE_LAYOUT),
            )
        )
        start_offsets = Table(spark, f"{folder}/starts", START_OFFSETS_LAYOUT)
        if not start_offsets.covers(InputProgress(group, 0)):
            start_offsets.replace(
                offsets.get_start_offsets(self.commits(), group),
                InputProgress(group, 0),
            )
        self._starts = Lookup(start_offsets.read(), PARTITION_KEY)

    def commits(self) -> DataFrame:
        """Read the current offset commit log."""
        return self._spark.read.schema(schemas.CONSUMER_OFFSETS).parquet(
            self.commit_log
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Filter the stream to the two feed topics."""
        return filter_topics(stream_df, self.topics)

    def store(self, batch_df: DataFrame, progress: InputProgress) -> None:
        """Write new messages, committing offsets only after the writes succeed."""
        with cached(
            self._starts.attach_to(batch_df, "left").where(offsets.is_unread())
        ) as unread_df:
            tables = (self.records, self.quarantine)
            consumed_df = self._consumed(
                *(table.read_days_of(unread_df) for table in tables)
            )
            new_df = parse_json_document(
                anti_join_null_safe(
                    drop_redeliveries(unread_df), consumed_df, MESSAGE_KEY
                )
            )
            new_df = new_df.withColumn("readable", PAYLOAD.is_object())
            decoded_df = add_record_columns(new_df, self.topics)
            with cached(decoded_df.drop(PAYLOAD.name)) as messages_df:
                self.records.append(
                    add_ingest_metadata(messages_df.where("readable")), progress
                )
                self.quarantine.append(messages_df.where("not readable"), progress)
            commits_df = offsets.build_offset_commits(
                unread_df, self.commits(), self.group
            )
            commits_df.write.mode("append").parquet(self.commit_log)

    def receipts(self) -> DataFrame:
        """Return each consumed message with its partition's starting offset (``resumed_from``)."""
        consumed_df = parse_json_document(
            self._consumed(self.records.read(), self.quarantine.read())
        )
        return self._starts.attach_to(consumed_df, "left").select(
            *MESSAGE_KEY,
            "resumed_from",
            "readable",
            PAYLOAD.text(AREA).alias("price_area"),
        )

    def outcomes(self) -> DataFrame:
        """Return old and new offsets and message counts per group and partition in the log."""
        consumed_df = self._consumed(self.records.read(), self.quarantine.read())
        counts_df = consumed_df.groupBy(*PARTITION_KEY).agg(
            F.count_if("readable").alias("n_stored"),
            F.count_if(~F.col("readable")).alias("n_quarantined"),
        )
        progress_df = self._starts.attach_to(counts_df, "left").withColumn(
            "group_name", F.lit(self.group)
        )
        join_keys = ["group_name", *PARTITION_KEY]
        return (
            offsets.get_committed_offsets(self.commits())
            .join(progress_df, join_keys, "left")
            .select(
                *join_keys,
                F.nvl2("n_stored", "resumed_from", "committed_offset").alias(
                    "old_offset"
                ),
                F.col("committed_offset").alias("new_offset"),
                *(
                    F.coalesce(name, F.lit(0)).alias(name)
                    for name in ("n_stored", "n_quarantined")
                ),
            )
        )

    @staticmethod
    def _consumed(records_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
        valid_df, invalid_df = (
            df.withColumnRenamed("source_topic", "topic")
            .select(*MESSAGE_KEY, "payload")
            .withColumn("readable", F.lit(df is records_df))
            for df in (records_df, quarantined_df)
        )
        return valid_df.union(invalid_df)
