"""Streaming producer that publishes records from API responses."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.feeds import TOPICS, Topics
from spotwatt.operators.cleaning import clean_responses, count_outcomes, is_publishable
from spotwatt.sources.batches import BatchFolder
from spotwatt.sources.layout import TableLayout
from spotwatt.sources.scratch import cached
from spotwatt.sources.tables import InputProgress
from spotwatt.sources.topics import Broker
from spotwatt.streaming.job import MicroBatchJob

AUDIT_LOG = TableLayout("""
    response_id bigint, topic string, fault string,
    n_fetched bigint, n_sent bigint, n_skipped bigint
    """)


class Producer(MicroBatchJob):
    """Cleans and publishes each API response as it arrives, and records it in an audit log.

    The rate is bounded by the source's bytes or files per batch together with the job's interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        broker: Broker,
        audit_log_path: str,
        topics: Topics = TOPICS,
        keep_negative_prices: bool = False,
    ) -> None:
        self.broker = broker
        self.topics = topics
        self.keep_negative_prices = keep_negative_prices
        self.ledger = BatchFolder(spark, audit_log_path, AUDIT_LOG)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Extract and clean the records in each response."""
        return clean_responses(stream, self.topics, self.keep_negative_prices)

    def store(self, batch: DataFrame, progress: InputProgress) -> None:
        """Publish valid records as one batch, then append per-response counts to the audit log."""
        with cached(batch):
            self.broker.publish(batch.where(is_publishable()), str(progress))
            self.ledger.append(
                count_outcomes(batch, "response_id", "topic", "fault"), progress
            )
