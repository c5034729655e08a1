"""End-to-end pipeline that runs the producer, consumer and report in sequence."""

from datetime import date

from pyspark.sql import DataFrame

from spotwatt.feeds import TOPICS, Topics
from spotwatt.operators.daily import daily_table, filter_period
from spotwatt.operators.signals import compute_market_signals
from spotwatt.plans.publish import publish_feeds
from spotwatt.sources.records import RecordTable
from spotwatt.sources.topics import FolderBroker
from spotwatt.streaming.consumer import Consumer


def run_signal_pipeline(
    responses: DataFrame,
    base_path: str,
    run_id: str,
    as_of: date | None = None,
    topics: Topics = TOPICS,
) -> DataFrame:
    """Load API responses through the topics into the record table and return one signal per area.

    ``base_path`` holds the ``topics`` (including dead letters), the ``records`` (including the
    quarantine) and the consumer's ``checkpoint``. Reusing a ``run_id`` resumes an interrupted run;
    a new ID appends further responses to the same record table. Records are grouped by delivery
    date, since everything loaded in one run shares an ingestion date.
    """
    spark = responses.sparkSession
    broker = FolderBroker(f"{base_path}/topics")
    publish_feeds(responses, broker, run_id, topics)

    record_table = RecordTable(spark, f"{base_path}/records")
    Consumer(record_table, topics).run(
        broker.subscribe(spark, topics), f"{base_path}/checkpoint"
    )

    recent_records = filter_period(record_table.read(), as_of, clock="hour_utc")
    return compute_market_signals(daily_table(recent_records, clock="hour_utc"))
