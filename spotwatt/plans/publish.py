"""Producer job that cleans the records in API responses and publishes them to two topics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotwatt.feeds import DATASETS, TOPICS, Topics
from spotwatt.operators.cleaning import clean_responses, is_publishable, outcomes
from spotwatt.sources.scratch import materialize
from spotwatt.sources.topics import Broker

log = logging.getLogger(__name__)

DEAD_LETTER_TOPIC = "dead_letters"
DEAD_LETTER_SCHEMA = """
    run string, response_id bigint, position int, dataset string, http_status int,
    fault string, drop_reason string, payload string
"""


@dataclass(frozen=True)
class PublishResult:
    """The outcome of every response and record in one producer run.

    ``counts`` holds per-dataset counts of fetched, sent and skipped records and faulty responses.
    """

    counts: dict[str, dict[str, int]]
    cleaned: DataFrame
    dead_letters: DataFrame

    def sent(self) -> DataFrame:
        """Return the published messages, with their response ID and position for lineage."""
        return self.cleaned.where(is_publishable()).select(
            "response_id", "position", "topic", "price_area", "hour_text", "payload"
        )

    def skipped(self) -> DataFrame:
        """Return the records that failed a cleaning rule, with their raw payloads."""
        skipped = self.dead_letters.where(F.col("drop_reason").isNotNull())
        return skipped.select(
            "response_id", "position", "dataset", "drop_reason", "payload"
        )

    def faulty_answers(self) -> DataFrame:
        """Return the responses that failed, could not be parsed, or had no records array."""
        faulty = self.dead_letters.where(F.col("fault").isNotNull())
        return faulty.select("response_id", "dataset", "http_status", "fault")


def publish_feeds(
    responses: DataFrame,
    broker: Broker,
    run: str,
    topics: Topics = TOPICS,
    keep_negative_prices: bool = False,
    dead_letter_topic: str = DEAD_LETTER_TOPIC,
    keep_trace: bool = False,
) -> PublishResult:
    """Publish the cleaned records from the responses, blocking until all are delivered.

    Parses, counts and sends in a single pass. Invalid responses and records do not fail the job:
    they are routed to ``dead_letter_topic`` with their source and failure reason. Reusing a ``run``
    ID resumes its delivery; a new set of responses needs a new ID. With ``keep_trace``, the cleaned
    records are checkpointed so that :meth:`PublishResult.sent` does not reparse the responses.
    """
    cleaned = clean_responses(responses, topics, keep_negative_prices)
    if keep_trace:
        cleaned = materialize(cleaned)
    dead_letter_json = F.to_json(
        F.struct(*StructType.fromDDL(DEAD_LETTER_SCHEMA).names)
    )
    outcome_conditions = outcomes()
    count_exprs = (
        F.count_if(condition & (F.col("dataset") == dataset)).alias(
            f"{dataset} {outcome}"
        )
        for dataset in DATASETS
        for outcome, condition in outcome_conditions.items()
    )
    messages = (
        cleaned.observe(observation := Observation(), *count_exprs)
        .where(F.col("position").isNotNull() | F.col("fault").isNotNull())
        .withColumn("run", F.lit(run))
        .select(
            F.when(is_publishable(), F.col("topic"))
            .otherwise(dead_letter_topic)
            .alias("topic"),
            F.when(is_publishable(), F.col("payload"))
            .otherwise(dead_letter_json)
            .alias("payload"),
        )
    )
    broker.publish(messages, delivery=run)

    metrics = observation.get
    counts = {
        dataset: {
            outcome: metrics[f"{dataset} {outcome}"] for outcome in outcome_conditions
        }
        for dataset in DATASETS
    }
    for dataset, dataset_counts in counts.items():
        log.info(
            "%(dataset)s: %(n_fetched)d records fetched, %(n_sent)d sent, %(n_skipped)d skipped; "
            "%(n_failed)d answers failed, %(n_unreadable)d were unreadable",
            {"dataset": dataset, **dataset_counts},
        )
    raw_dead_letters = broker.read(responses.sparkSession, dead_letter_topic)
    dead_letters = raw_dead_letters.select(
        F.inline(F.array(F.from_json("payload", DEAD_LETTER_SCHEMA)))
    )
    return PublishResult(counts, cleaned, dead_letters.where(F.col("run") == run))
