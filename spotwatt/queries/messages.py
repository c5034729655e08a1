"""Queries that consume, validate and profile topic messages."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.operators import audits, offsets
from spotwatt.plans import validate
from spotwatt.queries import sql
from spotwatt.schemas import MESSAGE_KEY
from spotwatt.sources.archive import Archive
from spotwatt.sources.records import RecordTable
from spotwatt.sources.scratch import create_scratch_folder
from spotwatt.streaming.consumer import Consumer, IdempotentConsumer
from spotwatt.streaming.groups import GroupConsumer


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both topics into the record table and return the records without payloads."""
    output_dir = create_scratch_folder(spark, "ingest")
    record_table = RecordTable(spark, f"{output_dir}/records")
    Consumer(record_table).run(
        Archive(spark, folder).message_stream(), f"{output_dir}/checkpoint"
    )
    return record_table.read().select(
        "event_id",
        "ingested_at",
        "source_topic",
        "partition_no",
        "offset_no",
        "price_area",
        "production_type",
        "production_mwh",
        "co2_per_kwh",
        "spot_price_eur",
        "hour_utc",
    )


# Excludes the nondeterministic event ID and ingestion timestamp.
INGEST_MESSAGES_SQL = f"""
WITH {sql.DELIVERIES_CTE}
SELECT topic AS source_topic, partition_no, offset_no, {sql.printed("PriceArea")} AS price_area,
       {sql.printed("ProductionType")} AS production_type,
       {sql.number("Production_MWh")} AS production_mwh, {sql.number("CO2PerkWh")} AS co2_per_kwh,
       NULL::DOUBLE AS spot_price_eur, {sql.HOUR} AS hour_utc
FROM deliveries
WHERE topic = 'declaration_topic' AND {sql.IS_OBJECT}
  AND (production_mwh IS NULL) = ({sql.printed("Production_MWh")} IS NULL)
  AND (co2_per_kwh IS NULL) = ({sql.printed("CO2PerkWh")} IS NULL)
UNION ALL
SELECT topic, partition_no, offset_no, {sql.printed("PriceArea")}, NULL, NULL, NULL,
       {sql.number("SpotPriceEUR")} AS spot_price_eur, {sql.HOUR}
FROM deliveries
WHERE topic = 'elspot_topic' AND {sql.IS_OBJECT}
  AND (spot_price_eur IS NULL) = ({sql.printed("SpotPriceEUR")} IS NULL)
"""


def resume_ingest(
    spark: SparkSession, folder: str, group: str = "record-loader"
) -> DataFrame:
    """Resume a consumer group from its committed offsets and return one receipt per message.

    The backlog is consumed in two halves, with a consumer restart in between.
    """
    archive = Archive(spark, folder)
    output_dir = create_scratch_folder(spark, "resume")
    stream = archive.message_stream_in_halves(f"{output_dir}/messages")
    consumer = _create_consumer_on_log_copy(archive, group, output_dir, monthly=True)
    consumer.run_one_batch(stream, f"{output_dir}/checkpoint")
    consumer.run(stream, f"{output_dir}/checkpoint")
    return consumer.receipts()


_COMMITTED_OFFSETS_CTE = """
committed AS (
    SELECT group_name, topic, partition_no, next_offset FROM consumer_offsets
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no
        ORDER BY committed_at DESC, next_offset DESC) = 1)"""

RESUME_INGEST_SQL = f"""
WITH {sql.MESSAGES_CTE}, {_COMMITTED_OFFSETS_CTE}
SELECT topic, partition_no, offset_no, next_offset AS resumed_from,
       {sql.IS_OBJECT} AS readable, {sql.text("PriceArea")} AS price_area
FROM messages
LEFT JOIN (SELECT * FROM committed WHERE group_name = 'record-loader') USING (topic, partition_no)
WHERE topic IN {sql.FEED_TOPICS} AND (next_offset IS NULL OR offset_no >= next_offset)
"""


def commit_group_offsets(
    spark: SparkSession, folder: str, group: str = "record-loader"
) -> DataFrame:
    """Consume a group's backlog, commit to a copy of the log, and return old and new offsets."""
    archive = Archive(spark, folder)
    output_dir = create_scratch_folder(spark, "commit")
    consumer = _create_consumer_on_log_copy(archive, group, output_dir)
    consumer.run(archive.message_stream(), f"{output_dir}/checkpoint")
    return consumer.outcomes()


COMMIT_GROUP_OFFSETS_SQL = f"""
WITH {_COMMITTED_OFFSETS_CTE},
consumed AS (
    SELECT 'record-loader' AS group_name, topic, partition_no, max(offset_no) + 1 AS reached,
           count(*) FILTER (readable) AS stored, count(*) FILTER (NOT readable) AS quarantined
    FROM ({RESUME_INGEST_SQL}) GROUP BY ALL)
SELECT group_name, topic, partition_no, next_offset AS old_offset,
       coalesce(reached, next_offset) AS new_offset,
       coalesce(stored, 0) AS n_stored, coalesce(quarantined, 0) AS n_quarantined
FROM committed FULL JOIN consumed USING (group_name, topic, partition_no)
"""


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each message and return its rejection reason, or its event ID and DKK price."""
    output_dir = f"{create_scratch_folder(spark, 'validate')}/verdicts"
    results = validate.validate_messages(Archive(spark, folder).messages(), output_dir)
    return results.select(*MESSAGE_KEY, "reason", "event_id", "spot_price_dkk")


VALIDATE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT topic, partition_no, offset_no, {sql.REJECTION} AS reason,
       CASE WHEN reason IS NULL THEN {sql.STABLE_ID} END AS event_id,
       CASE WHEN reason IS NULL AND topic = 'elspot_topic' THEN {sql.PRICE_DKK} END
       AS spot_price_dkk
FROM messages
"""


def stream_ingest_once(spark: SparkSession, folder: str) -> DataFrame:
    """Stream valid messages into a table deduplicated by reading and return the stored keys."""
    output_dir = create_scratch_folder(spark, "ingest-once")
    consumer = IdempotentConsumer(spark, output_dir)
    consumer.run(Archive(spark, folder).message_stream(), f"{output_dir}/checkpoint")
    return consumer.readings.read().select(*consumer.KEY, *MESSAGE_KEY)


# Excludes partition and offset because deduplication may keep any copy of a reading.
STREAM_INGEST_ONCE_SQL = f"""
WITH {sql.DELIVERIES_CTE}
SELECT DISTINCT {sql.STABLE_ID} AS event_id, {sql.DECLARED_TYPE} AS production_type, topic
FROM deliveries WHERE {sql.REJECTION} IS NULL
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each consumer group's lag on every partition of both topics."""
    archive = Archive(spark, folder)
    return offsets.consumer_lag(archive.messages(), archive.commits())


CONSUMER_LAG_SQL = f"""
WITH {_COMMITTED_OFFSETS_CTE},
offered AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_offsets)) AS group_name
    FROM (SELECT DISTINCT topic, partition_no, offset_no, sent_at FROM topic_messages)
    WHERE topic IN {sql.FEED_TOPICS})
SELECT group_name, topic, partition_no, next_offset AS committed_offset,
       max(offset_no) + 1 AS end_offset,
       count(*) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS n_unread,
       min(sent_at) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS oldest_unread_at
FROM offered LEFT JOIN committed USING (group_name, topic, partition_no) GROUP BY ALL
"""


def cleaner_validator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages on which the cleaning and validation rules agree and disagree."""
    return audits.rule_agreement(Archive(spark, folder).messages_to_parse())


CLEANER_VALIDATOR_AGREEMENT_SQL = f"""
WITH {sql.DELIVERIES_CTE}
SELECT topic, {sql.DROP_REASON} IS NULL AS cleaner_keeps,
       {sql.REJECTION} IS NULL AS validator_accepts, count(*) AS n_messages
FROM deliveries WHERE topic IN {sql.FEED_TOPICS} GROUP BY ALL
"""


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and JSON types in each topic's payloads to detect schema drift."""
    return audits.payload_key_profile(Archive(spark, folder).messages())


PAYLOAD_KEY_PROFILE_SQL = f"""
WITH {sql.MESSAGES_CTE},
objects AS (
    SELECT topic, sent_at, doc, count(*) OVER (PARTITION BY topic) AS n_objects
    FROM messages WHERE {sql.IS_OBJECT}),
members AS (
    SELECT topic, sent_at, n_objects, unnest(json_keys(doc)) AS key_name,
           unnest(json_type(doc, '$.*')) AS kind
    FROM objects)
SELECT topic, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_messages, count(*) / min(n_objects) AS share,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM members GROUP BY ALL
"""


def reconcile_topics_records(spark: SparkSession, folder: str) -> DataFrame:
    """Count the readings found only in the topics, only in the record table, or in both."""
    archive = Archive(spark, folder)
    return audits.reconcile(archive.messages_to_parse(), archive.records())


RECONCILE_TOPICS_RECORDS_SQL = f"""
WITH {sql.DELIVERIES_CTE},
sides AS (
    SELECT topic, {sql.text("PriceArea")} AS area, {sql.HOUR} AS hour_utc,
           {sql.DECLARED_TYPE} AS production_type, 1 AS side
    FROM deliveries
    UNION
    SELECT source_topic, price_area, hour_utc, production_type, 2 FROM market_records),
readings AS (
    SELECT topic, area, hour_utc, production_type, sum(side) AS seen FROM sides
    WHERE topic IN {sql.FEED_TOPICS} AND area IS NOT NULL AND hour_utc IS NOT NULL GROUP BY ALL)
SELECT topic, area, {sql.DELIVERY_DAY} AS date, count(*) FILTER (seen = 3) AS n_both,
       count(*) FILTER (seen = 1) AS n_only_published, count(*) FILTER (seen = 2) AS n_only_stored
FROM readings GROUP BY ALL
"""


def _create_consumer_on_log_copy(
    archive: Archive, group: str, output_dir: str, monthly: bool = False
) -> GroupConsumer:
    archive.commits().write.parquet(f"{output_dir}/commits")
    return GroupConsumer(
        archive.spark, f"{output_dir}/commits", group, output_dir, monthly=monthly
    )
