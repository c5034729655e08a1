"""Queries over archived API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spotwatt.operators import cleaning, repairs, responses
from spotwatt.plans import end_to_end, fetch, publish, upkeep
from spotwatt.queries import defaults, sql
from spotwatt.sources.archive import Archive
from spotwatt.sources.scratch import create_scratch_folder
from spotwatt.sources.topics import FolderBroker


def publish_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Run the producer and return the cleaned messages published to both topics."""
    broker = FolderBroker(create_scratch_folder(spark, "topics"))
    responses_df = Archive(spark, folder).responses()
    return publish.publish_feeds(
        responses_df, broker, run="archive", keep_trace=True
    ).sent()


# The payload is excluded because equivalent JSON can be serialised in different ways.
PUBLISH_FEEDS_SQL = f"""
WITH {sql.FETCHED_CTE}
SELECT response_id, position, topic, {sql.CLEAN_AREA} AS price_area,
       replace({sql.text("HourUTC")}, ' ', 'T') AS hour_text
FROM fetched WHERE topic IS NOT NULL AND {sql.DROP_REASON} IS NULL
"""


def feeds_to_signals(
    spark: SparkSession, folder: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Run the producer, consumer and report in sequence, and return one signal per area."""
    responses_df = Archive(spark, folder).responses()
    return end_to_end.run_signal_pipeline(
        responses_df, create_scratch_folder(spark, "feeds"), "archive", as_of
    )


FEEDS_TO_SIGNALS_SQL = f"""
WITH {sql.FETCHED_CTE},
stored AS (
    SELECT topic, {sql.CLEAN_AREA} AS area, {sql.HOUR} AS hour_utc, {sql.MESSAGE_MEASURE} AS amount
    FROM fetched
    WHERE topic IS NOT NULL AND {sql.DROP_REASON} IS NULL
      AND (topic = 'elspot_topic' OR {sql.kind("CO2PerkWh")} IN ('ABSENT', 'NULL')
           OR {sql.number("CO2PerkWh")} IS NOT NULL)),
daily AS (
    SELECT {sql.DELIVERY_DAY} AS date, area,
           sum(amount) FILTER (topic = 'declaration_topic') AS total_production,
           avg(amount) FILTER (topic = 'elspot_topic') AS avg_price
    FROM stored WHERE date >= DATE '2022-02-28'
    GROUP BY ALL HAVING total_production IS NOT NULL AND avg_price IS NOT NULL),
{sql.SIGNALS_CTE}
SELECT * FROM signals
"""


def sample_feed_range(
    spark: SparkSession,
    folder: str,
    start: date = defaults.SAMPLE_START,
    end: date = defaults.SAMPLE_END,
    limit: int = 5,
) -> DataFrame:
    """Preview each dataset's latest records in a date range, and report failed requests."""
    responses_df = Archive(spark, folder).responses()
    output_dir = create_scratch_folder(spark, "inspect")
    return fetch.inspect_range(
        responses_df, start, end, limit, f"{output_dir}/failed"
    ).records


SAMPLE_FEED_RANGE_SQL = f"""
WITH {sql.FETCHED_CTE},
in_range AS (
    SELECT dataset, response_id, position, {sql.HOUR} AS hour_utc,
           {sql.text("PriceArea")} AS price_area
    FROM fetched WHERE topic IS NOT NULL AND {sql.DELIVERY_DAY} = DATE '2022-05-01')
SELECT dataset, row_number() OVER (
           PARTITION BY dataset ORDER BY hour_utc DESC, response_id, position)::INT AS place,
       response_id, position, hour_utc, price_area,
       count(*) OVER (PARTITION BY dataset) AS n_in_range
FROM in_range QUALIFY place <= 5
"""


def explode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return one raw row per fetched record, with the ID of its source response."""
    return responses.extract_raw_records(Archive(spark, folder).responses())


# The payload is excluded because equivalent JSON can be serialised in different ways.
EXPLODE_RESPONSES_SQL = f"""
WITH {sql.FETCHED_CTE}
SELECT response_id, position, dataset, wrapped,
       CASE WHEN {sql.IS_OBJECT} THEN len(json_keys(doc))::INT END AS n_keys,
       {sql.text("PriceArea")} AS price_area, {sql.text("HourUTC")} AS hour_text
FROM fetched
"""


def feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests, failures and fetched records per dataset and day."""
    return responses.feed_counts(Archive(spark, folder).responses())


FEED_COUNTS_SQL = f"""
WITH {sql.RESPONSES_CTE},
sized AS (
    SELECT *, coalesce(http_status = 200, false) AS succeeded,
           CASE WHEN json_type(envelope) = 'OBJECT' THEN coalesce(len(elements), 0) END AS size
    FROM answers)
SELECT dataset, (fetched_at AT TIME ZONE 'UTC')::DATE AS date, count(*) AS n_responses,
       count(*) FILTER (NOT succeeded) AS n_failed,
       count(*) FILTER (succeeded AND size IS NULL) AS n_unreadable,
       coalesce(sum(size), 0)::BIGINT AS n_records,
       count(*) FILTER (size >= row_limit) AS n_at_limit
FROM sized GROUP BY ALL
"""


def skipped_records(spark: SparkSession, folder: str) -> DataFrame:
    """List the fetched records dropped during cleaning, each with the first rule it failed."""
    return cleaning.skipped_records(Archive(spark, folder).responses())


SKIPPED_RECORDS_SQL = f"""
WITH {sql.FETCHED_CTE}
SELECT response_id, position, dataset, {sql.DROP_REASON} AS drop_reason
FROM fetched WHERE topic IS NOT NULL AND drop_reason IS NOT NULL
"""


def backfill_records(
    spark: SparkSession,
    folder: str,
    start: date = defaults.BACKFILL_START,
    end: date = defaults.BACKFILL_END,
) -> DataFrame:
    """Backfill deduplicated readings for a range of delivery dates and return the stored rows."""
    responses_df = Archive(spark, folder).responses()
    return upkeep.backfill(
        responses_df, start, end, create_scratch_folder(spark, "backfill")
    ).read()


BACKFILL_RECORDS_SQL = f"""
WITH {sql.FETCHED_CTE},
readings AS (
    SELECT topic AS source_topic, {sql.CLEAN_AREA} AS price_area, {sql.HOUR} AS hour_utc,
           {sql.DECLARED_TYPE} AS production_type, {sql.MESSAGE_MEASURE} AS value,
           fetched_at, response_id, position
    FROM fetched WHERE topic IS NOT NULL AND {sql.DROP_REASON} IS NULL)
SELECT source_topic, price_area, hour_utc, production_type, response_id,
       CASE WHEN isfinite(value) THEN value END AS amount
FROM readings WHERE {sql.DELIVERY_DAY} BETWEEN DATE '2022-03-01' AND DATE '2022-04-30'
QUALIFY row_number() OVER (
    PARTITION BY source_topic, price_area, hour_utc, production_type
    ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
"""


def negative_price_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the upward bias in each area's monthly mean from dropping negative prices."""
    return cleaning.negative_price_bias(Archive(spark, folder).responses())


NEGATIVE_PRICE_BIAS_SQL = f"""
WITH {sql.FETCHED_CTE},
quotes AS (
    SELECT {sql.CLEAN_AREA} AS area, {sql.HOUR} AS hour_utc, {sql.number("SpotPriceEUR")} AS price
    FROM fetched WHERE dataset = 'Elspotprices' AND {sql.text("PriceArea")} <> '')
SELECT area, {sql.DELIVERY_MONTH} AS month, count(*) AS n_prices,
       count(*) FILTER (price < 0) AS n_negative,
       avg(price) AS avg_all, avg(price) FILTER (price >= 0) AS avg_kept
FROM quotes WHERE hour_utc IS NOT NULL AND isfinite(price) GROUP BY ALL
"""


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Build retry requests for date ranges that have no complete response."""
    return repairs.build_refetch_requests(Archive(spark, folder).responses())


REFETCH_PLAN_SQL = f"""
WITH {sql.RESPONSES_CTE},
sized AS (
    SELECT *, len(elements) AS size, {sql.number("total")} AS total
    FROM (SELECT *, envelope AS doc FROM answers)
    WHERE topic IS NOT NULL AND range_start IS NOT NULL AND range_end IS NOT NULL)
SELECT dataset, range_start, range_end,
       max(greatest(row_limit, coalesce(total, if(size IS NULL, NULL, 2 * row_limit))))::INT
       AS row_limit,
       if(count(size) = 0, 'unanswered', 'cut_short') AS reason, count(*) AS n_attempts
FROM sized GROUP BY dataset, range_start, range_end
HAVING count(*) FILTER (if(total IS NULL, size < sized.row_limit, size >= total)) = 0
"""
