"""Queries that replay the archive through a streaming job and return the job's final table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.queries import defaults, sql
from spotwatt.sources.archive import Archive
from spotwatt.sources.scratch import create_scratch_folder
from spotwatt.sources.topics import FolderBroker
from spotwatt.streaming.daily import ClosedDays, LiveDailyTable, LiveSignals
from spotwatt.streaming.monitors import (
    FeedSilences,
    HourlyMatches,
    PriceBoard,
    RejectRates,
)
from spotwatt.streaming.producer import Producer


def stream_publish_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming producer and return fetched, sent and skipped counts per response."""
    output_dir = create_scratch_folder(spark, "producer")
    producer = Producer(
        spark, FolderBroker(f"{output_dir}/topics"), f"{output_dir}/ledger"
    )
    producer.run(Archive(spark, folder).response_stream(), f"{output_dir}/checkpoint")
    valid_df = producer.ledger.read().where(F.col("fault").isNull())
    return valid_df.drop("fault")


STREAM_PUBLISH_FEEDS_SQL = f"""
WITH {sql.FETCHED_CTE},
sent AS (SELECT response_id, count(*) AS n FROM fetched WHERE {sql.DROP_REASON} IS NULL GROUP BY 1)
SELECT response_id, topic, len(elements) AS n_fetched, coalesce(n, 0) AS n_sent,
       n_fetched - n_sent AS n_skipped
FROM answers LEFT JOIN sent USING (response_id) WHERE topic IS NOT NULL AND elements IS NOT NULL
"""


def stream_daily_table(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the daily table from both topics, updating past days when late messages arrive."""
    view = LiveDailyTable(spark, create_scratch_folder(spark, "daily"))
    return view.catch_up(Archive(spark, folder).message_stream())


_DAILY_METRICS = f"""
    {sql.DELIVERY_DAY} AS date, area, sum(amount) FILTER (NOT is_price) AS total_production,
    avg(amount) FILTER (is_price) AS avg_price, count(*) FILTER (NOT is_price) AS n_production,
    count(*) FILTER (is_price) AS n_prices"""

STREAM_DAILY_TABLE_SQL = f"""
WITH {sql.MEASURED_CTE}
SELECT {_DAILY_METRICS} FROM measured GROUP BY ALL HAVING n_production > 0 AND n_prices > 0
"""


def stream_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each day's metrics once, after a one-day grace period, excluding later messages."""
    view = ClosedDays(spark, create_scratch_folder(spark, "closed-days"))
    return view.catch_up(Archive(spark, folder).message_stream())


STREAM_CLOSED_DAYS_SQL = f"""
WITH {sql.MEASURED_CTE},
on_time AS (
    SELECT *, (sent_at AT TIME ZONE 'UTC')::DATE AS sent_on FROM measured
    WHERE sent_on <= {sql.DELIVERY_DAY} + 1)
SELECT {_DAILY_METRICS} FROM on_time
WHERE date + 2 <= (
    SELECT max(sent_at) AT TIME ZONE 'UTC' FROM topic_messages WHERE topic IN {sql.FEED_TOPICS})
GROUP BY ALL HAVING n_production > 0 AND n_prices > 0
"""


def stream_market_signals(
    spark: SparkSession, folder: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Update each area's buy, avoid or monitor signal as records arrive."""
    view = LiveSignals(spark, create_scratch_folder(spark, "signals"), as_of)
    return view.catch_up(Archive(spark, folder).record_stream())


STREAM_MARKET_SIGNALS_SQL = (
    f"WITH {sql.DAILY_CTE}, {sql.SIGNALS_CTE} SELECT * FROM signals"
)


def stream_latest_area_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Track the latest spot price per area. Late messages never overwrite a newer price."""
    view = PriceBoard(spark, create_scratch_folder(spark, "price-board"))
    return view.catch_up(Archive(spark, folder).message_stream())


STREAM_LATEST_AREA_PRICES_SQL = f"""
WITH {sql.MEASURED_CTE}
SELECT area, hour_utc, amount AS spot_price, sent_at FROM measured WHERE is_price
QUALIFY row_number() OVER (
    PARTITION BY area ORDER BY hour_utc DESC, sent_at DESC, partition_no DESC, offset_no DESC) = 1
"""


def stream_hourly_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match the price and production feeds on area and hour, and report the lag between them."""
    view = HourlyMatches(spark, create_scratch_folder(spark, "matches"))
    return view.catch_up(Archive(spark, folder).message_stream())


STREAM_HOURLY_MATCH_SQL = f"""
WITH {sql.MEASURED_CTE}
SELECT area, hour_utc, min(sent_at) FILTER (is_price) AS price_at,
       min(sent_at) FILTER (NOT is_price) AS production_at,
       CASE WHEN bool_and(is_price) THEN 'price_only' WHEN bool_or(is_price) THEN 'matched'
            ELSE 'production_only' END AS status,
       (epoch_us(production_at) - epoch_us(price_at)) / 1e6 AS wait_seconds
FROM measured GROUP BY area, hour_utc
"""


def stream_feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Report gaps longer than 36 hours in each area's feeds, including ongoing gaps."""
    view = FeedSilences(spark, create_scratch_folder(spark, "silences"))
    return view.catch_up(Archive(spark, folder).message_stream())


STREAM_FEED_SILENCES_SQL = f"""
WITH {sql.DELIVERIES_CTE},
signs AS (
    SELECT DISTINCT topic, {sql.CLEAN_AREA} AS area, sent_at
    FROM deliveries WHERE topic IN {sql.FEED_TOPICS} AND area <> '')
SELECT topic, area, sent_at AS silent_from,
       lead(sent_at) OVER (PARTITION BY topic, area ORDER BY sent_at) AS resumed_at
FROM signs QUALIFY coalesce(resumed_at, max(sent_at) OVER ()) > sent_at + INTERVAL 36 HOURS
"""


def stream_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor each topic's rejection rate over a one-day sliding window, alerting above 5%."""
    view = RejectRates(spark, create_scratch_folder(spark, "reject-rates"))
    return view.catch_up(Archive(spark, folder).message_stream())


STREAM_REJECT_RATES_SQL = f"""
WITH {sql.DELIVERIES_CTE},
counted AS (
    SELECT topic, {sql.REJECTION} AS reason,
           to_timestamp((floor(epoch(sent_at) / 21600) - unnest([0, 1, 2, 3])) * 21600)
           AS window_start
    FROM deliveries)
SELECT topic, window_start, count(*) AS n_messages, count(reason) AS n_rejected,
       n_rejected / n_messages AS reject_rate, 20 * n_rejected > n_messages AS alert
FROM counted GROUP BY topic, window_start
"""
