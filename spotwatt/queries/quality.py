"""Data quality queries for the completeness, timeliness and consistency of the record table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.operators import audits, gaps, repairs, revisions, sketches
from spotwatt.queries import defaults, sql
from spotwatt.sources.archive import Archive


def stable_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find stable IDs shared by duplicate records or by different production types."""
    return audits.stable_id_collisions(Archive(spark, folder).records_to_parse())


STABLE_ID_COLLISIONS_SQL = f"""
SELECT {sql.STABLE_ID} AS stable_id, count(*) AS n_rows,
       count(DISTINCT [production_type]) AS n_types, n_rows - n_types AS n_repeats,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (SELECT *, source_topic AS topic, {sql.DOC} FROM market_records)
WHERE {sql.text("PriceArea")} IS NOT NULL AND {sql.text("HourUTC")} IS NOT NULL
GROUP BY stable_id HAVING n_rows > 1
"""


def replay_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much replayed messages inflate daily production totals."""
    return audits.replay_inflation(Archive(spark, folder).records())


REPLAY_INFLATION_SQL = f"""
WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY price_area, hour_utc, production_type {sql.ORDER_BY_LATEST}) = 1 AS is_last
    FROM market_records WHERE {sql.HAS_AREA_AND_HOUR} AND isfinite(production_mwh))
SELECT {sql.DELIVERY_DAY} AS date, price_area AS area, count(*) AS n_rows,
       count(*) FILTER (is_last) AS n_readings, sum(production_mwh) AS stored_production,
       sum(production_mwh) FILTER (is_last) AS deduplicated_production
FROM copies GROUP BY ALL
"""


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """List the gaps in delivery hours for each feed and area."""
    return gaps.missing_hours(Archive(spark, folder).records())


MISSING_HOURS_SQL = f"""
WITH present AS (
    SELECT DISTINCT source_topic, price_area AS area, {sql.TRUNCATED_HOUR} AS gap_end
    FROM market_records WHERE {sql.HAS_AREA_AND_HOUR} AND isfinite({sql.RECORD_MEASURE})),
spans AS (
    SELECT *, lag(gap_end) OVER (PARTITION BY source_topic, area ORDER BY gap_end)
              + INTERVAL 1 HOUR AS gap_start
    FROM present)
SELECT source_topic, area, gap_start, gap_end,
       ((epoch(gap_end) - epoch(gap_start)) / 3600)::BIGINT AS n_hours
FROM spans WHERE gap_start < gap_end
"""


def fill_price_gaps(
    spark: SparkSession, folder: str, max_gap_hours: int = 6
) -> DataFrame:
    """Linearly interpolate short gaps in each area's hourly prices and flag the filled hours."""
    return gaps.fill_price_gaps(Archive(spark, folder).records(), max_gap_hours)


FILL_PRICE_GAPS_SQL = f"""
WITH known AS (
    SELECT price_area AS area, {sql.TRUNCATED_HOUR} AS hour, spot_price_eur AS price
    FROM market_records WHERE {sql.HAS_AREA_AND_HOUR} AND isfinite(spot_price_eur)
    QUALIFY row_number() OVER (PARTITION BY area, hour {sql.ORDER_BY_LATEST}) = 1),
spans AS (
    SELECT *, lead(price) OVER by_hour AS next_price,
           ((epoch(lead(hour) OVER by_hour) - epoch(hour)) / 3600)::BIGINT AS distance
    FROM known WINDOW by_hour AS (PARTITION BY area ORDER BY hour))
SELECT area, hour AS hour_utc, price, false AS filled FROM known
UNION ALL
SELECT area, hour + to_hours(step), price + (next_price - price) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM spans WHERE distance <= 7)
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """List the records that arrived more than a day behind their feed's latest delivery hour."""
    return gaps.late_arrivals(Archive(spark, folder).records())


LATE_ARRIVALS_SQL = """
WITH seen AS (
    SELECT event_id, source_topic, price_area AS area, hour_utc, max(hour_utc) OVER (
               PARTITION BY source_topic ORDER BY epoch_us(ingested_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM market_records WHERE hour_utc IS NOT NULL)
SELECT *, (epoch_us(newest_seen) - epoch_us(hour_utc)) / 3600e6 AS hours_behind
FROM seen WHERE hours_behind > 24
"""


def currency_mismatches(
    spark: SparkSession, folder: str, tolerance: float = 0.01
) -> DataFrame:
    """Find price records whose implied EUR to DKK exchange rate deviates from the daily median."""
    return audits.currency_mismatches(
        Archive(spark, folder).records_to_parse(), tolerance
    )


CURRENCY_MISMATCHES_SQL = f"""
WITH rates AS (
    SELECT event_id, {sql.DELIVERY_DAY} AS date, price_area AS area,
           {sql.number("SpotPriceDKK")} / spot_price_eur AS rate
    FROM (SELECT *, {sql.DOC} FROM market_records)
    WHERE hour_utc IS NOT NULL AND isfinite(spot_price_eur) AND abs(spot_price_eur) >= 1
      AND isfinite(rate))
SELECT *, median(rate) OVER (PARTITION BY date) AS day_rate
FROM rates QUALIFY abs(rate - day_rate) > 0.01 * abs(day_rate)
"""


def restored_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Derive missing UTC delivery hours from the local hour in each record's payload."""
    records_without_hour = (
        Archive(spark, folder).records().where(F.col("hour_utc").isNull())
    )
    restored = repairs.restore_hours(records_without_hour)
    return restored.select("event_id", "source_topic", "price_area", "hour_utc")


RESTORED_HOURS_SQL = f"""
WITH undated AS (
    SELECT *, {sql.clock("HourDK")} AS clock
    FROM (SELECT *, {sql.DOC} FROM market_records WHERE hour_utc IS NULL)),
tried AS (
    SELECT *, (clock - to_hours(unnest([1, 2]))) AT TIME ZONE 'UTC' AS instant FROM undated),
judged AS (SELECT *, instant AT TIME ZONE 'Europe/Copenhagen' = clock AS fits FROM tried)
SELECT event_id, source_topic, price_area,
       CASE WHEN count(*) FILTER (fits) = 1 THEN min(instant) FILTER (fits) END AS hour_utc
FROM judged GROUP BY event_id, source_topic, price_area
"""


def area_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Find uncleaned area codes that the report treats as separate areas."""
    return repairs.find_uncleaned_area_codes(Archive(spark, folder).records())


AREA_SPELLINGS_SQL = f"""
SELECT {sql.clean_area("price_area")} AS area, price_area AS spelling, count(*) AS n_records,
       count(spot_price_eur) AS n_prices,
       sum(production_mwh) FILTER (isfinite(production_mwh)) AS production_mwh,
       max(ingested_at) AS last_ingested_at
FROM market_records WHERE area <> spelling GROUP BY area, spelling
"""


def restated_days(
    spark: SparkSession, folder: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Find the days before ``as_of`` that late or revised readings have since restated."""
    return revisions.find_restated_days(Archive(spark, folder).records(), as_of)


RESTATED_DAYS_SQL = f"""
WITH amounts AS (
    SELECT *, {sql.RECORD_MEASURE} AS amount, {sql.DELIVERY_DAY} AS date FROM market_records
    WHERE {sql.HAS_AREA_AND_HOUR} AND isfinite(amount) AND date < DATE '2022-04-30'),
readings AS (
    SELECT date, price_area AS area, source_topic = 'elspot_topic' AS is_price,
           first(amount {sql.ORDER_BY_LATEST}) AS new,
           first(amount {sql.ORDER_BY_LATEST}) FILTER ({sql.INGEST_DAY} < DATE '2022-04-30') AS old
    FROM amounts GROUP BY date, source_topic, price_area, hour_utc, production_type)
SELECT date, area, count(*) - count(old) AS n_added, count(*) FILTER (old <> new) AS n_revised,
       sum(old) FILTER (NOT is_price) AS earlier_production,
       sum(new) FILTER (NOT is_price) AS total_production,
       avg(old) FILTER (is_price) AS earlier_price, avg(new) FILTER (is_price) AS avg_price
FROM readings GROUP BY date, area HAVING n_added + n_revised > 0
"""


def approx_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct reading counts for each feed."""
    return sketches.estimate_distinct_readings(Archive(spark, folder).records())


def approx_ingest_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the delay from delivery hour to ingestion, to help choose a lateness threshold."""
    return sketches.estimate_ingest_delay(Archive(spark, folder).records())
