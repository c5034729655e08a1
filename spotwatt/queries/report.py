"""Queries for the full market report and its individual tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spotwatt.operators import daily, latest, signals
from spotwatt.plans.report import MarketReport
from spotwatt.queries import sql
from spotwatt.queries.defaults import AS_OF, SELECTED_AREA
from spotwatt.sources.archive import Archive
from spotwatt.sources.scratch import create_scratch_folder


def market_report(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Write all report tables and return the buy, avoid or monitor signal for each area."""
    output_dir = create_scratch_folder(spark, "report")
    with MarketReport(Archive(spark, folder).records(), as_of) as report:
        report.write(output_dir)
    return spark.read.parquet(f"{output_dir}/signals").orderBy("area")


MARKET_REPORT_SQL = f"""
WITH {sql.DAILY_CTE}, {sql.SIGNALS_CTE}
SELECT area, round_even(avg_price * 100, 0) / 100 AS avg_price,
       round_even(avg_production * 100, 0) / 100 AS avg_production, decision,
       CASE decision WHEN 'BUY' THEN 'Favorable production conditions'
                     WHEN 'AVOID' THEN 'Unfavorable production conditions'
                     ELSE 'Neutral / monitor' END AS interpretation,
       CASE decision WHEN 'BUY' THEN 'Lower-than-average prices with relatively strong production'
                     WHEN 'AVOID' THEN 'Higher-than-average prices with weaker production'
                     ELSE 'No clear dominance between price and production signals' END AS pattern
FROM signals ORDER BY area
"""


def latest_prices(
    spark: SparkSession, folder: str, limit: int = latest.PRICE_ROWS
) -> DataFrame:
    """Return the most recently ingested spot prices."""
    return latest.latest_prices(Archive(spark, folder).records(), limit)


LATEST_PRICES_SQL = f"""
SELECT row_number() OVER (ORDER BY ingested_at DESC, event_id)::INT AS place, event_id,
       {sql.INGEST_DAY} AS date, price_area AS area, spot_price_eur AS spot_price,
       source_topic AS source
FROM market_records WHERE spot_price_eur IS NOT NULL QUALIFY place <= 20
"""


def latest_production(
    spark: SparkSession, folder: str, limit: int = latest.PRODUCTION_ROWS
) -> DataFrame:
    """Return the most recently ingested production records."""
    return latest.latest_production(Archive(spark, folder).records(), limit)


LATEST_PRODUCTION_SQL = f"""
SELECT row_number() OVER (ORDER BY ingested_at DESC, event_id)::INT AS place, event_id,
       {sql.INGEST_DAY} AS date, price_area AS area, production_type, production_mwh,
       source_topic AS source
FROM market_records WHERE production_mwh IS NOT NULL QUALIFY place <= 50
"""


def recent_production_by_type(
    spark: SparkSession, folder: str, limit: int = latest.PRODUCTION_ROWS
) -> DataFrame:
    """Sum the most recent production records by day, area and type."""
    return latest.production_by_type(latest_production(spark, folder, limit))


RECENT_PRODUCTION_BY_TYPE_SQL = f"""
SELECT date, area, production_type,
       sum(if(isnan(production_mwh), 0, production_mwh)) AS production_mwh
FROM ({LATEST_PRODUCTION_SQL})
WHERE area IS NOT NULL AND production_type IS NOT NULL GROUP BY date, area, production_type
"""


def daily_production(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Sum production per day and area over the trailing two months."""
    return daily.daily_production(_load_recent_records(spark, folder, as_of))


DAILY_PRODUCTION_SQL = f"""
SELECT {sql.INGEST_DAY} AS date, price_area AS area, sum(production_mwh) AS total_production,
       count(production_mwh) AS n_records
FROM market_records WHERE {sql.IN_PERIOD} GROUP BY ALL HAVING n_records > 0
"""


def daily_price(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Average the spot price per day and area over the trailing two months."""
    return daily.daily_price(_load_recent_records(spark, folder, as_of))


DAILY_PRICE_SQL = f"""
SELECT {sql.INGEST_DAY} AS date, price_area AS area, avg(spot_price_eur) AS avg_price,
       count(spot_price_eur) AS n_records
FROM market_records WHERE {sql.IN_PERIOD} GROUP BY ALL HAVING n_records > 0
"""


def daily_price_production(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return total production and mean price per day and area, ordered by date and area."""
    return _build_daily_table(spark, folder, as_of).orderBy("date", "area")


DAILY_PRICE_PRODUCTION_SQL = (
    f"WITH {sql.DAILY_CTE} SELECT * FROM daily ORDER BY date, area"
)


def one_sided_days(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """List the days and areas excluded from the daily table due to a missing feed or null area."""
    return daily.unmatched_days(_load_recent_records(spark, folder, as_of))


ONE_SIDED_DAYS_SQL = f"""
WITH counts AS (
    SELECT {sql.INGEST_DAY} AS date, price_area AS area,
           count(production_mwh) AS n_production, count(spot_price_eur) AS n_prices
    FROM market_records WHERE {sql.IN_PERIOD} GROUP BY ALL HAVING n_production + n_prices > 0)
SELECT date, area,
       CASE WHEN area IS NULL THEN 'no_area' WHEN n_prices = 0 THEN 'no_price'
            WHEN n_production = 0 THEN 'no_production' END AS reason,
       n_production, n_prices
FROM counts WHERE reason IS NOT NULL
"""


def production_by_area(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Sum each area's production over the daily table, ordered by area."""
    area_summaries = daily.area_summaries(_build_daily_table(spark, folder, as_of))
    return daily.production_by_area(area_summaries).orderBy("area")


PRODUCTION_BY_AREA_SQL = f"""
WITH {sql.DAILY_CTE}
SELECT area, sum(if(isnan(total_production), 0, total_production)) AS total_production
FROM daily GROUP BY area ORDER BY area
"""


def market_means(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the per-area and market-wide daily means that determine each area's signal."""
    return signals.market_means(_build_daily_table(spark, folder, as_of)).drop("n_days")


MARKET_MEANS_SQL = (
    f"WITH {sql.DAILY_CTE}, {sql.SIGNALS_CTE} SELECT * EXCLUDE (n_days) FROM means"
)


def area_coverage(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """List each area with its day count and the report's overall date range."""
    return daily.area_coverage(
        daily.area_summaries(_build_daily_table(spark, folder, as_of))
    )


AREA_COVERAGE_SQL = f"""
WITH {sql.DAILY_CTE}
SELECT area, row_number() OVER (ORDER BY area)::INT AS place, count(*) AS n_days,
       count(*) < 3 AS limited_range, count(*) = 1 AS single_day,
       min(min(date)) OVER () AS period_start, max(max(date)) OVER () AS period_end
FROM daily GROUP BY area
"""


def area_series(
    spark: SparkSession, folder: str, area: str = SELECTED_AREA, as_of: date = AS_OF
) -> DataFrame:
    """Return one area's daily price and production, ordered by date for charting."""
    return daily.area_series(_build_daily_table(spark, folder, as_of), area)


AREA_SERIES_SQL = f"""
WITH {sql.DAILY_CTE}
SELECT date, avg_price, total_production FROM daily WHERE area = '{SELECTED_AREA}' ORDER BY date
"""


def _load_recent_records(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return daily.filter_period(Archive(spark, folder).records(), as_of)


def _build_daily_table(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return daily.daily_table(_load_recent_records(spark, folder, as_of))
