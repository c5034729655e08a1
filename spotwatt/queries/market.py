"""Analytical queries over the full history of prices, production and signals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spotwatt.operators import (
    correlation,
    coupling,
    daily,
    history,
    prices,
    production,
    signals,
    sketches,
    trading,
)
from spotwatt.operators.readings import (
    aggregate_by_area_hour,
    get_price_and_production_readings,
    daily_prices,
    hourly_prices,
)
from spotwatt.queries import defaults, sql
from spotwatt.sources.archive import Archive


def delivery_day_table(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate deduplicated readings by area and local delivery date, with hourly coverage."""
    return history.delivery_days(
        aggregate_by_area_hour(Archive(spark, folder).records())
    )


DELIVERY_DAY_TABLE_SQL = f"""
WITH {sql.AREA_HOURS_CTE},
days AS (
    SELECT (hour_utc AT TIME ZONE 'Europe/Copenhagen')::DATE AS date, area,
           sum(production) AS total_production, avg(price) AS avg_price,
           count(production) AS n_production_hours, count(price) AS n_price_hours
    FROM hours GROUP BY ALL)
SELECT *, ((epoch((date + 1)::TIMESTAMP AT TIME ZONE 'Europe/Copenhagen')
            - epoch(date::TIMESTAMP AT TIME ZONE 'Europe/Copenhagen')) / 3600)::INT AS hours_in_day
FROM days
"""


def monthly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the history by month and area, with subtotals and a grand total."""
    return history.monthly_history(
        get_price_and_production_readings(Archive(spark, folder).records())
    )


MONTHLY_HISTORY_SQL = f"""
WITH {sql.AREA_HOURS_CTE}
SELECT ['month_area', 'month', 'area', 'all'][grouping(month, area) + 1] AS level, month, area,
       sum(production) AS total_production, count(price) AS n_prices, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, {sql.DELIVERY_MONTH} AS month FROM hours)
GROUP BY CUBE (month, area) HAVING count(*) > 0
"""


def rolling_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Add 7-day moving averages, the previous day's price and cumulative production per area."""
    return history.rolling_trends(
        daily.finite_daily_table(Archive(spark, folder).records())
    )


ROLLING_TRENDS_SQL = f"""
WITH {sql.FINITE_DAILY_CTE}
SELECT *, avg(avg_price) OVER week AS price_7d, avg(total_production) OVER week AS production_7d,
       count(*) OVER week AS n_days_7d,
       CASE WHEN lag(date) OVER by_day = date - 1 THEN lag(avg_price) OVER by_day END
       AS previous_price,
       sum(total_production) OVER by_day AS running_production
FROM daily
WINDOW by_day AS (PARTITION BY area ORDER BY date),
       week AS (PARTITION BY area ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def production_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each energy source's share of weekly production per area."""
    return production.compute_production_mix(Archive(spark, folder).records())


PRODUCTION_MIX_SQL = f"""
WITH {sql.PRODUCTION_CTE},
weeks AS (
    SELECT area, date_trunc('week', {sql.DELIVERY_DAY})::DATE AS week_start, production_type,
           sum(production_mwh) AS production_mwh, count(*) AS n_hours
    FROM production WHERE production.production_mwh > 0 GROUP BY ALL)
SELECT *, production_mwh / sum(production_mwh) OVER (PARTITION BY area, week_start) AS share
FROM weeks
"""


def carbon_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily CO2 emissions and production-weighted carbon intensity per area."""
    return production.compute_carbon_intensity(Archive(spark, folder).records())


CARBON_INTENSITY_SQL = f"""
WITH {sql.PRODUCTION_CTE}
SELECT {sql.DELIVERY_DAY} AS date, area, sum(production_mwh) AS total_production,
       sum(if(isfinite(co2_per_kwh), production_mwh, 0)) AS covered_production,
       sum(production_mwh * co2_per_kwh) FILTER (isfinite(co2_per_kwh)) / 1000 AS co2_tonnes,
       co2_tonnes * 1000 / covered_production AS grams_per_kwh
FROM production WHERE production_mwh > 0 GROUP BY date, area
"""


def capture_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each energy source's production-weighted price with its area's unweighted mean."""
    return production.capture_prices(Archive(spark, folder).records())


CAPTURE_PRICES_SQL = f"""
WITH {sql.PRICES_CTE}, {sql.PRODUCTION_CTE},
based AS (
    SELECT *, {sql.DELIVERY_MONTH} AS month,
           avg(price) OVER (PARTITION BY area, month) AS month_price
    FROM prices)
SELECT area, month, production_type, sum(made) AS production_mwh,
       sum(made * price) AS revenue_eur, sum(made * price) / sum(made) AS capture_price,
       min(month_price) AS base_price
FROM (SELECT *, production_mwh AS made FROM production) JOIN based USING (area, hour_utc)
WHERE made > 0 GROUP BY area, month, production_type
"""


def intraday_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Measure intraday price volatility, which daily averages do not capture."""
    return prices.compute_intraday_volatility(_load_hourly_prices(spark, folder))


INTRADAY_VOLATILITY_SQL = f"""
WITH {sql.PRICES_CTE},
dated AS (SELECT *, {sql.DELIVERY_DAY} AS date FROM prices),
earlier AS (
    SELECT area, date, hour_utc + INTERVAL 1 HOUR AS hour_utc, price AS earlier_price FROM dated)
SELECT date, area, count(*) AS n_hours, min(price) AS min_price, max(price) AS max_price,
       first(hour_utc ORDER BY price, hour_utc) AS cheapest_hour,
       first(hour_utc ORDER BY price DESC, hour_utc) AS dearest_hour,
       stddev_samp(price) AS stddev_price, max(abs(price - earlier_price)) AS max_ramp
FROM dated LEFT JOIN earlier USING (area, date, hour_utc) GROUP BY ALL
"""


def price_spikes(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Detect unusually high or low hourly prices by z-score against the area's trailing week."""
    return prices.detect_price_spikes(
        _load_hourly_prices(spark, folder), threshold=threshold
    )


PRICE_SPIKES_SQL = f"""
WITH {sql.PRICES_CTE}
SELECT *, avg(price) OVER week AS baseline,
       (price - baseline) / stddev_samp(price) OVER week AS z_score, count(*) OVER week AS n_history
FROM prices
WINDOW week AS (PARTITION BY area ORDER BY epoch_us(hour_utc)
                RANGE BETWEEN 168 * 3600000000 PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 6 AND min(price) OVER week < max(price) OVER week AND abs(z_score) > 3
"""


def base_peak_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly base, peak and off-peak prices per area, as used to settle contracts."""
    return trading.compute_base_peak_prices(Archive(spark, folder).records())


BASE_PEAK_PRICES_SQL = f"""
WITH {sql.PRICES_CTE},
timed AS (
    SELECT *, hour_utc AT TIME ZONE 'Europe/Copenhagen' AS clock,
           isodow(clock) <= 5 AND hour(clock) >= 8 AND hour(clock) < 20 AS peak
    FROM prices)
SELECT area, date_trunc('month', clock)::DATE AS month, count(*) AS n_hours,
       count(*) FILTER (peak) AS n_peak_hours, avg(price) AS base_price,
       avg(price) FILTER (peak) AS peak_price, avg(price) FILTER (NOT peak) AS off_peak_price
FROM timed GROUP BY ALL
"""


def typical_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekday and weekend profiles of price and production by area and local hour."""
    return trading.compute_typical_day_profile(Archive(spark, folder).records())


TYPICAL_DAY_PROFILE_SQL = f"""
WITH {sql.AREA_HOURS_CTE}
SELECT area, isodow(clock) > 5 AS weekend, hour(clock)::INT AS local_hour,
       count(price) AS n_price_hours, count(production) AS n_production_hours,
       avg(price) AS avg_price, median(price) AS median_price, avg(production) AS avg_production
FROM (SELECT *, hour_utc AT TIME ZONE 'Europe/Copenhagen' AS clock FROM hours) GROUP BY ALL
"""


def cheapest_hours(spark: SparkSession, folder: str, n_hours: int = 3) -> DataFrame:
    """Find the cheapest ``n_hours`` consecutive hours per area and local day, for load shifting."""
    return trading.find_cheapest_hours(Archive(spark, folder).records(), n_hours)


CHEAPEST_HOURS_SQL = f"""
WITH {sql.TRUNCATED_HOURS_CTE}, {sql.PRICES_CTE},
runs AS (
    SELECT area, date, hour_utc AS starts_at,
           (price + lead(price) OVER by_hour + lead(price, 2) OVER by_hour) / 3 AS run_price,
           avg(price) OVER (PARTITION BY area, date) AS day_price
    FROM (SELECT *, (hour_utc AT TIME ZONE 'Europe/Copenhagen')::DATE AS date FROM prices)
    WINDOW by_hour AS (PARTITION BY area, date ORDER BY hour_utc)
    QUALIFY lead(hour_utc, 2) OVER by_hour = hour_utc + INTERVAL 2 HOURS)
SELECT *, day_price - run_price AS saving FROM runs
QUALIFY row_number() OVER (PARTITION BY area, date ORDER BY round(run_price, 9), starts_at) = 1
"""


def negative_price_spells(spark: SparkSession, folder: str) -> DataFrame:
    """List periods of consecutive negative-price hours and the cost of producing during each."""
    return trading.find_negative_price_periods(Archive(spark, folder).records())


NEGATIVE_PRICE_SPELLS_SQL = f"""
WITH {sql.TRUNCATED_HOURS_CTE}, {sql.AREA_HOURS_CTE},
marked AS (
    SELECT *, lag(hour_utc) OVER (PARTITION BY area ORDER BY hour_utc)
              IS DISTINCT FROM hour_utc - INTERVAL 1 HOUR AS opens
    FROM hours WHERE price < 0),
spells AS (
    SELECT *, max(hour_utc) FILTER (opens) OVER (PARTITION BY area ORDER BY hour_utc) AS starts_at
    FROM marked)
SELECT area, starts_at, max(hour_utc) + INTERVAL 1 HOUR AS ends_at, count(*) AS n_hours,
       min(price) AS min_price, sum(production) AS production_mwh,
       -sum(price * production) AS cost_eur
FROM spells GROUP BY area, starts_at
"""


def smoothed_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Apply double exponential smoothing to each area's daily prices and forecast the next day."""
    return prices.smooth_daily_prices(daily_prices(_load_hourly_prices(spark, folder)))


SMOOTHED_DAILY_PRICES_SQL = f"""
WITH RECURSIVE {sql.DAILY_PRICES_CTE},
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY date) AS step FROM daily_prices),
smoothed(area, date, avg_price, step, level, trend) AS (
    SELECT *, avg_price, 0::DOUBLE FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.*, 0.3 * steps.avg_price + 0.7 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend
    FROM smoothed JOIN steps ON steps.area = smoothed.area AND steps.step = smoothed.step + 1)
SELECT area, date, avg_price, level, level + trend AS next_price FROM smoothed
"""


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate monthly price quantiles, by area and overall."""
    return sketches.estimate_price_quantiles(Archive(spark, folder).records())


def price_production_correlation(
    spark: SparkSession, folder: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Correlate each area's daily production and price over the reporting period."""
    recent_df = daily.filter_period(Archive(spark, folder).records(), as_of)
    return history.price_production_correlation(daily.daily_table(recent_df))


PRICE_PRODUCTION_CORRELATION_SQL = f"""
WITH {sql.DAILY_CTE},
fits AS (
    SELECT area, count(*) AS n_days, corr(avg_price, total_production) AS r,
           regr_slope(avg_price, total_production) AS b,
           regr_intercept(avg_price, total_production) AS a,
           n_days >= 3 AND count(DISTINCT avg_price) > 1 AND count(DISTINCT total_production) > 1
           AS defined
    FROM daily WHERE isfinite(avg_price) AND isfinite(total_production) GROUP BY area)
SELECT area, n_days, if(defined, r, NULL) AS correlation, if(defined, b, NULL) AS slope,
       if(defined, a, NULL) AS intercept
FROM fits
"""


def area_price_correlation(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """For each area, find the ``top`` other areas with the highest daily price correlation."""
    return correlation.most_correlated_areas(
        daily_prices(_load_hourly_prices(spark, folder)), top
    )


AREA_PRICE_CORRELATION_SQL = f"""
WITH {sql.DAILY_PRICES_CTE},
pairs AS (
    SELECT own.area, other.area AS partner, corr(own.avg_price, other.avg_price) AS correlation,
           count(*) AS n_days
    FROM daily_prices own JOIN daily_prices other USING (date) WHERE own.area <> other.area
    GROUP BY ALL
    HAVING n_days >= 5 AND count(DISTINCT own.avg_price) > 1
       AND count(DISTINCT other.avg_price) > 1)
SELECT area, row_number() OVER (
           PARTITION BY area ORDER BY round(correlation, 9) DESC, partner)::INT AS place,
       partner, correlation, n_days
FROM pairs QUALIFY place <= 3
"""


def coupled_price_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group directly or transitively price-coupled areas into zones (connected components)."""
    return coupling.price_zones(_load_hourly_prices(spark, folder))


COUPLED_PRICE_ZONES_SQL = f"""
WITH RECURSIVE {sql.PRICES_CTE},
links AS MATERIALIZED (
    SELECT own.area, other.area AS partner
    FROM prices own JOIN prices other USING (hour_utc) WHERE own.area <> other.area
    GROUP BY ALL HAVING count(*) FILTER (own.price = other.price) >= greatest(10, count(*) / 2)),
reach(area, member) AS (
    SELECT DISTINCT area, area FROM prices
    UNION
    SELECT reach.area, partner FROM reach JOIN links ON links.area = reach.member)
SELECT area, min(member) AS zone, count(*) AS zone_size,
       (SELECT count(*) FROM links WHERE links.area = reach.area) AS n_links
FROM reach GROUP BY area
"""


def signal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each area's point-in-time signal as of the end of each historical day."""
    return signals.signal_history(
        daily.finite_daily_table(Archive(spark, folder).records())
    )


_HISTORICAL_SIGNALS_CTE = f"""{sql.FINITE_DAILY_CTE},
periods AS (
    SELECT *, avg(avg_price) OVER (PARTITION BY as_of) AS market_price,
           avg(total_production) OVER (PARTITION BY as_of) AS market_production
    FROM (SELECT DISTINCT date AS as_of FROM daily)
    JOIN daily ON date BETWEEN as_of - INTERVAL 2 MONTHS AND as_of),
past_means AS (
    SELECT as_of, area, count(*) AS n_days, avg(avg_price) AS price,
           avg(total_production) AS production, min(market_price) AS all_price,
           min(market_production) AS all_production
    FROM periods GROUP BY ALL),
past AS (
    SELECT as_of, area, n_days, price AS avg_price, production AS avg_production,
           {sql.decision("price", "production", "all_price", "all_production")} AS decision
    FROM past_means)"""

SIGNAL_HISTORY_SQL = f"""
WITH {_HISTORICAL_SIGNALS_CTE}
SELECT *, lag(decision) OVER (PARTITION BY area ORDER BY as_of) AS previous_decision FROM past
"""


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest signals to check whether BUY areas were cheaper than the market the next day."""
    return signals.signal_backtest(
        daily.finite_daily_table(Archive(spark, folder).records())
    )


SIGNAL_BACKTEST_SQL = f"""
WITH {_HISTORICAL_SIGNALS_CTE},
next_days AS (
    SELECT area, date - 1 AS as_of, avg_price AS price,
           avg(avg_price) OVER (PARTITION BY date) AS market_price
    FROM daily QUALIFY lag(date) OVER (PARTITION BY area ORDER BY date) = as_of)
SELECT decision, count(*) AS n_cases, avg(price) AS avg_next_price,
       avg(market_price) AS avg_next_market_price,
       count(*) FILTER (price < market_price - 0.000001) AS n_cheaper
FROM past JOIN next_days USING (area, as_of) GROUP BY decision
"""


def _load_hourly_prices(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_prices(Archive(spark, folder).records())
