"""Queries that fit a model to the record table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spotwatt.models import (
    anomalies,
    conditions,
    forecasts,
    levels,
    next_signal,
    sensitivity,
)
from spotwatt.operators.daily import finite_daily_table
from spotwatt.operators.readings import (
    aggregate_by_area_hour,
    daily_prices,
    hourly_prices,
    production_readings,
)
from spotwatt.queries.defaults import TEST_FROM
from spotwatt.sources.archive import Archive


def robust_price_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each area's hourly price sensitivity to production with an outlier-robust fit."""
    return sensitivity.price_sensitivity(
        aggregate_by_area_hour(Archive(spark, folder).records())
    )


def adjusted_area_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare price levels across areas, adjusting for differences in date coverage."""
    return levels.adjusted_prices(
        daily_prices(hourly_prices(Archive(spark, folder).records()))
    )


def forecast_hourly_prices(
    spark: SparkSession, folder: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train a day-ahead hourly price model and evaluate it on the test period."""
    return forecasts.forecast_prices(
        hourly_prices(Archive(spark, folder).records()), test_from
    )


def forecast_production(
    spark: SparkSession, folder: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train and evaluate a day-ahead model of each energy source's hourly production."""
    readings = production_readings(Archive(spark, folder).records())
    return forecasts.forecast_production(readings, test_from)


def forecast_price_bands(
    spark: SparkSession, folder: str, test_from: date = TEST_FROM, coverage: float = 0.8
) -> DataFrame:
    """Fit day-ahead prediction intervals for hourly prices, targeting 80% coverage by default."""
    prices = hourly_prices(Archive(spark, folder).records())
    return forecasts.forecast_price_bands(prices, test_from, coverage)


def predict_daily_signal(
    spark: SparkSession, folder: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train a classifier to predict each area's next-day signal: buy, avoid or monitor."""
    daily_df = finite_daily_table(Archive(spark, folder).records())
    return next_signal.predict_signals(daily_df, test_from)


def market_condition_clusters(
    spark: SparkSession, folder: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster market days by price, price volatility and production."""
    return conditions.cluster_market_days(
        aggregate_by_area_hour(Archive(spark, folder).records()), n_clusters
    )


def anomalous_readings(
    spark: SparkSession, folder: str, threshold: float = 6.0
) -> DataFrame:
    """Detect and rank outliers within each price and production time series."""
    return anomalies.detect_anomalies(Archive(spark, folder).records(), threshold)
