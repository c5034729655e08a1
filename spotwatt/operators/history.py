"""Summaries and trends over the whole history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.feeds import MARKET_ZONE
from spotwatt.functions.numbers import is_finite, has_variation
from spotwatt.functions.times import hours_in_local_day, local_date, month_start


def delivery_days(hourly: DataFrame, timezone: str = MARKET_ZONE) -> DataFrame:
    """Roll up ``aggregate_by_area_hour`` by local market date, counting each measure's hours."""
    return (
        hourly.groupBy(local_date("hour_utc", timezone).alias("date"), "area")
        .agg(
            F.sum("production").alias("total_production"),
            F.avg("price").alias("avg_price"),
            F.count("production").alias("n_production_hours"),
            F.count("price").alias("n_price_hours"),
        )
        .withColumn("hours_in_day", hours_in_local_day("date", timezone))
    )


def monthly_history(readings: DataFrame) -> DataFrame:
    """Aggregate readings by month and area, with subtotals for each and a grand total.

    Expects the output of ``get_price_and_production_readings``.
    """
    # Pre-aggregate by month and area, because the cube expands each input row into four.
    monthly = readings.groupBy(month_start("hour_utc").alias("month"), "area").agg(
        F.sum("production_mwh").alias("production"),
        F.count("price").alias("n"),
        F.sum("price").alias("price"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    levels = F.lit(["month_area", "month", "area", "all"])
    totals = monthly.cube("month", "area").agg(
        levels[F.grouping_id().cast("int")].alias("level"),
        F.sum("production").alias("total_production"),
        F.sum("n").alias("n_prices"),
        F.try_divide(F.sum("price"), F.sum("n")).alias("avg_price"),
        F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price"),
    )
    return totals.select("level", *totals.drop("level").columns)


def rolling_trends(daily: DataFrame) -> DataFrame:
    """Add seven-day moving averages, the previous day's price and a running total to a daily table.

    Window frames range over calendar days, so a week with a missing day contains fewer rows.
    """
    area_window = Window.partitionBy("area").orderBy("day_no")
    window_7d = area_window.rangeBetween(-6, 0)
    return daily.withColumn("day_no", F.unix_date("date")).select(
        *daily.columns,
        F.avg("avg_price").over(window_7d).alias("price_7d"),
        F.avg("total_production").over(window_7d).alias("production_7d"),
        F.count("*").over(window_7d).alias("n_days_7d"),
        F.max("avg_price")
        .over(area_window.rangeBetween(-1, -1))
        .alias("previous_price"),
        F.sum("total_production").over(area_window).alias("running_production"),
    )


def price_production_correlation(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute the correlation and least-squares fit of daily price against production per area.

    The statistics are null if an area has fewer than ``min_days`` days or a constant metric.
    """
    production = "total_production"
    price = "avg_price"
    is_defined = (
        (F.count("*") >= min_days) & has_variation(production) & has_variation(price)
    )
    covariance = F.when(is_defined, F.covar_pop(production, price))
    stddev_product = F.stddev_pop(production) * F.stddev_pop(price)
    slope = F.try_divide(covariance, F.var_pop(production))
    return (
        daily.where(is_finite(production) & is_finite(price))
        .groupBy("area")
        .agg(
            F.count("*").alias("n_days"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
            slope.alias("slope"),
            (F.avg(price) - slope * F.avg(production)).alias("intercept"),
        )
    )
