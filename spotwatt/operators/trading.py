"""Hourly metrics for power trading and load shifting that daily averages do not capture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.feeds import MARKET_ZONE
from spotwatt.functions.numbers import RANKING_DECIMALS
from spotwatt.functions.times import (
    HOUR,
    hour_of_day,
    is_weekend,
    local_date,
    month_start,
    period_number,
    period_start_time,
    utc_date,
)
from spotwatt.operators.readings import (
    aggregate_by_area_hour,
    hourly_prices,
    truncate_to_hour,
)

# First and last local hour (inclusive) of the peak load trading period, Monday to Friday.
PEAK_HOURS = (8, 19)


def compute_base_peak_prices(records: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Compute mean base (all hours), peak and off-peak prices per area and local month."""
    local_time = F.from_utc_timestamp("hour_utc", zone)
    price = F.col("price")
    is_peak = hour_of_day(local_time).between(*PEAK_HOURS) & ~is_weekend(
        utc_date(local_time)
    )
    by_area_month = hourly_prices(records).groupBy(
        "area", month_start(local_time).alias("month")
    )
    return by_area_month.agg(
        F.count("*").alias("n_hours"),
        F.count_if(is_peak).alias("n_peak_hours"),
        F.avg(price).alias("base_price"),
        F.avg(F.when(is_peak, price)).alias("peak_price"),
        F.avg(F.when(~is_peak, price)).alias("off_peak_price"),
    )


def compute_typical_day_profile(
    records: DataFrame, zone: str = MARKET_ZONE
) -> DataFrame:
    """Compute typical price and production per area and local hour, for weekdays and weekends.

    Each group has one hour per day, so the number of days bounds the exact median's memory use.
    """
    local_time = F.from_utc_timestamp("hour_utc", zone)
    time_keys = is_weekend(utc_date(local_time)).alias("weekend"), hour_of_day(
        local_time
    ).alias("local_hour")
    return (
        aggregate_by_area_hour(records)
        .groupBy("area", *time_keys)
        .agg(
            F.count("price").alias("n_price_hours"),
            F.count("production").alias("n_production_hours"),
            F.avg("price").alias("avg_price"),
            F.median("price").alias("median_price"),
            F.avg("production").alias("avg_production"),
        )
    )


def find_cheapest_hours(
    records: DataFrame, n_hours: int = 3, zone: str = MARKET_ZONE
) -> DataFrame:
    """Find the cheapest run of ``n_hours`` consecutive hours for each area and local day.

    Ties are broken by earliest start. ``saving`` is the daily mean price minus the run's mean
    price. Days without enough consecutive hours are omitted.
    """
    day_window = Window.partitionBy("area", "date")
    run_window = day_window.orderBy(period_number("hour_utc", HOUR)).rangeBetween(
        0, n_hours - 1
    )
    run_price = F.when(
        F.count("*").over(run_window) == n_hours, F.avg("price").over(run_window)
    )
    starts_at = F.col("hour_utc").alias("starts_at")
    sort_key = F.struct(F.round("run_price", RANKING_DECIMALS), starts_at, "run_price")
    return (
        hourly_prices(truncate_to_hour(records))
        .withColumn("date", local_date("hour_utc", zone))
        .withColumn("run_price", run_price)
        .groupBy("area", "date")
        .agg(
            F.min(F.when(F.col("run_price").isNotNull(), sort_key)).alias("best"),
            F.avg("price").alias("day_price"),
        )
        .where(F.col("best").isNotNull())
        .select("area", "date", "best.starts_at", "best.run_price", "day_price")
        .withColumn("saving", F.col("day_price") - F.col("run_price"))
    )


def find_negative_price_periods(records: DataFrame) -> DataFrame:
    """Find runs of consecutive negative-price hours per area, and the cost of producing in them."""
    area_window = Window.partitionBy("area").orderBy("hour_no")
    return (
        aggregate_by_area_hour(truncate_to_hour(records))
        .where(F.col("price") < 0)
        .withColumn("hour_no", period_number("hour_utc", HOUR))
        .withColumn("spell", F.col("hour_no") - F.row_number().over(area_window))
        .groupBy("area", "spell")
        .agg(
            F.min("hour_utc").alias("starts_at"),
            period_start_time(F.max("hour_no") + 1, HOUR).alias("ends_at"),
            F.count("*").alias("n_hours"),
            F.min("price").alias("min_price"),
            F.sum("production").alias("production_mwh"),
            F.sum(-F.col("price") * F.col("production")).alias("cost_eur"),
        )
        .drop("spell")
    )
