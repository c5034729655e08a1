"""Intraday price volatility, spike detection and daily price smoothing."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spotwatt.functions.numbers import nan_as_null
from spotwatt.functions.times import HOUR, to_micros, utc_date
from spotwatt.scaling.windows import add_trailing_moments

SMOOTHED_ARROW_TYPE = pa.list_(
    pa.struct({"level": pa.float64(), "next_price": pa.float64()})
)


def compute_intraday_volatility(prices: DataFrame) -> DataFrame:
    """Compute min, max, stddev and largest one-hour ramp of ``hourly_prices`` per day and area."""
    day_window = Window.partitionBy("date", "area").orderBy(F.unix_micros("hour_utc"))
    previous_price = F.max("price").over(
        day_window.rangeBetween(-to_micros(HOUR), -to_micros(HOUR))
    )
    price = F.col("price")
    return (
        prices.withColumn("date", utc_date("hour_utc"))
        .withColumn("ramp", F.abs(price - previous_price))
        .groupBy("date", "area")
        .agg(
            F.count("*").alias("n_hours"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.min_by("hour_utc", F.struct(price, "hour_utc")).alias("cheapest_hour"),
            F.min_by("hour_utc", F.struct(-price, "hour_utc")).alias("dearest_hour"),
            F.stddev_samp(price).alias("stddev_price"),
            F.max("ramp").alias("max_ramp"),
        )
    )


def detect_price_spikes(
    prices: DataFrame,
    lookback: timedelta = timedelta(weeks=1),
    min_observations: int = 6,
    threshold: float = 3.0,
) -> DataFrame:
    """Find ``hourly_prices`` more than ``threshold`` standard deviations from the trailing mean."""
    scored = add_trailing_moments(
        prices, ["area"], "hour_utc", "price", lookback
    ).select(
        "area",
        "hour_utc",
        "price",
        F.col("mean").alias("baseline"),
        # A constant price history has zero standard deviation, so the z-score is null.
        F.try_divide(F.col("price") - F.col("mean"), F.col("stddev")).alias("z_score"),
        F.col("n").alias("n_history"),
    )
    is_outlier = F.abs(nan_as_null("z_score")) > threshold
    return scored.where((F.col("n_history") >= min_observations) & is_outlier)


def smooth_daily_prices(
    daily: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Smooth ``daily_prices`` with Holt's linear trend method and forecast one step ahead.

    Each day depends on the previous one, so an area's days are processed as one sorted array. The
    array holds at most 366 entries per year, regardless of record count. A UDF is used because
    Spark's built-in ``aggregate`` would copy the accumulated results at every step.
    """

    def iter_holt_states(prices: list[float]) -> Iterator[tuple[float, float]]:
        level, trend = prices[0], 0.0
        yield level, level
        for price in prices[1:]:
            prev_level = level
            level = level_weight * price + (1 - level_weight) * (level + trend)
            trend = trend_weight * (level - prev_level) + (1 - trend_weight) * trend
            yield level, level + trend

    @F.arrow_udf(from_arrow_type(SMOOTHED_ARROW_TYPE))
    def smooth(series: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_holt_states(prices)) for prices in series.to_pylist()],
            SMOOTHED_ARROW_TYPE,
        )

    return (
        daily.groupBy("area")
        .agg(F.sort_array(F.collect_list(F.struct("date", "avg_price"))).alias("days"))
        .withColumn("states", smooth("days.avg_price"))
        .select("area", F.inline(F.arrays_zip("days", "states")))
        .select("area", "days.*", "states.*")
    )
