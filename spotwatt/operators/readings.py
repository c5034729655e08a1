"""Deduplicate the append-only record table to the latest value of each reading.

The latest row is found with ``max`` over a struct that starts with the arrival order. Unlike a
window, this allows partial aggregation before the shuffle, so even a reading with millions of
duplicates shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.feeds import TOPICS, Topics
from spotwatt.functions.columns import all_not_null
from spotwatt.functions.numbers import is_finite, stable_mean
from spotwatt.functions.times import utc_date, whole_hour
from spotwatt.schemas import ARRIVAL_ORDER, READING_KEY


def has_area_and_hour() -> Column:
    """Return whether a record's area and hour are both non-null."""
    return all_not_null("price_area", "hour_utc")


def feed_measure(topics: Topics = TOPICS) -> Column:
    """Select a record's price or production, depending on its source topic."""
    is_price = F.col("source_topic") == topics.price
    return F.when(is_price, F.col("spot_price_eur")).otherwise(F.col("production_mwh"))


def truncate_to_hour(records: DataFrame) -> DataFrame:
    """Truncate ``hour_utc`` to the hour, for jobs that count consecutive hours."""
    return records.withColumn("hour_utc", whole_hour("hour_utc"))


def deduplicate(records: DataFrame) -> DataFrame:
    """Return the latest record per reading, regardless of its measures, with the record count."""
    value_cols = records.drop(*READING_KEY, *ARRIVAL_ORDER, "n_copies").columns
    return (
        records.where(has_area_and_hour())
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, *value_cols)).alias("last"),
            F.count("*").alias("n_copies"),
        )
        .select(*READING_KEY, "last.*", "n_copies")
    )


def hourly_prices(records: DataFrame) -> DataFrame:
    """Return the latest finite ``price`` per ``area`` and ``hour_utc``."""
    return (
        records.where(has_area_and_hour() & is_finite("spot_price_eur"))
        .groupBy(F.col("price_area").alias("area"), "hour_utc")
        .agg(_latest_by_arrival("spot_price_eur")["spot_price_eur"].alias("price"))
    )


def daily_prices(prices: DataFrame) -> DataFrame:
    """Average :func:`hourly_prices` per ``area`` and UTC ``date``, as ``avg_price``."""
    by_day = prices.groupBy("area", utc_date("hour_utc").alias("date"))
    return by_day.agg(stable_mean("price").alias("avg_price"))


def production_readings(records: DataFrame, *extras: str) -> DataFrame:
    """Return the latest finite ``production_mwh`` and its ``extras`` per area, hour and type."""
    key = ("hour_utc", "production_type")
    value_cols = ("production_mwh", *extras)
    return (
        records.where(has_area_and_hour() & is_finite("production_mwh"))
        .groupBy(F.col("price_area").alias("area"), *key)
        .agg(_latest_by_arrival(*value_cols).alias("last"))
        .select("area", *key, *(f"last.{name}" for name in value_cols))
    )


def get_price_and_production_readings(records: DataFrame) -> DataFrame:
    """Return the union of :func:`hourly_prices` and :func:`production_readings` in one scan.

    Each row has either a ``price`` or a ``production_mwh``. Price rows have a null production type.
    """
    stacked_cols = ("is_price", "production_type", "amount")
    price_row = (F.lit(True), F.lit(None), "spot_price_eur")
    production_row = (F.lit(False), "production_type", "production_mwh")
    measures = F.stack(F.lit(2), *price_row, *production_row).alias(*stacked_cols)
    amount = _latest_by_arrival("amount")["amount"]
    return (
        records.where(has_area_and_hour())
        .select(F.col("price_area").alias("area"), "hour_utc", *ARRIVAL_ORDER, measures)
        .where(is_finite("amount"))
        .groupBy("area", "hour_utc", "is_price", "production_type")
        .agg(
            F.when(F.col("is_price"), amount).alias("price"),
            F.when(~F.col("is_price"), amount).alias("production_mwh"),
        )
        .drop("is_price")
    )


def aggregate_by_area_hour(records: DataFrame) -> DataFrame:
    """Return the ``price`` and total ``production`` per area and hour; either may be null."""
    by_hour = get_price_and_production_readings(records).groupBy("area", "hour_utc")
    return by_hour.agg(
        F.max("price").alias("price"), F.sum("production_mwh").alias("production")
    )


def _latest_by_arrival(*value_cols: str) -> Column:
    """Build an aggregate that returns the values of the last row to arrive, as a struct."""
    return F.max(F.struct(*ARRIVAL_ORDER, *value_cols))
