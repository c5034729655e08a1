"""Approximate aggregations using mergeable sketches, whose size does not grow with group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.numbers import is_finite
from spotwatt.functions.times import SECOND, elapsed, month_start, utc_date, week_start
from spotwatt.operators.readings import has_area_and_hour


def estimate_price_quantiles(records: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate monthly 5th, 50th and 95th price percentiles, by area and market-wide (null area).

    The relative rank error is at most about ``1 / accuracy``.
    """
    prices = records.where(has_area_and_hour() & is_finite("spot_price_eur")).select(
        month_start("hour_utc").alias("month"),
        F.col("price_area").alias("area"),
        "spot_price_eur",
    )
    return prices.groupingSets([("month", "area"), ("month",)], "month", "area").agg(
        F.count("*").alias("n_prices"),
        *_quantile_aggregates(
            "spot_price_eur", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, accuracy
        ),
    )


def estimate_ingest_delay(records: DataFrame, accuracy: int = 2500) -> DataFrame:
    """Estimate the delay in seconds from delivery hour to ingestion, per feed and week."""
    delays = records.where(F.col("hour_utc").isNotNull()).select(
        "source_topic",
        week_start("ingested_at").alias("week_start"),
        F.floor(elapsed("hour_utc", "ingested_at", SECOND)).alias("delay"),
    )
    return delays.groupBy("source_topic", "week_start").agg(
        F.count("*").alias("n_records"),
        F.max("delay").alias("max_delay"),
        *_quantile_aggregates(
            "delay", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, accuracy
        ),
    )


def estimate_distinct_readings(
    records: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct reading counts per feed.

    Each day gets a HyperLogLog sketch, with a standard error of 0.8 percent by default. The running
    count is the running union of those sketches, so the window processes one row per day.
    """
    # Hashing ignores nulls, so an explicit flag distinguishes a null type from all other types.
    is_type_null = F.col("production_type").isNull()
    reading_hash = F.xxhash64("price_area", "hour_utc", is_type_null, "production_type")
    sketch = F.hll_sketch_agg(reading_hash, log2_registers)
    daily_sketches = (
        records.where(has_area_and_hour())
        .groupBy("source_topic", utc_date("ingested_at").alias("date"))
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("source_topic").orderBy("date")
    )
    return daily_sketches.select(
        "source_topic",
        "date",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("readings_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("readings_to_date"),
    )


def _quantile_aggregates(
    value_col: str, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Build one aliased aggregate per quantile, all sharing a single sketch."""
    estimates = F.percentile_approx(value_col, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
