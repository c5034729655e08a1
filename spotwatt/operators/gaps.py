"""Detect gaps and late-arriving records in the feeds, and interpolate missing prices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.feeds import TOPICS, Topics
from spotwatt.functions.numbers import is_finite
from spotwatt.functions.times import (
    DAY,
    HOUR,
    elapsed,
    hour_of_day,
    to_micros,
    period_number,
    period_start_time,
)
from spotwatt.operators.readings import (
    feed_measure,
    hourly_prices,
    has_area_and_hour,
    truncate_to_hour,
)
from spotwatt.scaling.joins import Lookup
from spotwatt.scaling.windows import add_earlier_maximum, add_previous_value
from spotwatt.sources.scratch import materialize

HOURS_PER_DAY = DAY // HOUR


def missing_hours(records: DataFrame, topics: Topics = TOPICS) -> DataFrame:
    """Find runs of hours with no finite measure within each feed and area's observed range.

    Each day's hours are shuffled as one bitmask, and only the run boundaries are sorted.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day("hour_utc"))
    daily_masks = (
        records.where(has_area_and_hour() & is_finite(feed_measure(topics)))
        .groupBy(
            "source_topic", "price_area", period_number("hour_utc", DAY).alias("day_no")
        )
        .agg(F.bit_or(hour_bit).alias("present"))
    )

    def find_boundary_hours(neighbour_mask: Column) -> Column:
        boundary_mask = F.col("present").bitwiseAND(F.bitwise_not(neighbour_mask))
        hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
        return F.filter(hours, lambda hour: F.bit_get(boundary_mask, hour) == 1)

    def hour_to_timestamp(hour: Column) -> Column:
        return period_start_time(F.col("day_no") * HOURS_PER_DAY + hour, HOUR)

    runs = F.arrays_zip(
        find_boundary_hours(F.shiftleft("present", 1)).alias("first"),
        find_boundary_hours(F.shiftright("present", 1)).alias("last"),
    )
    run_window = Window.partitionBy("source_topic", "price_area").orderBy(
        "day_no", "first"
    )
    return (
        daily_masks.select("*", F.inline(runs))
        .select(
            "source_topic",
            F.col("price_area").alias("area"),
            hour_to_timestamp(F.col("last") + 1).alias("gap_start"),
            F.lead(hour_to_timestamp(F.col("first"))).over(run_window).alias("gap_end"),
        )
        .withColumn("n_hours", elapsed("gap_start", "gap_end", HOUR).cast("bigint"))
        .where(F.col("n_hours") > 0)
    )


def fill_price_gaps(records: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly prices per area, linearly interpolating gaps of up to ``max_gap_hours``."""
    prices = hourly_prices(truncate_to_hour(records))
    with_previous = add_previous_value(
        prices, ["area"], "hour_utc", "price", HOUR * (max_gap_hours + 1)
    )
    span_hours = elapsed("previous.hour_utc", "hour_utc", HOUR).cast("bigint")
    # Explode each known price into its own row (offset 0) and one per hour of a short preceding gap.
    hour_offsets = F.sequence(F.lit(0), F.coalesce(span_hours - 1, F.lit(0)))
    hours_back = F.col("hours_back")
    price = F.col("price")
    interpolated = price + (F.col("previous.price") - price) * hours_back / span_hours
    return with_previous.withColumn("hours_back", F.explode(hour_offsets)).select(
        "area",
        period_start_time(period_number("hour_utc", HOUR) - hours_back, HOUR).alias(
            "hour_utc"
        ),
        F.when(hours_back > 0, interpolated).otherwise(price).alias("price"),
        (hours_back > 0).alias("filled"),
    )


def late_arrivals(records: DataFrame, allowed_lateness: timedelta = DAY) -> DataFrame:
    """Find records more than ``allowed_lateness`` behind their feed's latest hour on arrival.

    A running maximum per feed would sort half the table in one task. That maximum depends only on
    when each hour was first seen, so a deadline is computed per hour and joined to the records
    without shuffling them. The latest hour seen is then looked up for late records only.
    """
    with_hour = records.where(F.col("hour_utc").isNotNull()).select(
        "event_id",
        "source_topic",
        F.col("price_area").alias("area"),
        "hour_utc",
        "ingested_at",
    )
    hour_key = ["source_topic", "hour_utc"]
    first_seen = materialize(
        with_hour.groupBy(hour_key).agg(F.min("ingested_at").alias("ingested_at"))
    )
    feed_window = Window.partitionBy("source_topic").orderBy(
        F.unix_micros("hour_utc").desc()
    )
    deadline_window = feed_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(allowed_lateness) - 1
    )
    deadlines = first_seen.select(
        *hour_key, F.min("ingested_at").over(deadline_window).alias("deadline")
    )

    with_deadline = Lookup(deadlines, hour_key).attach_to(with_hour)
    late = with_deadline.where(F.col("ingested_at") > F.col("deadline")).select(
        with_hour.columns
    )
    hour_arrivals = first_seen.withColumnRenamed("hour_utc", "newest_seen")
    return (
        add_earlier_maximum(
            late, hour_arrivals, ["source_topic"], "ingested_at", "newest_seen"
        )
        .drop("ingested_at")
        .withColumn("hours_behind", elapsed("hour_utc", "newest_seen", HOUR))
    )
