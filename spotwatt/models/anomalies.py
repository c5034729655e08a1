"""Detect values that pass the static validation rules but are outliers within their series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.feeds import TOPICS, Topics
from spotwatt.functions.numbers import is_finite
from spotwatt.functions.times import hour_of_day, utc_date
from spotwatt.operators.readings import feed_measure, has_area_and_hour
from spotwatt.scaling.joins import Lookup
from spotwatt.scaling.numbering import add_sequential_ids
from spotwatt.schemas import ARRIVAL_ORDER, READING_KEY
from spotwatt.sources.scratch import materialize

# ``kind`` wraps the production type in a struct to make it a null-safe join key.
POOL_KEY = ("source_topic", "kind")
SERIES_KEY = (*POOL_KEY, "price_area")

NEGATIVE_PRODUCTION = "negative_production"

# This fraction of a normal distribution lies within this many standard deviations. The median
# absolute deviation would give zero spread for a source that is idle half of the time.
SPREAD_QUANTILE = 0.9
SPREAD_Z_SCORE = 1.645

# Minimum readings needed to estimate a quantile, and to build a baseline for a series or pool.
MIN_FOR_QUANTILE = 5
MIN_FOR_SERIES = 12

# Lower bound on the spread of a near-constant series, as a fraction of its typical magnitude.
MIN_RELATIVE_SPREAD = 0.05

# Lower bound on the pooled spread, in MWh or EUR, in case every series in the pool is idle.
MIN_POOLED_SPREAD = 1.0


def detect_anomalies(
    records: DataFrame, threshold: float = 6.0, topics: Topics = TOPICS
) -> DataFrame:
    """Rank the readings that deviate from their expected value by at least ``threshold`` spreads.

    Each series' baseline consists of an hour-of-day profile, a daily shift from that profile, and
    a spread. All are quantiles of the readings' latest values, so they are robust to outliers and
    duplicates. A reading is then scored by its most extreme stored value, even a superseded one,
    since the report counts those too; ``event_id`` identifies that record.

    A series that is too short or mostly zero falls back to the spread of its production type across
    all areas, or of its whole feed. ``norm`` is then "pooled" instead of "series".

    ``reason`` is "too_high" or "too_low". Production below zero is "negative_production", and
    scores at least the threshold even if the series is too short or noisy for it to be an outlier.
    """
    value = F.struct(feed_measure(topics).alias("amount"), "event_id")
    readings = (
        records.where(has_area_and_hour() & is_finite(feed_measure(topics)))
        .groupBy(*READING_KEY)
        .agg(
            F.max_by(feed_measure(topics), F.struct(*ARRIVAL_ORDER)).alias("current"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )
    expected = F.col("expected")
    lowest = F.col("lowest")
    highest = F.col("highest")
    is_negative_production = (F.col("source_topic") != topics.price) & (
        lowest["amount"] < 0
    )
    reason = (
        F.when(is_negative_production, NEGATIVE_PRODUCTION)
        .when(highest["amount"] - expected >= expected - lowest["amount"], "too_high")
        .otherwise("too_low")
    )
    extreme = F.when(F.col("reason") == "too_high", highest).otherwise(lowest)
    z_score = F.try_divide(F.abs(extreme["amount"] - expected), F.col("spread"))
    with_baselines = _add_baselines(
        readings.withColumn("kind", F.struct("production_type"))
    )
    with_baselines = with_baselines.withColumn("reason", reason)
    scored = with_baselines.select(
        extreme["event_id"].alias("event_id"),
        "source_topic",
        F.col("price_area").alias("area"),
        "production_type",
        "hour_utc",
        extreme["amount"].alias("amount"),
        expected,
        F.greatest(z_score, F.when(is_negative_production, threshold)).alias("score"),
        "reason",
        "norm",
    )
    # Materialize first: a global sort samples its input, which would recompute all baselines.
    anomalies = materialize(scored.where(F.col("score") >= threshold))
    ranked = anomalies.orderBy(F.desc("score"), "event_id")
    return add_sequential_ids(ranked, "place").select("place", *scored.columns)


def _add_baselines(readings: DataFrame) -> DataFrame:
    """Add ``expected``, ``spread`` and ``norm``. Window partitions hold only one day's readings."""
    readings = materialize(readings.withColumn("hour", hour_of_day("hour_utc")))
    profile, scale = F.col("shape"), F.col("unit")
    residual = F.try_divide(F.col("current") - profile, scale)
    day_window = Window.partitionBy(*SERIES_KEY, utc_date("hour_utc"))
    has_min_count = F.count("*").over(day_window) >= MIN_FOR_QUANTILE
    enriched = Lookup(_hourly_profiles(readings), [*SERIES_KEY, "hour"]).attach_to(
        readings
    )
    enriched = enriched.withColumn(
        "day_shift", F.when(has_min_count, F.median(residual).over(day_window))
    )

    shift = F.coalesce("day_shift", F.lit(0.0))
    deviations = enriched.groupBy(*SERIES_KEY).agg(
        _approx_quantile(F.abs(residual), SPREAD_QUANTILE).alias("with_shift"),
        _approx_quantile(F.abs(residual - shift), SPREAD_QUANTILE).alias(
            "without_shift"
        ),
    )
    # A day with too few readings to estimate its shift uses the wider spread that includes shifts.
    deviation = F.nvl2("day_shift", "without_shift", "with_shift")
    spread = scale * F.greatest(deviation / SPREAD_Z_SCORE, F.lit(MIN_RELATIVE_SPREAD))
    baseline_cols = {
        "expected": profile + F.coalesce(scale * shift, F.lit(0.0)),
        "spread": F.coalesce(spread, "pooled_spread"),
        "norm": F.nvl2(scale, F.lit("series"), F.lit("pooled")),
    }
    return Lookup(deviations, SERIES_KEY).attach_to(enriched).withColumns(baseline_cols)


def _hourly_profiles(readings: DataFrame) -> DataFrame:
    """Compute each series' hour-of-day profile (``shape``) and residual scale (``unit``).

    ``unit`` is null for a series that falls back to the pooled spread.
    """
    feeds, pools, series = (
        readings.groupBy(*key).agg(_summary_stats().alias(name))
        for name, key in (
            ("feed", POOL_KEY[:1]),
            ("pool", POOL_KEY),
            ("series", SERIES_KEY),
        )
    )
    fallback = F.when(F.col("pool.n") >= MIN_FOR_SERIES, F.col("pool")).otherwise(
        F.col("feed")
    )
    pools = pools.join(feeds, "source_topic").select(*POOL_KEY, fallback.alias("pool"))
    hourly_stats = readings.groupBy(*SERIES_KEY, "hour").agg(
        _summary_stats().alias("own")
    )
    profile = (
        F.when(F.col("own.n") >= MIN_FOR_QUANTILE, F.col("own.median"))
        .when(F.col("series.n") >= MIN_FOR_QUANTILE, F.col("series.median"))
        .otherwise(F.col("pool.median"))
    )
    total_magnitude = F.sum(F.abs("shape") * F.col("own.n")).over(
        Window.partitionBy(*SERIES_KEY)
    )
    # Noise grows with output, so residuals are scaled by the typical magnitude of their hour.
    scale = F.greatest(F.abs("shape"), total_magnitude / F.col("series.n") / 2)
    return (
        hourly_stats.join(Lookup(pools, POOL_KEY).attach_to(series), list(SERIES_KEY))
        .withColumn("shape", profile)
        .select(
            *SERIES_KEY,
            "hour",
            "shape",
            F.when((F.col("series.n") >= MIN_FOR_SERIES) & (scale > 0), scale).alias(
                "unit"
            ),
            F.greatest("pool.spread", F.lit(MIN_POOLED_SPREAD)).alias("pooled_spread"),
        )
    )


def _summary_stats() -> Column:
    """Aggregate the current values into a struct of count ``n``, ``median`` and ``spread``."""
    tail = (1 - SPREAD_QUANTILE) / 2
    low, median, high = (
        _approx_quantile(F.col("current"), [tail, 0.5, 1 - tail])[i] for i in range(3)
    )
    spread = F.greatest(high - median, median - low) / SPREAD_Z_SCORE
    return F.struct(
        F.count("*").alias("n"), median.alias("median"), spread.alias("spread")
    )


def _approx_quantile(value: Column, probability: float | list[float]) -> Column:
    """Aggregate to an approximate quantile, using a sketch that does not grow with the series."""
    return F.percentile_approx(value, probability)
