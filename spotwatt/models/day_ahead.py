"""A day-ahead model for hourly series, shared by the price and production forecasts.

A forecast starts from the series' typical value for that hour of the day. A regression then
predicts the residual from features such as the previous day's level or the weekend effect.
Features and target are normalised by each series' scale, so one model handles large, small and
previously unseen series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spotwatt.functions.columns import ColumnOrName
from spotwatt.functions.numbers import clip
from spotwatt.functions.times import (
    DAY,
    elapsed,
    hour_of_day,
    is_weekend,
    period_number,
    utc_date,
)
from spotwatt.models.regression import LinearModel
from spotwatt.scaling.shuffles import repartition_by_key
from spotwatt.sources.scratch import materialize

# The typical value of an hour is its trimmed mean over this many preceding days.
TYPICAL_WINDOW_DAYS = 7

# Time constant for the exponential decay of the prior-day features.
DECAY_DAYS = 3

# Features are clipped to this distance from the typical value, in units of scale.
FEATURE_LIMIT = 1.5
FEATURE_PREFIX = "towards_"

# Scaled errors below this floor all get the same weight.
SMALL_ERROR = 0.02

REWEIGHTING_ITERATIONS = 3


def add_features(series: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add features for each ``actual``, using only its series' history up to the previous day.

    Adds ``baseline`` (the mean of all earlier days), ``usual``, ``scale``, ``n_usual`` and the
    feature columns. The first day of a series has no history and is dropped. No task holds a whole
    series: one window is partitioned by hour of the day, and the other runs over daily aggregates.
    """
    lookback = (
        Window.partitionBy(*key, "hour")
        .orderBy("day")
        .rangeBetween(-TYPICAL_WINDOW_DAYS, -1)
    )
    calendar_cols = {
        "day": period_number("hour_utc", DAY),
        "hour": hour_of_day("hour_utc"),
        "weekend": is_weekend(utc_date("hour_utc")).cast("double"),
    }
    rolling_cols = {
        "hour_usual": _trimmed_mean("actual", lookback),
        "hour_weekends": F.avg("weekend").over(lookback),
        "hour_last": F.last("actual").over(lookback),
        "n_usual": F.count("actual").over(lookback),
    }
    hourly = materialize(
        repartition_by_key(series.withColumns(calendar_cols), *key, "hour").withColumns(
            rolling_cols
        )
    )
    typical = F.coalesce("hour_usual", "last_day.level")
    scale = (F.abs(typical) + F.col("magnitude")) / 2
    return (
        hourly.join(_prior_day_stats(hourly, key), [*key, "day"])
        .withColumns(
            {"usual": typical, "scale": F.when(scale > 0, scale).otherwise(1.0)}
        )
        .select(
            *series.columns,
            "baseline",
            "usual",
            "scale",
            "n_usual",
            *_feature_columns(),
        )
    )


def fit(train_df: DataFrame) -> LinearModel:
    """Fit a least absolute deviations model on :func:`add_features` output with a ``kind`` column.

    Uses iteratively reweighted least squares: each row is weighted by the inverse of its previous
    error, which limits the influence of spikes and unit errors. With no training rows, the model
    predicts the typical value.
    """
    feature_names = [
        name for name in train_df.columns if name.startswith(FEATURE_PREFIX)
    ]
    model = LinearModel.untrained(feature_names)
    training_cols = {
        "label": (F.col("actual") - F.col("usual")) / F.col("scale"),
        "weight": 1 / F.greatest(F.abs(scaled_error()), F.lit(SMALL_ERROR)),
    }
    for _ in range(REWEIGHTING_ITERATIONS):
        model = LinearModel.fit(
            predict(model, train_df).withColumns(training_cols), feature_names
        )
    return model


def predict(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add ``predicted`` to a DataFrame with the same columns as the training data."""
    predicted = F.col("usual") + F.col("scale") * F.col("estimate")
    return model.add_estimate(df).withColumn("predicted", predicted)


def scaled_error() -> Column:
    """Return the residual (actual minus predicted) divided by the series' scale."""
    return (F.col("actual") - F.col("predicted")) / F.col("scale")


def _prior_day_stats(hourly: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute expanding means and the ``last_day`` summary for each day after a series' first."""
    residual = F.col("actual") - F.col("hour_usual")
    summary = F.struct(
        _trimmed_mean("actual").alias("level"),
        _trimmed_mean(residual).alias("surprise"),
        F.max("hour_utc").alias("closed_at"),
        F.max_by("actual", "hour_utc").alias("closing"),
        F.max_by(residual, "hour_utc").alias("closing_surprise"),
        F.max("weekend").alias("weekend"),
    )
    daily = hourly.groupBy(*key, "day").agg(
        summary.alias("summary"),
        F.count("*").alias("n"),
        F.sum("actual").alias("total"),
        F.sum(F.abs("actual")).alias("size"),
    )
    series_window = Window.partitionBy(*key).orderBy("day")
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        *key,
        "day",
        F.lag("summary").over(series_window).alias("last_day"),
        (F.sum("total").over(history_window) / F.sum("n").over(history_window)).alias(
            "baseline"
        ),
        (F.sum("size").over(history_window) / F.sum("n").over(history_window)).alias(
            "magnitude"
        ),
    ).where(F.col("baseline").isNotNull())


def _trimmed_mean(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the mean of a group or window, excluding its min and max if it has over two values."""
    aggs = [aggregate(value) for aggregate in (F.sum, F.count, F.min, F.max)]
    total, n, low, high = aggs if window is None else (agg.over(window) for agg in aggs)
    return F.when(n > 2, (total - low - high) / (n - 2)).otherwise((low + high) / 2)


def _feature_columns() -> list[Column]:
    """Build the features as scaled, clipped offsets from the typical value; nulls become zero."""
    typical = F.col("usual")
    last_day = F.col("last_day")
    weekend = F.col("weekend")
    decay = F.exp(-elapsed(last_day["closed_at"], "hour_utc", DAY) / DECAY_DAYS)
    offsets = {
        "last_at_hour": F.col("hour_last") - typical,
        "baseline": F.col("baseline") - typical,
        "closing": (last_day["closing"] - typical) * decay,
        "closing_surprise": last_day["closing_surprise"] * decay,
        "last_surprise": last_day["surprise"] * decay,
        "weekend_change": (weekend - last_day["weekend"]) * typical,
        "weekend": (weekend - F.col("hour_weekends")) * typical,
    }
    return [
        clip(F.coalesce(offset, F.lit(0.0)) / F.col("scale"), FEATURE_LIMIT).alias(
            FEATURE_PREFIX + name
        )
        for name, offset in offsets.items()
    ]
