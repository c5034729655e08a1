"""Day-ahead forecasts, trained on data before a cut-off date and tested from that date onwards."""

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist
from sys import float_info

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.numbers import clip
from spotwatt.functions.times import midnight
from spotwatt.models.day_ahead import add_features, fit, predict, scaled_error
from spotwatt.sources.scratch import materialize

SHORT_HISTORY_DAYS = 3

# Error quantiles for short and full histories are shrunk towards the pooled quantiles, which get
# the weight of this many rows.
POOLING_ROWS = 50

# The approximate error quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100_000

# Fallback distribution of scaled errors, used when there is no training data.
DEFAULT_ERROR_DISTRIBUTION = NormalDist(0, 0.2)


def forecast_prices(prices: DataFrame, test_from: date) -> DataFrame:
    """Forecast ``hourly_prices`` from ``test_from`` onwards, using only earlier days."""
    train_df, test_df = _train_test_split(_as_series(prices), ["area"], test_from)
    predictions = predict(fit(train_df), test_df)
    return predictions.select("area", "hour_utc", "actual", "baseline", "predicted")


def forecast_production(readings: DataFrame, test_from: date) -> DataFrame:
    """Forecast ``production_readings`` from ``test_from`` onwards, using only earlier days.

    Readings without a production type are dropped.
    """
    key = ["area", "production_type"]
    production_type = F.col("production_type")
    series = readings.where(production_type.isNotNull()).withColumnRenamed(
        "production_mwh", "actual"
    )
    train_df, test_df = _train_test_split(
        series.withColumn("kind", production_type), key, test_from
    )
    predictions = predict(fit(train_df), test_df)
    non_negative = F.greatest("predicted", F.lit(0.0)).alias("predicted")
    return predictions.select(*key, "hour_utc", "actual", "baseline", non_negative)


def forecast_price_bands(
    prices: DataFrame, test_from: date, coverage: float = 0.8
) -> DataFrame:
    """Compute a prediction interval with the given nominal ``coverage`` for each hourly price.

    The bounds are the point forecast offset by quantiles of the training errors. Hours that the
    area has rarely reported in the last week are harder to predict, so they use separate quantiles.
    """
    if not 0 < coverage < 1:
        raise ValueError("The coverage must lie between 0 and 1")
    train_df, test_df = _train_test_split(_as_series(prices), ["area"], test_from)
    model = fit(train_df)
    has_short_history = F.col("n_usual") < SHORT_HISTORY_DAYS
    levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    errors = (
        predict(model, train_df).withColumn("thin", has_short_history).rollup("thin")
    )
    quantiles = F.percentile_approx(scaled_error(), levels, QUANTILE_ACCURACY)
    stats = {
        is_short: (n, band)
        for is_short, n, band in errors.agg(F.count("*"), quantiles).collect()
    }
    _, pooled_band = stats.get(
        None, (0, [DEFAULT_ERROR_DISTRIBUTION.inv_cdf(p) for p in levels])
    )
    short_band, full_band = (
        [
            pooled + (raw - pooled) * n / (n + POOLING_ROWS)
            for raw, pooled in zip(band, pooled_band)
        ]
        for n, band in (
            stats.get(is_short, (0, pooled_band)) for is_short in (True, False)
        )
    )
    offsets = (
        F.when(has_short_history, short).otherwise(full)
        for short, full in zip(short_band, full_band)
    )
    # Clip so that an extreme error times an extreme scale cannot overflow to infinity.
    low, high = (
        clip(F.col("predicted") + F.col("scale") * offset, float_info.max)
        for offset in offsets
    )
    return predict(model, test_df).select(
        "area", "hour_utc", "actual", low.alias("low"), high.alias("high")
    )


def _as_series(prices: DataFrame) -> DataFrame:
    return prices.withColumnRenamed("price", "actual").withColumn(
        "kind", F.lit("price")
    )


def _train_test_split(
    series: DataFrame, key: Sequence[str], test_from: date
) -> tuple[DataFrame, DataFrame]:
    features_df = materialize(add_features(series, key))
    is_train = F.col("hour_utc") < F.lit(midnight(test_from))
    return features_df.where(is_train), features_df.where(~is_train)
