"""Predict whether an area's next day will be a buy, avoid or monitor day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.numbers import finite_or_null
from spotwatt.functions.signals import AVOID, BUY, MONITOR, decision
from spotwatt.sources.scratch import materialize

LABELS = [AVOID, BUY, MONITOR]

# Rolling window sizes for the lag features, in observed days per area.
LOOKBACK_HORIZONS = (1, 3, 10)


def predict_signals(daily: DataFrame, test_from: date) -> DataFrame:
    """Predict each area's daily signal from ``test_from`` on. Values in ``daily`` must be finite.

    A multinomial logistic regression is trained on the days before ``test_from``. Its features are
    the area's recent deviations from the market mean and its recent signals. If the training set
    has fewer than two classes, the area's most frequent recent signal is used instead.
    """
    dataset = materialize(_build_lag_features(_label_days(materialize(daily))))
    is_train = F.col("date") < test_from
    train_df = dataset.where(is_train)
    test_df = dataset.where(~is_train)
    features = array_to_vector("past").alias("features")
    if train_df.select("actual").distinct().count() < 2:
        scored = test_df.withColumn("chances", F.col("recent_shares"))
    else:
        label = (F.array_position(F.lit(LABELS), F.col("actual")) - 1).alias("label")
        estimator = LogisticRegression(
            family="multinomial", regParam=0.01, maxIter=30, tol=1e-4
        )
        model = estimator.fit(train_df.select(features, label))
        scored = model.transform(test_df.select("*", features))
        scored = scored.withColumn("chances", vector_to_array(F.col("probability")))
    confidence = F.array_max("chances")
    predicted = F.element_at(
        F.lit(LABELS), F.array_position("chances", confidence).cast("int")
    )
    return scored.select(
        "area",
        "date",
        "actual",
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )


def _label_days(daily: DataFrame) -> DataFrame:
    """Return each area's daily signal and z-scores against that day's market, scaled to [-1, 1]."""
    market_stats = daily.groupBy("date").agg(
        F.avg("avg_price").alias("global_avg_price"),
        F.stddev_pop("avg_price").alias("price_spread"),
        F.avg("total_production").alias("global_avg_production"),
        F.stddev_pop("total_production").alias("production_spread"),
    )

    def normalize(value_col: str, mean_col: str, stddev_col: str) -> Column:
        z_score = F.try_divide(F.col(value_col) - F.col(mean_col), F.col(stddev_col))
        return F.tanh(2 * F.coalesce(finite_or_null(z_score), F.lit(0.0)))

    return daily.join(market_stats, "date").select(
        "area",
        "date",
        decision(production="total_production").alias("actual"),
        normalize("avg_price", "global_avg_price", "price_spread").alias("price"),
        normalize(
            "total_production", "global_avg_production", "production_spread"
        ).alias("output"),
    )


def _build_lag_features(labeled_days: DataFrame) -> DataFrame:
    """Build rolling mean features from each area's preceding days, dropping its first day."""
    area_window = Window.partitionBy("area").orderBy("date")
    windows = [area_window.rowsBetween(-horizon, -1) for horizon in LOOKBACK_HORIZONS]
    one_hot = [(F.col("actual") == label).cast("double") for label in LABELS]
    input_cols = [F.col("price"), F.col("output"), *one_hot]
    return (
        labeled_days.select(
            "area",
            "date",
            "actual",
            F.array(*(F.avg(col).over(w) for w in windows for col in input_cols)).alias(
                "past"
            ),
            F.array(*(F.avg(col).over(windows[-1]) for col in one_hot)).alias(
                "recent_shares"
            ),
            F.row_number().over(area_window).alias("day_no"),
        )
        .where(F.col("day_no") > 1)
        .drop("day_no")
    )
