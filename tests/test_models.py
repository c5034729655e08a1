"""Test sketches against exact results, model fits against brute force, and holdout forecasts."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spotwatt.functions.times import midnight
from spotwatt.models import (
    anomalies,
    conditions,
    forecasts,
    levels,
    next_signal,
    sensitivity,
)
from spotwatt.models.regression import LinearModel
from spotwatt.operators.daily import finite_daily_table
from spotwatt.operators.readings import (
    aggregate_by_area_hour,
    hourly_prices,
    production_readings,
)
from spotwatt.queries import learning, market, quality, sql
from spotwatt.queries.defaults import TEST_FROM
from spotwatt.sources.archive import Archive
from tests.builders import at, frame, record, records
from tests.comparing import assert_matches_sql, assert_same_rows, rows, run_sql

AREA_HOURS_SCHEMA = "area string, hour_utc timestamp, price double, production double"


@pytest.fixture(params=["ordinary", "odd"])
def archive(request, data_dir, odd_archive):
    return data_dir / "sf0.1" if request.param == "ordinary" else odd_archive


def is_standard_archive(archive):
    return archive.name.startswith("sf")


def assert_quantiles(estimates, probabilities, values, rank_error):
    values, n = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, q in zip(estimates, probabilities, strict=True):
        low = math.floor((q - rank_error) * n)
        high = math.ceil((q + rank_error) * n) + 1
        assert values[max(low, 1) - 1] <= estimate <= values[min(high, n) - 1]


def test_price_quantiles_are_within_rank_error_tolerance(spark, archive):
    query = f"""
        SELECT month, price_area, list(spot_price_eur)
        FROM (SELECT *, {sql.DELIVERY_MONTH} AS month FROM market_records)
        WHERE {sql.HAS_AREA_AND_HOUR} AND isfinite(spot_price_eur) GROUP BY month, ROLLUP (price_area)"""
    exact = {
        (month, area): prices for month, area, prices in rows(run_sql(query, archive))
    }
    for month, area, n, *estimates in rows(
        market.approx_price_quantiles(spark, str(archive))
    ):
        prices = exact.pop((month, area))
        assert n == len(prices)
        assert_quantiles(estimates, (0.05, 0.5, 0.95), prices, 0.01)
    assert not exact


def test_delay_quantiles_are_within_rank_error_tolerance(spark, archive):
    query = f"""
        SELECT source_topic, date_trunc('week', {sql.INGEST_DAY})::DATE,
               list(floor((epoch_us(ingested_at) - epoch_us(hour_utc)) / 1e6))
        FROM market_records WHERE hour_utc IS NOT NULL GROUP BY ALL"""
    exact = {
        (topic, week): delays for topic, week, delays in rows(run_sql(query, archive))
    }
    for topic, week, n, max_delay, *estimates in rows(
        quality.approx_ingest_delay(spark, str(archive))
    ):
        delays = exact.pop((topic, week))
        assert (n, max_delay) == (len(delays), max(delays))
        assert_quantiles(estimates, (0.5, 0.95, 0.99), delays, 0.002)
    assert not exact


def test_approx_distinct_counts_are_within_five_percent(spark, archive):
    query = f"""
        SELECT source_topic, {sql.INGEST_DAY},
               list(json_array(price_area, epoch_us(hour_utc), production_type)::VARCHAR)
        FROM market_records WHERE {sql.HAS_AREA_AND_HOUR} GROUP BY ALL ORDER BY 1, 2"""
    estimated = sorted(rows(quality.approx_distinct_readings(spark, str(archive))))
    exact, seen = rows(run_sql(query, archive)), {}
    for (topic, day, readings), actual in zip(exact, estimated, strict=True):
        seen.setdefault(topic, set()).update(readings)
        assert actual[:3] == (topic, day, len(readings))
        assert actual[3:] == pytest.approx(
            (len(set(readings)), len(seen[topic])), rel=0.05, abs=2
        )


def huber_loss(residuals):
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= 10, abs_error * abs_error / 2, 10 * (abs_error - 5)
    ).mean(axis=-1)


def minimize_huber_loss(x, y):
    """Return the minimum Huber loss by refining a slope grid and bisecting for each intercept."""
    x = (x - x.mean()) / x.std()
    centre, radius = 0.0, 100 * np.ptp(y) + 1
    for _ in range(16):
        slopes = np.linspace(centre - radius, centre + radius, 9)
        residuals = y - slopes[:, None] * x
        low = residuals.min(axis=1)
        high = residuals.max(axis=1)
        for _ in range(45):
            midpoint = (low + high) / 2
            too_low = np.clip(residuals - midpoint[:, None], -10, 10).sum(axis=1) > 0
            low = np.where(too_low, midpoint, low)
            high = np.where(too_low, high, midpoint)
        losses = huber_loss(residuals - low[:, None])
        centre = slopes[losses.argmin()]
        radius = radius / 4
    return losses.min()


def assert_minimal_huber_loss(fits_df, observed_pdf):
    fits_df = fits_df.toPandas().set_index("area")
    series = {
        area: area_pdf
        for area, area_pdf in observed_pdf.groupby("area")
        if len(area_pdf) >= 10 and area_pdf.production.nunique() > 1
    }
    assert sorted(fits_df.index) == sorted(series)
    for area, area_pdf in series.items():
        fit = fits_df.loc[area]
        x = area_pdf.production.to_numpy()
        y = area_pdf.price.to_numpy()
        assert fit.n_hours == len(area_pdf)
        assert fit.loss == pytest.approx(
            huber_loss(y - fit.intercept - fit.slope * x), abs=1e-9
        )
        assert fit.loss <= minimize_huber_loss(x, y) * (1 + 1e-5) + 1e-12


def test_price_sensitivity_minimizes_huber_loss(spark, archive):
    query = f"WITH {sql.AREA_HOURS_CTE} SELECT area, price, production FROM hours"
    observed_pdf = run_sql(query, archive).to_pandas().dropna()
    assert_minimal_huber_loss(
        learning.robust_price_sensitivity(spark, str(archive)), observed_pdf
    )


def test_price_sensitivity_minimizes_huber_loss_on_edge_cases(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(1e6, 1e6 + 500, 300)
    noisy_y = (
        50 - 0.1 * (x - 1e6) + rng.normal(0, 5, 300) + 900 * (rng.random(300) < 0.1)
    )
    series = {
        "long": (noisy_y, x),
        "exact": (2 * x, x),
        "short": (noisy_y[:20], x),
        "flat": (x, x * 0),
    }
    input_rows = [
        (area, None, *pair)
        for area, columns in series.items()
        for pair in zip(*columns)
    ]
    hourly_df = frame(spark, AREA_HOURS_SCHEMA, input_rows)
    fits_df = sensitivity.price_sensitivity(hourly_df)
    assert_minimal_huber_loss(fits_df, hourly_df.drop("hour_utc").toPandas())


def fit_reference_fixed_effects(daily_pdf):
    """Fit area and day fixed effects for one connected component by naive alternating means."""
    prices = daily_pdf.pivot(index="area", columns="date", values="avg_price")
    price_matrix = prices.to_numpy()
    day_effects = np.zeros(prices.shape[1])
    for _ in range(5000):
        area_effects = np.nanmean(price_matrix - day_effects, axis=1)
        day_effects = np.nanmean(price_matrix - area_effects[:, None], axis=0)
    adjusted = (area_effects + day_effects.mean()).tolist()
    return list(zip(prices.index, prices.count(axis=1), prices.mean(axis=1), adjusted))


def test_adjusted_prices_match_reference_fixed_effects(spark, archive):
    daily_pdf = run_sql(
        f"WITH {sql.DAILY_PRICES_CTE} SELECT * FROM daily_prices", archive
    ).to_pandas()
    adjusted_df = learning.adjusted_area_prices(spark, str(archive))
    assert_same_rows(adjusted_df, fit_reference_fixed_effects(daily_pdf))


def test_fixed_effects_are_fitted_per_connected_component(spark):
    def make_rows(*triples):
        return [
            (area, date(2022, 5, day), float(price)) for area, day, price in triples
        ]

    chain = make_rows(
        ("A", 1, 10), ("A", 2, 30), ("B", 2, 35), ("B", 3, 90), ("C", 3, 5), ("C", 4, 7)
    )
    same_days = make_rows(("D", 8, 1), ("D", 9, 3), ("E", 8, 20), ("E", 9, 10))
    isolated = make_rows(("F", 20, -4))
    daily_df = frame(
        spark, "area string, date date, avg_price double", chain + same_days + isolated
    )
    expected = [
        row
        for component in (chain, same_days, isolated)
        for row in fit_reference_fixed_effects(
            pd.DataFrame(component, columns=daily_df.columns)
        )
    ]
    assert_same_rows(levels.adjusted_prices(daily_df), expected)


@pytest.mark.parametrize("n_days", [100, 3000])
def test_area_effects_are_recovered_from_short_and_long_histories(spark, n_days):
    rng = np.random.default_rng(n_days)
    day_effects = rng.normal(0, 30, n_days)
    day_effects -= day_effects.mean()
    day_ranges = [
        (0, n_days),
        *(sorted(rng.choice(n_days, 2, replace=False)) for _ in range(12)),
    ]
    input_rows = [
        (str(level), date(2015, 1, 1) + timedelta(days=day), level + day_effects[day])
        for level, day_range in enumerate(day_ranges)
        for day in range(*day_range)
    ]
    adjusted_df = levels.adjusted_prices(
        frame(spark, "area string, date date, avg_price double", input_rows)
    )
    expected = [(str(level), float(level)) for level in range(len(day_ranges))]
    assert_same_rows(adjusted_df.select("area", "adjusted_price"), expected)


def test_linear_model_fits_separate_coefficients_per_category(spark):
    points = [(f"kind {k}", x, k * x, 1e4) for k in range(40) for x in (1.0, 2.0)]
    train_df = frame(
        spark, "kind string, x double, label double, weight double", points
    )
    test_df = frame(
        spark, "kind string, x double", [(f"kind {k}", 1.0) for k in range(41)]
    )
    estimates = dict(
        rows(LinearModel.fit(train_df, ["x"]).add_estimate(test_df), "kind", "estimate")
    )
    assert [estimates[f"kind {k}"] for k in range(41)] == pytest.approx(
        [*range(40), 19.5], abs=1e-3
    )


def test_prediction_intervals_match_target_coverage_with_thirty_training_rows(spark):
    rng = np.random.default_rng(2)
    days = [midnight(TEST_FROM) + timedelta(days=day) for day in range(-31, 300)]
    prices_df = hourly_prices(
        records(spark, [record("A", d, eur=rng.normal(100, 5)) for d in days])
    )
    empirical_coverage = [
        forecasts.forecast_price_bands(prices_df, TEST_FROM, coverage)
        .agg(F.avg(F.col("actual").between(F.col("low"), F.col("high")).cast("int")))
        .first()[0]
        for coverage in (0.3, 0.9)
    ]
    assert empirical_coverage == pytest.approx([0.3, 0.9], abs=0.15)


def build_holdout_sql(source, key_cols, value_col):
    return f"""
        WITH {sql.PRICES_CTE}, {sql.PRODUCTION_CTE}
        SELECT {key_cols}, hour_utc, {value_col} AS actual, avg({value_col}) OVER (
                   PARTITION BY {key_cols} ORDER BY {sql.DELIVERY_DAY}
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS baseline
        FROM {source} QUALIFY baseline IS NOT NULL AND {sql.DELIVERY_DAY} >= DATE '{TEST_FROM}'"""


def error_ratio(forecast_pdf):
    errors = (
        forecast_pdf[["predicted", "baseline"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .sum()
    )
    return errors.predicted / errors.baseline


def test_price_forecast_outperforms_mean_baseline(spark, archive):
    forecast_df = learning.forecast_hourly_prices(spark, str(archive))
    assert_matches_sql(
        forecast_df, build_holdout_sql("prices", "area", "price"), archive
    )
    forecast_pdf = forecast_df.toPandas()
    assert np.isfinite(forecast_pdf.predicted).all()
    assert not is_standard_archive(archive) or error_ratio(forecast_pdf) < 0.7


def test_production_forecast_outperforms_mean_baseline(spark, archive):
    forecast_df = learning.forecast_production(spark, str(archive))
    source = "production WHERE production_type IS NOT NULL"
    query = build_holdout_sql(source, "area, production_type", "production_mwh")
    assert_matches_sql(forecast_df, query, archive)
    forecast_pdf = forecast_df.toPandas()
    assert (
        np.isfinite(forecast_pdf.predicted).all()
        and (forecast_pdf.predicted >= 0).all()
    )
    assert not is_standard_archive(archive) or error_ratio(forecast_pdf) < 0.6


def test_prediction_intervals_cover_most_prices_and_outperform_fixed_interval(
    spark, archive
):
    intervals_df = learning.forecast_price_bands(spark, str(archive))
    query = f"SELECT * EXCLUDE (baseline) FROM ({build_holdout_sql('prices', 'area', 'price')})"
    assert_matches_sql(intervals_df, query, archive)
    pdf = intervals_df.toPandas()
    assert (
        np.isfinite(pdf[["low", "high"]]).all(axis=None) and (pdf.low <= pdf.high).all()
    )
    if is_standard_archive(archive):
        train_sql = f"WITH {sql.PRICES_CTE} FROM prices WHERE {sql.DELIVERY_DAY} < DATE '{TEST_FROM}'"
        fixed_interval = np.quantile(run_sql(train_sql, archive)["price"], [0.1, 0.9])

        def interval_score(low, high):
            return np.mean(
                high - low + 10 * (pdf.actual - pdf.actual.clip(low, high)).abs()
            )

        assert 0.68 < pdf.actual.between(pdf.low, pdf.high).mean() < 0.9
        assert interval_score(pdf.low, pdf.high) < 0.7 * interval_score(*fixed_interval)


def test_predicted_signals_outperform_majority_class_baseline(spark, archive):
    market_means = ("avg(avg_price) OVER day", "avg(total_production) OVER day")
    labels_sql = f"""
        WITH {sql.FINITE_DAILY_CTE}
        SELECT area, date, {sql.decision("avg_price", "total_production", *market_means)} AS actual,
               date > min(date) OVER (PARTITION BY area) AS has_past
        FROM daily WINDOW day AS (PARTITION BY date)"""
    predictions_df = learning.predict_daily_signal(spark, str(archive))
    holdout_sql = f"SELECT area, date, actual FROM ({labels_sql}) WHERE has_past AND date >= '{TEST_FROM}'"
    assert_matches_sql(predictions_df, holdout_sql, archive)
    pdf = predictions_df.toPandas()
    assert pdf.confidence.between(1 / 3, 1).all() and pdf.predicted.notna().all()
    if is_standard_archive(archive):
        majority_sql = (
            f"SELECT mode(actual) FROM ({labels_sql}) WHERE date < '{TEST_FROM}'"
        )
        accuracy = (pdf.predicted == pdf.actual).mean()
        assert (
            accuracy
            > (pdf.actual == rows(run_sql(majority_sql, archive))[0][0]).mean() + 0.2
        )
        assert pdf.confidence.mean() == pytest.approx(accuracy, abs=0.15)


@pytest.mark.parametrize(
    ("prepare", "predict"),
    [
        (hourly_prices, forecasts.forecast_prices),
        (hourly_prices, forecasts.forecast_price_bands),
        (production_readings, forecasts.forecast_production),
        (finite_daily_table, next_signal.predict_signals),
    ],
)
class TestEveryForecast:
    def test_no_leakage_from_same_day_or_future_data(
        self, spark, data_dir, prepare, predict
    ):
        cutoff = TEST_FROM + timedelta(days=4)
        records_df = Archive(spark, str(data_dir / "sf0.01")).records()
        records_df = records_df.withColumn("ingested_at", F.col("hour_utc"))
        is_perturbed = F.col("hour_utc") >= F.lit(midnight(cutoff))
        factor = F.when(is_perturbed, F.hash("event_id") % 9).otherwise(1)
        measures = ("spot_price_eur", "production_mwh")
        perturbed_df = records_df.withColumns(
            {name: F.col(name) * factor for name in measures}
        )

        def predict_through_cutoff(df):
            result_df = predict(prepare(df), TEST_FROM).drop("actual")
            if "date" in result_df.columns:
                return rows(result_df.where(F.col("date") <= cutoff))
            return rows(
                result_df.where(
                    F.col("hour_utc") < F.lit(midnight(cutoff + timedelta(days=1)))
                )
            )

        expected = predict_through_cutoff(records_df)
        assert len(expected) > 20
        assert_same_rows(predict_through_cutoff(perturbed_df), expected)

    def test_predictions_stay_finite_with_extreme_outlier(
        self, spark, prepare, predict
    ):
        input_rows = [
            record(area, f"2022-04-{day}", eur=eur + day, mwh=100 - eur, kind="Wind")
            for area, eur in (("A", 10), ("B", 50), ("C", 60))
            for day in range(18, 27)
        ]
        input_rows.append(record("C", "2022-04-21", eur=1e300, mwh=1e300, kind="Wind"))
        predictions = rows(predict(prepare(records(spark, input_rows)), TEST_FROM))
        assert len(predictions) == 9 and all(
            math.isfinite(row[-1]) for row in predictions
        )

    def test_predicts_without_training_data(self, spark, prepare, predict):
        input_rows = [
            record("A", f"2022-05-0{day}", eur=0, mwh=-1, kind="Tidal")
            for day in (1, 2, 9)
        ]
        predictions = rows(predict(prepare(records(spark, input_rows)), TEST_FROM))
        assert len(predictions) == 2 and all(
            math.isfinite(row[-1]) for row in predictions
        )


def test_clusters_explain_over_half_of_variance(spark, archive):
    clustered_df = learning.market_condition_clusters(spark, str(archive))
    query = f"""
        WITH {sql.AREA_HOURS_CTE}
        SELECT area, {sql.DELIVERY_DAY} AS date, avg(price) AS avg_price,
               max(price) - min(price) AS price_range, avg(production) AS avg_production
        FROM hours WHERE price + production IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(clustered_df, query, archive)
    pdf = clustered_df.toPandas()
    features = pdf[list(conditions.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(pdf.cluster).transform("mean")) ** 2).to_numpy().sum()
    )
    assert set(pdf.cluster) == {0, 1, 2, 3}
    assert inertia < 0.5 * scaled.size


def test_identical_days_share_a_cluster(spark):
    identical = [record(area, "2022-05-01", eur=0.1, mwh=3) for area in "ABC"]
    for input_rows, n_clusters in (
        (identical, 1),
        ([*identical, record("D", "2022-05-01", eur=9, mwh=3)], 2),
    ):
        clustered_df = conditions.cluster_market_days(
            aggregate_by_area_hour(records(spark, input_rows))
        )
        assert len(set(rows(clustered_df, "cluster"))) == n_clusters


def test_outlier_days_do_not_form_separate_clusters(spark):
    rng = np.random.default_rng(6)
    centroids = {
        "cheap": (20, 900),
        "usual": (60, 500),
        "scarce": (90, 100),
        "dear": (150, 900),
    }
    input_rows = [
        (
            f"{label} {n}",
            at("2022-05-01"),
            eur + rng.normal(0, 2),
            mwh + rng.normal(0, 20),
        )
        for label, (eur, mwh) in centroids.items()
        for n in range(500)
    ]
    input_rows.append(("dear freak", at("2022-05-01"), 800, 900))
    input_rows.append(("cheap freak", at("2022-05-01"), -600, 900))
    clustered_df = conditions.cluster_market_days(
        frame(spark, AREA_HOURS_SCHEMA, input_rows)
    )
    actual = {
        (cluster, area.split()[0])
        for cluster, area in rows(clustered_df, "cluster", "area")
    }
    assert actual == set(enumerate(centroids))


def test_extreme_outlier_does_not_collapse_clusters(spark, data_dir):
    outlier_df = frame(
        spark,
        AREA_HOURS_SCHEMA,
        [("X", at(f"2022-05-01 0{h}:00"), h * 1e9, 1e12) for h in (0, 1)],
    )
    hourly_df = aggregate_by_area_hour(
        Archive(spark, str(data_dir / "sf0.01")).records()
    ).union(outlier_df)
    sizes = sorted(
        rows(
            conditions.cluster_market_days(hourly_df).groupBy("cluster").count(),
            "count",
        )
    )
    assert len(sizes) == 4 and sizes[0] == (1,) and sizes[-1] < (700,)


def test_detects_anomalies_at_year_boundary_and_in_all_zero_or_short_series(spark):
    rng = np.random.default_rng(3)
    december_hours = [at("2021-12-02") + timedelta(hours=hour) for hour in range(720)]
    input_rows = [record("A", hour, eur=rng.normal(50, 2)) for hour in december_hours]
    input_rows += [record("A", hour, mwh=0) for hour in december_hours]
    input_rows += [
        record("A", "2022-01-01", eur=5000, event_id="new year"),
        record("A", "2022-01-01", mwh=900_000, event_id="idle plant"),
        record("B", "2022-01-01", eur=5000, event_id="new area"),
        record("C", "2022-01-01", eur=53),
    ]
    anomalies_df = anomalies.detect_anomalies(records(spark, input_rows)).select(
        "event_id", "norm"
    )
    assert_same_rows(
        anomalies_df,
        [("new year", "series"), ("idle plant", "pooled"), ("new area", "pooled")],
    )


def test_negative_production_is_flagged_without_history(spark):
    input_rows = [record("A", "2022-05-01", mwh=-1), record("A", "2022-05-01", eur=-1)]
    anomalies_df = anomalies.detect_anomalies(records(spark, input_rows))
    assert rows(anomalies_df, "event_id", "reason") == [
        (input_rows[0]["event_id"], "negative_production")
    ]


def test_injected_anomalies_are_detected_and_ranked(spark):
    rng = np.random.default_rng(8)
    normal_rows = []
    for day in range(30):
        solar_factor = rng.uniform(0.7, 1.3)
        price_level = rng.uniform(40, 120)
        for hour in range(24):
            timestamp = at("2022-03-01") + timedelta(days=day, hours=hour)
            solar_mwh = 900 * solar_factor * max(math.sin((hour - 6) * math.pi / 12), 0)
            normal_rows.append(
                record(
                    "A", timestamp, mwh=solar_mwh * rng.uniform(0.9, 1.1), kind="Solar"
                )
            )
            normal_rows.append(
                record("A", timestamp, eur=price_level + hour + rng.normal(0, 2))
            )
    injected = [
        record("A", "2022-03-09 12:00", mwh=9e5, kind="Solar", event_id="in kWh"),
        record(
            "A",
            "2022-03-11 03:00",
            eur=500,
            stored="2022-01-01",
            event_id="superseded spike",
        ),
        record("A", "2022-03-20 01:00", mwh=600, kind="Solar", event_id="sun at night"),
    ]
    ranked_df = anomalies.detect_anomalies(
        records(spark, normal_rows + injected)
    ).orderBy("place")
    assert rows(ranked_df, "place", "event_id") == list(
        enumerate((r["event_id"] for r in injected), 1)
    )


def test_anomalies_are_rare_and_ranked_by_descending_score(spark, archive):
    anomalies_pdf = (
        learning.anomalous_readings(spark, str(archive)).orderBy("place").toPandas()
    )
    assert (
        0 < len(anomalies_pdf) < 0.03 * Archive(spark, str(archive)).records().count()
    )
    assert list(anomalies_pdf.place) == list(range(1, len(anomalies_pdf) + 1))
    assert (
        anomalies_pdf.score.is_monotonic_decreasing and anomalies_pdf.event_id.is_unique
    )
