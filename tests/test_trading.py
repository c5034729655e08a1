"""Test peak prices, cheapest windows and negative price periods against hand-computed results."""

from datetime import date, timedelta

from spotwatt.operators import trading
from tests.builders import at, record, records
from tests.comparing import assert_same_rows, rows


def hourly(start, prices, **columns):
    """Build one record per hour beginning at ``start``, skipping hours whose price is None."""
    return [
        record("A", at(start) + timedelta(hours=hour_offset), eur=price, **columns)
        for hour_offset, price in enumerate(prices)
        if price is not None
    ]


def test_peak_hours_and_months_use_local_time(spark):
    friday = hourly("2022-04-29 05:00", [10, 100, *[None] * 10, 200, 20])
    saturday_noon, local_midnight = hourly("2022-04-30 10:00", [30, *[None] * 11, 7])
    monthly_df = trading.compute_base_peak_prices(
        records(spark, [*friday, saturday_noon, local_midnight])
    )
    assert rows(monthly_df.orderBy("month")) == [
        ("A", date(2022, 4, 1), 5, 2, 72, 150, 20),
        ("A", date(2022, 5, 1), 1, 0, 7, None, 7),
    ]


def test_cheapest_window_is_contiguous_and_breaks_ties_by_earliest_start(spark):
    day_with_gap = hourly("2022-05-01", [0, None, 0, 9, 2, 4, 2, 11])
    single_hour = hourly("2022-05-02", [1])
    cheapest_df = trading.find_cheapest_hours(
        records(spark, day_with_gap + single_hour), n_hours=2
    )
    assert rows(cheapest_df) == [
        ("A", date(2022, 5, 1), at("2022-05-01 04:00"), 3, 4, 1)
    ]


def test_negative_price_period_spans_midnight_and_ends_at_zero_price_or_gap(spark):
    hourly_records = hourly("2022-05-01 23:00", [-1, -3, 0, -2, None, -5], mwh=10)
    periods_df = trading.find_negative_price_periods(records(spark, hourly_records))
    assert_same_rows(
        periods_df.select("starts_at", "ends_at", "n_hours", "cost_eur"),
        [
            (at("2022-05-01 23:00"), at("2022-05-02 01:00"), 2, 40.0),
            (at("2022-05-02 02:00"), at("2022-05-02 03:00"), 1, 20.0),
            (at("2022-05-02 04:00"), at("2022-05-02 05:00"), 1, 50.0),
        ],
    )
