"""Test the market report on a small record table with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from spotwatt.operators import daily, latest, signals
from spotwatt.plans.report import MarketReport
from spotwatt.sources.archive import Archive
from tests.builders import NAN, record, records
from tests.comparing import assert_same_rows, rows

AS_OF = date(2024, 4, 30)


@pytest.fixture(scope="module")
def table(spark):
    return records(
        spark,
        [
            record("DK1", "2024-02-28 23:00", eur=999),
            record("DK1", "2024-02-28 23:59:59", mwh=999, kind="Wind"),
            record("DK1", "2024-02-29 00:00", mwh=200, kind="Wind"),
            record("DK1", "2024-02-29 01:00", mwh=100),
            record("DK1", "2024-02-29 02:00", eur=10),
            record("DK1", "2024-02-29 03:00", eur=30),
            record("DK1", "2024-03-01 00:00", mwh=500, kind="Wind"),
            record("DK1", "2024-03-01 01:00", eur=40),
            record("DK2", "2024-03-01 02:00", mwh=100, kind="Gas"),
            record("DK2", "2024-03-01 03:00", eur=90),
            record("DK2", "2024-03-02 00:00", mwh=700, kind="Gas"),
            record("NO2", "2024-03-02 01:00", eur=5),
            record(None, "2024-03-03 00:00", mwh=50, kind="Wind"),
            record(None, "2024-03-03 01:00", eur=50),
            record("DE", "2024-05-01 00:00", mwh=400, kind="Biomass"),
            record("DE", "2024-05-01 01:00", eur=50),
        ],
    )


@pytest.fixture(scope="module")
def written(spark, table, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("report")
    with MarketReport(table, AS_OF) as report:
        report.write(str(output_dir))
    return lambda name, *columns: rows(
        spark.read.parquet(str(output_dir / name)), *columns
    )


def test_daily_table_has_inclusive_start_and_no_upper_bound(written):
    assert written("daily") == [
        (date(2024, 2, 29), "DK1", 300, 20),
        (date(2024, 3, 1), "DK1", 500, 40),
        (date(2024, 3, 1), "DK2", 100, 90),
        (date(2024, 5, 1), "DE", 400, 50),
    ]


def test_area_totals_include_only_days_with_prices(written):
    assert written("area_totals") == [("DE", 400), ("DK1", 800), ("DK2", 100)]


def test_assigns_buy_monitor_and_avoid_signals(written):
    assert written("signals", "area", "avg_price", "avg_production", "decision") == [
        ("DE", 50, 400, "MONITOR"),
        ("DK1", 30, 400, "BUY"),
        ("DK2", 90, 100, "AVOID"),
    ]
    assert written("signals", "interpretation")[0] == ("Neutral / monitor",)


def test_area_series_and_coverage(written):
    period = (date(2024, 2, 29), date(2024, 5, 1))
    assert written("area_series", "area", "avg_price") == [
        ("DE", 50),
        ("DK1", 20),
        ("DK1", 40),
        ("DK2", 90),
    ]
    assert written("coverage") == [
        ("DE", 1, 1, True, True, *period),
        ("DK1", 2, 2, True, False, *period),
        ("DK2", 3, 1, True, True, *period),
    ]


def test_latest_rows_ignore_reporting_period(written):
    prices = [price for (price,) in written("latest_prices", "spot_price")]
    assert prices == [50, 50, 5, 90, 40, 30, 10, 999]
    amounts = [mwh for (mwh,) in written("production_by_type", "production_mwh")]
    assert amounts == [999, 200, 500, 100, 700, 400]


def test_latest_rows_for_high_volume_period_match_full_table_result(spark, odd_archive):
    records_df = Archive(spark, str(odd_archive)).records()
    with MarketReport(records_df, date(2022, 6, 1)) as report:
        assert rows(report.tables()["latest_prices"], "event_id") == rows(
            latest.latest_prices(records_df), "event_id"
        )


def test_filter_date_range_excludes_end_date(table):
    leap_day_df = daily.filter_date_range(table, date(2024, 2, 29), date(2024, 3, 1))
    assert (
        leap_day_df.count(),
        daily.filter_date_range(table, None, date(2024, 2, 29)).count(),
    ) == (4, 2)


def test_null_key_rows_count_toward_latest_limit(table):
    by_type_df = latest.production_by_type(latest.latest_production(table, limit=2))
    assert rows(by_type_df) == [(date(2024, 5, 1), "DE", "Biomass", 400)]


def test_latest_prices_break_ties_by_smallest_event_id(spark):
    tied_rows = [
        record("A", "2022-05-01", eur=1, event_id=event_id) for event_id in "cab"
    ]
    latest_df = latest.latest_prices(records(spark, tied_rows), limit=2)
    assert rows(latest_df, "place", "event_id") == [(1, "a"), (2, "b")]


def test_daily_table_matches_join_of_production_and_price(table):
    joined_df = daily.daily_production(table).join(
        daily.daily_price(table), ["date", "area"]
    )
    assert_same_rows(daily.daily_table(table), rows(joined_df.drop("n_records")))


def test_daily_table_can_group_by_delivery_date(spark):
    late_rows = [
        record("A", "2022-01-01", **m, stored="2022-05-01")
        for m in ({"eur": 1}, {"mwh": 2})
    ]
    null_hour_row = record("A", None, eur=9, mwh=9, stored="2022-05-01")
    daily_df = daily.daily_table(
        records(spark, [*late_rows, null_hour_row]), clock="hour_utc"
    )
    assert rows(daily_df) == [(date(2022, 1, 1), "A", 2, 1)]


def test_areas_with_identical_values_get_monitor_signal(spark):
    days = range(1, 8)
    input_rows = [
        record(area, f"2022-05-0{d}", eur=0.1 * d, mwh=0.7 / d)
        for area in "ABC"
        for d in days
    ]
    signals_df = signals.compute_market_signals(
        daily.daily_table(records(spark, input_rows))
    )
    assert rows(signals_df, "decision") == [("MONITOR",)] * 3


def test_nan_daily_values_are_excluded_from_totals_and_means(spark):
    input_rows = [
        record("A", "2022-05-01", eur=NAN, mwh=4),
        record("A", "2022-05-01", eur=1),
        record("A", "2022-05-02", eur=3, mwh=8),
        record("B", "2022-05-01", eur=9, mwh=NAN),
    ]
    table = daily.daily_table(records(spark, input_rows))
    totals_df = daily.production_by_area(daily.area_summaries(table))
    assert_same_rows(totals_df, [("A", 12.0), ("B", 0.0)])
    expected_means = [("A", 2, 3.0, 6.0, 6.0, 6.0), ("B", 1, 9.0, None, 6.0, 6.0)]
    assert_same_rows(signals.market_means(table), expected_means)


def test_display_headings_and_sql_views(spark, table):
    with MarketReport(table, AS_OF) as report:
        tables = report.tables(headings=True)
        report.create_views()
        buy_signals_df = spark.sql(
            "SELECT area FROM report_signals WHERE decision = 'BUY'"
        )
        assert rows(buy_signals_df) == [("DK1",)]
    assert tables["latest_prices"].columns == [
        "Date",
        "Area",
        "Spot Price (EUR)",
        "Source",
    ]
    assert tables["daily"].columns[2:] == [
        "Total Production (MWh)",
        "Average Spot Price (EUR)",
    ]
    assert tables["signals"].columns[:3] == [
        "Area",
        "Avg Spot Price (EUR)",
        "Avg Production (MWh)",
    ]


def test_daily_table_is_cached_until_refresh(table, capsys):
    with MarketReport(table, AS_OF) as report:
        report.tables()["area_totals"].explain()
        assert "InMemoryTableScan" in capsys.readouterr().out
        report.refresh(table.where(F.col("price_area") == "DK1"))
        assert rows(report.tables()["signals"], "area", "decision") == [
            ("DK1", "MONITOR")
        ]
