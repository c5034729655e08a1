"""Physical plan tests for predicate pushdown, column pruning, JSON parsing and shuffles."""

import re
from datetime import date

import pytest

from spotwatt.operators.daily import filter_period
from spotwatt.plans.upkeep import store_history
from spotwatt.queries import catalog
from tests.builders import record, records

QUERIES = catalog()


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan_text: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}", plan_text, re.MULTILINE))


def test_daily_table_uses_single_pruned_scan_without_join(plan):
    plan_text = plan("daily_price_production")
    assert count_nodes(plan_text, "Scan") == 1 and "Join" not in plan_text
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ingested_at", plan_text)
    assert "payload" not in plan_text and "event_id" not in plan_text


def test_filter_period_prunes_earlier_partitions(spark, tmp_path):
    records_df = records(
        spark, [record("A", day, eur=1) for day in ("2022-02-27", "2022-02-28")]
    )
    stored_df = store_history(records_df, tmp_path / "records")
    for path in tmp_path.glob("records/ingest_date=2022-02-27/*.parquet"):
        path.write_text("Corrupted for the test, so that opening this file would fail.")
    assert filter_period(stored_df, date(2022, 4, 30)).count() == 1


def test_area_filter_is_pushed_down(plan):
    assert re.search(r"PushedFilters: .*EqualTo\(price_area,QA1\)", plan("area_series"))


@pytest.mark.parametrize("name", ["latest_prices", "latest_production"])
def test_latest_rows_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert (
        count_nodes(plan_text, "TakeOrderedAndProject") == 1
        and count_nodes(plan_text, "Exchange") == 0
    )
    assert "payload" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "explode_responses",
        "feed_counts",
        "skipped_records",
        "negative_price_bias",
        "cleaner_validator_agreement",
        "reconcile_topics_records",
        "stable_id_collisions",
    ],
)
def test_json_is_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("parseJson") == 1
    assert "Python" not in plan_text


def test_newest_hourly_facts_uses_broadcast_join_without_shuffle(plan):
    plan_text = plan("newest_hourly_facts")
    assert (
        count_nodes(plan_text, "BroadcastHashJoin") == 1
        and count_nodes(plan_text, "Exchange") == 0
    )


def test_late_arrivals_filters_out_on_time_records_before_shuffle(plan):
    before_shuffle, after_shuffle = re.split(
        r"\n\(\d+\) Exchange", plan("late_arrivals"), maxsplit=1
    )
    assert count_nodes(before_shuffle, "BroadcastHashJoin") == 1
    assert re.search(r"Join condition: \(ingested_at#\d+ > deadline", before_shuffle)
    assert count_nodes(after_shuffle, "Scan parquet") == 0


@pytest.mark.parametrize(
    "name",
    [
        "capture_prices",
        "delivery_day_table",
        "hourly_price_production",
        "monthly_history",
    ],
)
def test_both_feeds_are_read_in_single_scan(plan, name):
    plan_text = plan(name)
    assert (
        count_nodes(plan_text, "Scan") == 1
        and "Join" not in plan_text
        and "payload" not in plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "market_means",
        "area_coverage",
        "consumer_lag",
        "signal_history",
        "signal_backtest",
    ],
)
def test_market_wide_aggregates_avoid_cross_join(plan, name):
    plan_text = plan(name)
    assert "CartesianProduct" not in plan_text and "NestedLoopJoin" not in plan_text
