"""Test queries on small inputs against hand-computed results. The truncated JSON is synthetic."""

import hashlib
import json
import math
from datetime import date, timedelta

import pytest

from spotwatt.feeds import PRICE_DATASET, PRODUCTION_DATASET, TOPICS
from spotwatt.queries import catalog
from tests.builders import (
    ABSENT,
    NAN,
    at,
    commit,
    fact,
    message,
    price,
    production,
    record,
    response,
    write_archive,
)
from tests.comparing import assert_same_rows

MADE, PRICED = TOPICS
APRIL = date(2022, 4, 1)
MAY_1 = date(2022, 5, 1)
MAY_2 = date(2022, 5, 2)


def hour(offset):
    """Return the timestamp ``offset`` hours after the start of Sunday, 1 May 2022."""
    return at("2022-05-01") + timedelta(hours=offset)


@pytest.fixture
def check(spark, tmp_path, request):
    """Run the catalog query matching the test name on the given tables and compare all columns."""

    def assert_query_result(expected, **tables):
        query = catalog()[request.node.name.removeprefix("test_")]
        assert_same_rows(query(spark, str(write_archive(tmp_path, **tables))), expected)

    return assert_query_result


def test_feed_counts(check):
    responses = [
        response([price(), None], row_limit=2),
        response([price()], row_limit=2),
        response([price()], http_status=500),
        response(http_status=None),
        *(
            response(body=body)
            for body in (None, "[]", '{"records": [', "{}", '{"records": 7}')
        ),
        response([price()], "Other", "2022-05-01 23:59:59"),
    ]
    expected = [(PRICE_DATASET, MAY_2, 9, 2, 3, 3, 1), ("Other", MAY_1, 1, 0, 0, 1, 0)]
    check(expected, api_responses=responses)


def test_negative_price_bias(check):
    quotes = [price(SpotPriceEUR=eur) for eur in (-30, 0, "nan", True, None)]
    quotes.append({"fields": price(PriceArea=" dk1", SpotPriceEUR="60")})
    quotes.append(price(HourUTC="2022-04-30 23:00:00", SpotPriceEUR=-1))
    responses = [response(quotes), response([price()], PRODUCTION_DATASET)]
    expected = [("DK1", MAY_1, 3, 1, 10.0, 30.0), ("DK1", APRIL, 1, 1, -1.0, None)]
    check(expected, api_responses=responses)


def test_consumer_lag(check):
    messages = [
        message(price(), sent_at=hour(h), offset_no=n)
        for n, h in ((2, 1), (5, 9), (9, 4), (9, 4))
    ]
    commits = [commit("rewound", 10, hour(1)), commit("rewound", 3, hour(2))]
    commits += [commit("tied", 5, hour(1)), commit("tied", 10, hour(1))]
    commits.append(commit("elsewhere", 1, hour(1), partition_no=7))
    expected = [
        ("rewound", PRICED, 0, 3, 10, 2, hour(4)),
        ("tied", PRICED, 0, 10, 10, 0, None),
        ("elsewhere", PRICED, 0, None, 10, 3, hour(1)),
    ]
    check(
        expected,
        topic_messages=[*messages, message(price(), "other")],
        consumer_offsets=commits,
    )


def test_commit_group_offsets(check):
    messages = [message(price(), offset_no=offset) for offset in (2, 5, 5)]
    messages += [message("[]", offset_no=9), message(production(), offset_no=0)]
    commits = [
        commit("record-loader", 8, hour(0)),
        commit("record-loader", 3, "2999-01-01"),
    ]
    expected = [
        ("record-loader", PRICED, 0, 3, 10, 1, 1),
        ("record-loader", MADE, 0, None, 1, 1, 0),
        ("other", PRICED, 0, 1, 1, 0, 0),
    ]
    check(
        expected,
        topic_messages=messages,
        consumer_offsets=[*commits, commit("other", 1, hour(0))],
    )


def test_cleaner_validator_agreement(check):
    messages = [message(price())] * 2 + [message("[]"), message(price(), "other")]
    messages += [message(price(SpotPriceEUR=-1)), message(price(SpotPriceEUR=None))]
    messages += [
        message(price(SpotPriceDKK=50_001)),
        message(production(HourUTC=ABSENT)),
    ]
    expected = [
        (PRICED, True, True, 2),
        (PRICED, False, False, 1),
        (PRICED, False, True, 2),
    ]
    check(
        [*expected, (PRICED, True, False, 1), (MADE, True, False, 1)],
        topic_messages=messages,
    )


def test_payload_key_profile(check):
    payloads = ({"a": 1, "b": {"a": []}}, {"a": 2.5}, {"a": "3", "b": None}, {}, "[1]")
    messages = [message(payload, "t", hour(i)) for i, payload in enumerate(payloads)]
    expected = [
        ("t", "a", "number", 2, 0.5, hour(0), hour(1)),
        ("t", "a", "string", 1, 0.25, hour(2), hour(2)),
        ("t", "b", "object", 1, 0.25, hour(0), hour(0)),
        ("t", "b", "null", 1, 0.25, hour(2), hour(2)),
    ]
    check(expected, topic_messages=[*messages, messages[0]])


def test_reconcile_topics_records(check):
    messages = [
        message(price()),
        message(price()),
        message(production()),
        message(price(HourUTC="?")),
    ]
    records = [
        record("DK1", hour(0), eur=1),
        record("DK1", hour(0), mwh=1),
        record(None, hour(0)),
    ]
    expected = [(PRICED, "DK1", MAY_1, 1, 0, 0), (MADE, "DK1", MAY_1, 0, 1, 1)]
    check(expected, topic_messages=messages, market_records=records)


def test_hourly_constraint_rejects(check):
    records = [
        record("A", None, stored=hour(0), event_id="a", payload='{"HourUTC": "noon"}'),
        record(None, None, stored=hour(0), event_id="b", payload='{"HourUTC": 12}'),
        record("", hour(0)),
    ]
    check(
        [("a", MADE, True, False, "noon"), ("b", MADE, True, True, None)],
        market_records=records,
    )


def test_newest_hourly_facts(check):
    facts = [fact(9, "A", hour(0), eur=1), fact(1, "A", hour(1)), fact(2, "A", hour(1))]
    facts.append(fact(3, "", hour(0), eur=NAN))
    expected = [(n, hour(1), "A", MADE, None, None, None) for n in (1, 2)]
    check([*expected, (3, hour(0), "", PRICED, None, None, NAN)], hourly_facts=facts)


def test_hourly_price_production(check):
    facts = [fact(n, "A", hour(0), eur=eur) for n, eur in ((1, 9), (2, -2), (3, NAN))]
    facts += [
        fact(n, "A", hour(0), mwh=n, kind=kind)
        for n, kind in ((4, "Gas"), (5, "Gas"), (6, None))
    ]
    check(
        [("A", hour(0), -2.0, 11.0, 2, -22.0)],
        hourly_facts=[*facts, fact(7, "A", hour(1), eur=1)],
    )


def test_one_sided_days(check):
    records = [
        record(None, hour(0), eur=1, mwh=1),
        record("paired", hour(0), eur=NAN, mwh=1),
    ]
    records += [
        record("A", hour(0), mwh=1),
        record("A", hour(23), mwh=1),
        record("A", hour(24), eur=1),
    ]
    records += [record("early", "2022-02-27 23:59", eur=1), record("empty", hour(0))]
    expected = [(MAY_1, None, "no_area", 1, 1), (MAY_1, "A", "no_price", 2, 0)]
    check([*expected, (MAY_2, "A", "no_production", 0, 1)], market_records=records)


def test_stable_id_collisions(check):
    payload = json.dumps(production(HourDK=None))
    kinds = ("Wind", "Wind", None)
    records = [
        record("DK1", hour(i), kind=kind, payload=payload)
        for i, kind in enumerate(kinds)
    ]
    records.append(record("DK1", hour(0), payload=payload.replace("DK1", "dk1")))
    colliding_id = hashlib.sha256(
        b"declaration_topic|DK1|2022-05-01T00:00:00|None"
    ).hexdigest()
    check([(colliding_id, 3, 2, 1, hour(0), hour(2))], market_records=records)


def test_replay_inflation(check):
    records = [
        record("A", hour(0), mwh=mwh, stored=hour(h))
        for mwh, h in ((5, 9), (7, 2), (NAN, 30))
    ]
    records.append(record("A", hour(0), mwh=1, kind="Gas"))
    check([(MAY_1, "A", 3, 2, 13.0, 6.0)], market_records=records)


def test_missing_hours(check):
    records = [
        record("A", hour(h), eur=eur)
        for h, eur in ((0, 1), (1.5, 1), (3, NAN), (5, 1), (9, NAN))
    ]
    check(
        [(PRICED, "A", hour(2), hour(5), 3)],
        market_records=[*records, record("A", hour(3), mwh=1)],
    )


def test_fill_price_gaps(check):
    records = [record("A", hour(h), eur=eur) for h, eur in ((0, -7), (7.5, 7), (15, 1))]
    expected = [("A", hour(h), 2.0 * h - 7, 0 < h < 7) for h in range(8)]
    check([*expected, ("A", hour(15), 1.0, False)], market_records=records)


def test_late_arrivals(check):
    records = [
        record("A", hour(50), stored=hour(60)),
        record("tied", hour(0), stored=hour(60)),
        record("just in time", hour(26), stored=hour(61)),
        record(None, hour(25), stored=hour(61), event_id="late"),
        record("other feed", hour(0), eur=1, stored=hour(61)),
    ]
    check([("late", MADE, None, hour(25), hour(50), 25.0)], market_records=records)


def test_currency_mismatches(check):
    quotes = ((10, 74), (10, "74.4"), (-10, -74.6), (10, 80), (0.5, 100), (10, "nan"))
    records = [
        record(
            "A",
            hour(0),
            eur=eur,
            event_id=str(dkk),
            payload=json.dumps(price(SpotPriceDKK=dkk)),
        )
        for eur, dkk in quotes
    ]
    check([("80", MAY_1, "A", 8.0, 7.45)], market_records=records)


def test_area_spellings(check):
    records = [
        record(" dk1", hour(0), eur=1),
        record(" dk1", hour(1), mwh=2),
        record(None, hour(0)),
    ]
    records += [record(" dk1", hour(2), mwh=NAN), record("DK1", hour(3), mwh=5)]
    check([("DK1", " dk1", 3, 1, 2.0, hour(2))], market_records=records)


def test_delivery_day_table(check):
    records = [record("A", "2022-03-26 23:00", eur=eur) for eur in (99, 10)]
    records += [
        record("A", "2022-03-27 21:00", eur=20),
        record("A", "2022-03-27 22:00", mwh=1),
    ]
    records.append(record("A", "2022-03-27 22:00", mwh=2, kind="Gas"))
    dst_start_row = (date(2022, 3, 27), "A", None, 15.0, 0, 2, 23)
    check(
        [dst_start_row, (date(2022, 3, 28), "A", 3.0, None, 1, 0, 24)],
        market_records=records,
    )


def test_typical_day_profile(check):
    sunday_prices = (
        ("2022-10-30 00:00", 10),
        ("2022-10-30 01:00", 20),
        (hour(0), 90),
        (hour(168), 40),
    )
    records = [record("A", timestamp, eur=eur) for timestamp, eur in sunday_prices]
    records += [record("A", hour(22), mwh=1), record("A", hour(22), mwh=2, kind="Gas")]
    expected = [
        ("A", True, 2, 4, 0, 40.0, 30.0, None),
        ("A", False, 0, 0, 1, None, None, 3.0),
    ]
    check(expected, market_records=records)


def test_monthly_history(check):
    records = [
        record("A", hour(0), eur=10),
        record("A", hour(1), eur=20),
        record("B", hour(0), eur=60),
    ]
    expected = [
        ("month_area", APRIL, "A", 5.0, 0, None, None, None),
        ("month_area", MAY_1, "A", None, 2, 15.0, 10.0, 20.0),
        ("month_area", MAY_1, "B", None, 1, 60.0, 60.0, 60.0),
        ("month", APRIL, None, 5.0, 0, None, None, None),
        ("month", MAY_1, None, None, 3, 30.0, 10.0, 60.0),
        ("area", None, "A", 5.0, 2, 15.0, 10.0, 20.0),
        ("area", None, "B", None, 1, 60.0, 60.0, 60.0),
        ("all", None, None, 5.0, 3, 30.0, 10.0, 60.0),
    ]
    check(expected, market_records=[*records, record("A", hour(-1), mwh=5)])


def test_rolling_trends(check):
    records = [
        record("A", hour(24 * day), eur=10 * n, mwh=n)
        for day, n in ((0, 1), (6, 3), (7, 5))
    ]
    expected = [
        (MAY_1, "A", 1.0, 10.0, 10.0, 1.0, 1, None, 1.0),
        (date(2022, 5, 7), "A", 3.0, 30.0, 20.0, 2.0, 2, None, 4.0),
        (date(2022, 5, 8), "A", 5.0, 50.0, 40.0, 4.0, 2, 30.0, 9.0),
    ]
    check(expected, market_records=[*records, record("A", hour(120), eur=NAN, mwh=9)])


def test_production_mix(check):
    readings = (
        (0, 1, "Gas"),
        (1, 2, "Gas"),
        (1, 1, None),
        (2, 9, "Oil"),
        (2, 0, "Oil"),
        (24, 5, "Gas"),
    )
    week_start = date(2022, 4, 25)
    expected = [
        ("A", week_start, "Gas", 3.0, 2, 0.75),
        ("A", week_start, None, 1.0, 1, 0.25),
    ]
    expected.append(("A", MAY_2, "Gas", 5.0, 1, 1.0))
    check(
        expected,
        market_records=[record("A", hour(h), mwh=m, kind=k) for h, m, k in readings],
    )


def test_carbon_intensity(check):
    readings = (
        (0, 10, 100),
        (1, 30, 500),
        (2, 5, 7),
        (2, 60, NAN),
        (3, -5, 900),
        (24, 2, None),
    )
    records = [
        record("A", hour(h), mwh=mwh, co2_per_kwh=co2) for h, mwh, co2 in readings
    ]
    expected = [
        (MAY_1, "A", 100.0, 40.0, 16.0, 400.0),
        (MAY_2, "A", 2.0, 0.0, None, None),
    ]
    check(expected, market_records=records)


def test_capture_prices(check):
    records = [
        record("A", hour(h), eur=eur) for h, eur in ((0, -10), (1, 50), (2, 110))
    ]
    records += [
        record("A", hour(h), mwh=m, kind="Wind")
        for h, m in ((0, 3), (1, 1), (2, 0), (3, 9))
    ]
    check([("A", MAY_1, "Wind", 4.0, 20.0, 5.0, 50.0)], market_records=records)


def test_intraday_volatility(check):
    records = [
        record("A", hour(h), eur=eur)
        for h, eur in ((0, -1), (1, 1), (3, 5), (23, -1), (24, 99))
    ]
    sunday_row = (MAY_1, "A", 4, -1.0, 5.0, hour(0), hour(3), math.sqrt(8), 2.0)
    check(
        [sunday_row, (MAY_2, "A", 1, 99.0, 99.0, hour(24), hour(24), None, None)],
        market_records=records,
    )


def test_price_spikes(check):
    histories = {"A": [9, 11] * 3, "short": [9, 11, 9, 11, 9], "flat": [10] * 6}
    records = [
        record(a, hour(h), eur=eur)
        for a, prices in histories.items()
        for h, eur in enumerate(prices)
    ]
    records += [record(area, hour(168), eur=4) for area in histories]
    check([("A", hour(168), 4.0, 10.0, -6 / math.sqrt(1.2), 6)], market_records=records)


def test_smoothed_daily_prices(check):
    records = [
        record("A", hour(h), eur=eur)
        for h, eur in ((0, 5), (1, 15), (24, 20), (96, 3.3))
    ]
    expected = [("A", MAY_1, 10.0, 10.0, 10.0), ("A", MAY_2, 20.0, 13.0, 13.3)]
    check([*expected, ("A", date(2022, 5, 5), 3.3, 10.3, 10.3)], market_records=records)


def test_price_production_correlation(check):
    prices_by_area = {"A": [30, 10, 20, NAN], "short": [1, 2], "flat": [5, 5, 5]}
    records = [
        record(area, hour(24 * day), eur=eur, mwh=day + 1)
        for area, prices in prices_by_area.items()
        for day, eur in enumerate(prices)
    ]
    undefined_rows = [("short", 2, None, None, None), ("flat", 3, None, None, None)]
    check([("A", 3, -0.5, -5.0, 30.0), *undefined_rows], market_records=records)


def test_signal_history(check):
    records = [
        record("A", "2022-02-28", eur=10, mwh=9),
        record("B", "2022-04-30", eur=30, mwh=1),
    ]
    records.append(record("B", "2022-05-01", eur=50, mwh=3))
    expected = [
        (date(2022, 2, 28), "A", 1, 10.0, 9.0, "MONITOR", None),
        (date(2022, 4, 30), "A", 1, 10.0, 9.0, "BUY", "MONITOR"),
        (date(2022, 4, 30), "B", 1, 30.0, 1.0, "AVOID", None),
        (MAY_1, "B", 2, 40.0, 2.0, "MONITOR", "AVOID"),
    ]
    check(expected, market_records=records)


def test_signal_backtest(check):
    readings = [("A", 0, 10, 9), ("B", 0, 30, 1), ("A", 1, 20, 1), ("B", 1, 50, 1)]
    readings += [("C", 1, 80, 1), ("A", 3, 1, 1)]
    records = [
        record(area, hour(24 * day), eur=eur, mwh=mwh)
        for area, day, eur, mwh in readings
    ]
    check(
        [("BUY", 1, 20.0, 50.0, 1), ("AVOID", 1, 50.0, 50.0, 0)], market_records=records
    )


def test_reprocess_payloads(check):
    raw_payload = {
        "fields": production(
            PriceArea=" dk1", Stage="final", Production_MWh="-2", CO2PerkWh="nan"
        )
    }
    records = [
        record(
            "DK1",
            hour(0),
            eur=200,
            event_id="same",
            payload=json.dumps(price(Stage="final")),
        ),
        record(
            None, None, stored=hour(0), event_id="raw", payload=json.dumps(raw_payload)
        ),
        record("A", hour(0), event_id="cut off", payload='{"PriceArea": "A"'),
    ]
    expected = [
        ("same", PRICED, "DK1", hour(0), None, None, None, None, 200.0, 1490.0, False),
        ("raw", MADE, "DK1", hour(0), "Wind", "final", -2.0, None, None, None, True),
        ("cut off", MADE, *[None] * 8, True),
    ]
    check(expected, market_records=records)
