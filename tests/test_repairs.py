"""Test hour restoration, refetch requests and restated days against hand-computed results."""

import json
from datetime import date

from spotwatt.operators import repairs, revisions
from tests.builders import at, price, record, records, response, responses
from tests.comparing import assert_same_rows, rows


def test_only_missing_hours_are_restored(spark):
    payload = json.dumps(price(HourUTC="to be set", HourDK="2022-05-01T02:00:00"))
    input_rows = [
        record("known", "2022-01-01", payload=payload),
        record("restored", None, stored="2022-05-02", payload=payload),
        record("lost", None, stored="2022-05-02"),
    ]
    assert_same_rows(
        repairs.restore_hours(records(spark, input_rows)).select(
            "price_area", "hour_utc"
        ),
        [("known", at("2022-01-01")), ("restored", at("2022-05-01")), ("lost", None)],
    )


def test_refetches_only_ranges_without_complete_response(spark):
    def make_response(day, n_records=0, http_status=200, **envelope):
        body = json.dumps({"records": [price()] * n_records, **envelope})
        date_range = {
            "range_start": date(2022, 5, day),
            "range_end": date(2022, 5, day + 1),
        }
        return response(body=body, http_status=http_status, **date_range)

    response_rows = [
        make_response(1, 10, total=10),
        make_response(2, 9),
        make_response(3, http_status=503),
        make_response(3, 4, total=4),
        make_response(4, 10, total=75),
        make_response(5, 10),
        make_response(6, 1, http_status=500, total=1),
        make_response(6, http_status=None),
        response([price()] * 10),
    ]
    requests_df = repairs.build_refetch_requests(responses(spark, response_rows))
    assert_same_rows(
        requests_df.select("range_start", "row_limit", "reason", "n_attempts"),
        [
            (date(2022, 5, 4), 75, "cut_short", 1),
            (date(2022, 5, 5), 20, "cut_short", 1),
            (date(2022, 5, 6), 10, "unanswered", 2),
        ],
    )


def test_days_are_restated_by_late_and_revised_readings_but_not_duplicates(spark):
    cutoff_date = "2022-05-03"
    input_rows = [
        record("repeated", "2022-05-01", eur=5),
        record("repeated", "2022-05-01", eur=5, stored=cutoff_date),
        record("changed", "2022-05-01", mwh=10),
        record("changed", "2022-05-01", mwh=12, stored=cutoff_date),
        record("changed", "2022-05-01", eur=40, stored=cutoff_date),
        record("not yet delivered", cutoff_date, eur=1),
    ]
    restated_df = revisions.find_restated_days(
        records(spark, input_rows), date.fromisoformat(cutoff_date)
    )
    assert rows(restated_df) == [(date(2022, 5, 1), "changed", 1, 1, 10, 12, None, 40)]
