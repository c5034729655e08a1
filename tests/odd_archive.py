"""Generate a synthetic archive of edge cases: nulls, NaN, ties, duplicates and one hot key."""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from spotwatt.feeds import DATASETS, PRICE_DATASET, TOPICS
from tests import builders as make
from tests.builders import ABSENT, INF, NAN, at

AREAS = (
    ["QA1"] * 6
    + ["XB2", "XC3", "XD4"] * 3
    + ["qa1", " QA1 ", "", "Ø1", "\U0001d11e", "￮"]
)
KINDS = ["Wind", "Wind", "Gas", "WIND", "", None]

# Dates near the period start, the DST transition, the model cutoff and the report date.
START_DATES = ["2022-02-26", "2022-03-25", "2022-04-21", "2022-04-28"]

EDGE_CASE_VALUES = [ABSENT, None, "", " ", [], {}, True, False, 7, -0.5]
EDGE_CASE_VALUES += ["12.5", "12,5", "nan", "1e3", "[]"]
MALFORMED_TIMESTAMPS = [
    "2022-05-01 03:00:00",
    "2022-02-30T07:00:00",
    "2022-05-01T24:00:00",
    "2022-05-01",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{",
    '{"PriceArea": "QA1"} tail',
    "null",
    "[1]",
    '"text"',
    "{}",
]


def write_edge_case_archive(output_dir: Path, seed: int = 1) -> Path:
    """Write all five tables, each as three files in no particular order."""
    rng = Random(seed)
    records = [_random_record(rng) for _ in range(2400)]
    hot_key = {
        "price_area": "QA1",
        "hour_utc": at("2022-04-22 10:00"),
        "production_type": None,
    }
    records += [_random_record(rng) | hot_key for _ in range(1200)]
    messages = [_random_message(rng, offset) for offset in range(5, 4000, 3)]
    fact_records = [
        row for row in records[::4] if row["hour_utc"] and row["price_area"] is not None
    ]
    return make.write_archive(
        output_dir,
        n_files=3,
        api_responses=[_random_response(rng) for _ in range(150)],
        topic_messages=messages + rng.choices(messages, k=200) + messages[-1:] * 700,
        consumer_offsets=[_commit(rng) for _ in range(14)] * 2,
        market_records=records,
        hourly_facts=[
            row
            | {
                "fact_id": 7 * index - 50,
                "price_eur": rng.choice([row["spot_price_eur"], 5]),
            }
            for index, row in enumerate(fact_records)
        ],
    )


def _random_hour(rng: Random):
    hours = rng.choice([0, 1, 2, 10, 11, 11.5, 22, 23])
    return at(rng.choice(START_DATES)) + timedelta(days=rng.randrange(5), hours=hours)


def _add_random_delay(rng: Random, hour):
    return hour + timedelta(hours=rng.choice([-20, 0, 0, 3, 3, 3.0001, 36, 48, 400]))


def _maybe_edge_case_value(rng: Random, value: float) -> float | None:
    edge_case = rng.choice([None, None, NAN, INF, -INF, 0.0, -0.0, -3.25, 90000.5])
    return edge_case if rng.random() < 0.04 else value


def _random_record(rng: Random) -> dict:
    hour = _random_hour(rng)
    area = rng.choice([*AREAS, None])
    is_price = rng.random() < 0.5
    base_price = 40.1 + hour.day * 1.7 + hour.hour
    eur = base_price if area in ("XB2", "XC3") else round(rng.gauss(base_price, 9), 3)
    payload = _random_payload(rng, is_price) | {
        "SpotPriceDKK": eur * rng.choice([7.43, 7.44, 7.46, 9])
    }
    has_both_measures = rng.random() < 0.03
    has_production = has_both_measures or not is_price
    return make.record(
        area,
        None if rng.random() < 0.03 else hour,
        eur=_maybe_edge_case_value(rng, eur) if is_price or has_both_measures else None,
        mwh=(
            _maybe_edge_case_value(rng, rng.choice([10.0, rng.random() * 99]))
            if has_production
            else None
        ),
        kind=rng.choice(KINDS) if has_production else None,
        stored=_add_random_delay(rng, hour),
        source_topic=TOPICS[is_price] if rng.random() < 0.98 else "other_topic",
        co2_per_kwh=rng.choice([None, NAN, 11.5, 420.0]),
        payload=(
            json.dumps(payload)
            if rng.random() < 0.95
            else rng.choice(MALFORMED_PAYLOADS[1:])
        ),
    )


def _random_payload(rng: Random, is_price: bool) -> dict:
    amount = round(rng.uniform(-5, 300), 3)
    price = make.price(SpotPriceEUR=amount)
    production = make.production(Production_MWh=amount)
    payload = price if is_price else production
    payload["PriceArea"] = rng.choice([*AREAS, "\txb2 "])
    payload["HourUTC"] = rng.choice(
        [f"{_random_hour(rng):%Y-%m-%dT%H:%M:%S}"] * 50 + MALFORMED_TIMESTAMPS
    )
    if rng.random() < 0.35:
        key = rng.choice([*payload, "SpotPriceEUR", "Bemærkning"])
        payload[key] = rng.choice([*EDGE_CASE_VALUES, 60000, -5000.25, -5000])
    return {key: value for key, value in payload.items() if value is not ABSENT}


def _random_element(rng: Random, is_price: bool):
    payload = _random_payload(rng, is_price)
    envelopes = [
        {"fields": payload, "line": 1},
        {"fields": {"fields": payload}},
        {"fields": None},
    ]
    return rng.choice([payload] * 25 + envelopes + [None, {}, [], "end", [payload]])


def _random_response(rng: Random) -> dict:
    dataset = rng.choice([*DATASETS * 8, "Other"])
    elements = [
        _random_element(rng, dataset == PRICE_DATASET)
        for _ in range(rng.choice([0, 10, 25]))
    ]
    response = make.response(elements, dataset, _random_hour(rng))
    malformed_bodies = [
        *MALFORMED_PAYLOADS,
        response["body"][:-1],
        '{"records": null}',
        '{"records": {"a": 1}}',
    ]
    range_start = date(2022, 1, 1) + timedelta(days=response["response_id"] % 50)
    return response | {
        "range_start": range_start,
        "range_end": range_start + timedelta(days=1) if range_start.weekday() else None,
        "body": rng.choice([response["body"]] * 60 + malformed_bodies),
        "http_status": rng.choice([200] * 20 + [None, 500]),
    }


def _random_message(rng: Random, offset: int) -> dict:
    is_price = rng.random() < 0.5
    payload = (
        json.dumps(_random_element(rng, is_price))
        if rng.random() < 0.95
        else rng.choice(MALFORMED_PAYLOADS)
    )
    topic = rng.choice([TOPICS[is_price]] * 30 + ["Elspot_Topic"])
    sent_at = _add_random_delay(rng, _random_hour(rng))
    return make.message(
        payload, topic, sent_at, partition_no=rng.randrange(3), offset_no=offset
    )


def _commit(rng: Random) -> dict:
    consumer_group = rng.choice(
        ["record-loader", "record-loader", "audit-reader", "idle"]
    )
    commit_date = rng.choice(START_DATES)
    return make.commit(
        consumer_group,
        rng.randrange(4500),
        commit_date,
        rng.choice(TOPICS),
        rng.randrange(4),
    )
