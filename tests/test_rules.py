"""Tests for the individual cleaning, validation and consumer decoding rules.

All payloads are synthetic, including the corrupted ones.
"""

import json
from hashlib import sha256

from spotwatt.feeds import PRODUCTION_DATASET, TOPICS, Topics
from spotwatt.functions.validation import stable_key
from spotwatt.operators.cleaning import clean_responses
from spotwatt.operators.messages import decode, validate
from spotwatt.operators.parsing import PAYLOAD, parse_json_document
from tests.builders import (
    ABSENT,
    NAN,
    at,
    message,
    messages,
    price,
    production,
    response,
    responses,
)
from tests.comparing import assert_same_rows, rows


def cleaned(spark, elements, **options):
    cleaned_df = clean_responses(
        responses(spark, [response(elements)]), **options
    ).orderBy("position")
    return [
        (reason, json.loads(payload))
        for reason, payload in rows(cleaned_df, "drop_reason", "payload")
    ]


def validate_messages(spark, *message_rows, columns=("reason",), **options):
    return rows(
        validate(messages(spark, message_rows), **options).orderBy("offset_no"),
        *columns,
    )


def test_cleaner_reports_first_failed_rule(spark):
    cases = {
        "empty_record": [None, {}, {"fields": {}}, {"fields": None}],
        "not_object": ["text", 0, [], [price()]],
        "no_area": [
            price(PriceArea=area, HourUTC=5) for area in (ABSENT, None, "", 7, ["DK1"])
        ]
        + [{"fields": {"fields": price()}}],
        "bad_hour": [price(HourUTC=hour, SpotPriceEUR=-1) for hour in (None, 5)],
        "bad_price": [price(SpotPriceEUR=eur) for eur in (None, "", "n/a", "1,5", [1])],
        "negative_price": [price(SpotPriceEUR=-0.01), production(SpotPriceEUR="-3")],
    }
    elements = [element for group in cases.values() for element in group]
    expected = [reason for reason, group in cases.items() for _ in group]
    assert [reason for reason, _ in cleaned(spark, elements)] == expected


def test_cleaner_leaves_valid_records_unchanged(spark):
    elements = [
        price(SpotPriceEUR=eur) for eur in (ABSENT, 0, "12.5", "nan", True, False)
    ]
    elements += [
        price(HourUTC=ABSENT),
        production(Production_MWh=-5),
        price(Note=[1, {"ø": None}]),
    ]
    assert cleaned(spark, elements) == [(None, element) for element in elements]


def test_cleaner_normalizes_only_area_and_hour(spark):
    extra_fields = {
        "Meter": {"PriceArea": " x "},
        "Remark": "a b\n" * 9000,
        "HourDK": None,
    }
    cases = [
        (price(PriceArea="\tdk1 \n", **extra_fields), price(**extra_fields)),
        (
            price(PriceArea=" ø 1", HourUTC=ABSENT),
            price(PriceArea="Ø 1", HourUTC=ABSENT),
        ),
        (price(PriceArea=" "), price(PriceArea="")),
        (price(HourUTC="2022-05-01 00:00:00"), price()),
        (price(HourUTC="not a date"), price(HourUTC="notTaTdate")),
        ({"fields": price(), "line": 1}, price()),
    ]
    raw_payloads, expected_payloads = zip(*cases)
    assert cleaned(spark, raw_payloads) == [
        (None, payload) for payload in expected_payloads
    ]


def test_cleaner_can_keep_negative_prices(spark):
    negative_price = price(SpotPriceEUR=-4)
    assert cleaned(spark, [negative_price], keep_negative_prices=True) == [
        (None, negative_price)
    ]


def test_datasets_are_routed_to_configured_topics(spark):
    response_rows = [response([price()]), response([production()], PRODUCTION_DATASET)]
    response_rows.append(response([1], "X"))
    routed_df = clean_responses(
        responses(spark, response_rows), Topics("made", "priced")
    )
    assert_same_rows(routed_df.select("topic"), [("made",), ("priced",)])


def test_validator_reports_first_failed_rule(spark):
    cases = [
        (message("{", "Elspot_Topic"), "Unknown topic: Elspot_Topic"),
        (message("{"), "Malformed payload"),
        (message(None), "Malformed payload"),
        (message({}), "Missing field: PriceArea"),
        (message({"fields": price()}), "Missing field: PriceArea"),
        (message(price(PriceArea=[])), "Missing field: PriceArea"),
        (
            message(price(SpotPriceDKK=ABSENT, HourUTC=ABSENT)),
            "Missing field: SpotPriceDKK",
        ),
        (message(price(SpotPriceDKK="n/a", HourUTC="")), "Missing field: HourUTC"),
        (message(production(HourUTC=None)), "Missing field: HourUTC"),
        (message(price(SpotPriceDKK={})), "SpotPriceDKK is not a number"),
        (message(price(SpotPriceDKK=-5000.25)), "SpotPriceDKK out of range: -5000.25"),
        (message(price(SpotPriceDKK="6e4")), "SpotPriceDKK out of range: 60000.0"),
        (message(price(PriceArea="[]")), None),
        (message(production(Production_MWh="n/a", SpotPriceDKK=9e9)), None),
    ]
    message_rows, reasons = zip(*cases)
    assert validate_messages(spark, *message_rows) == [(reason,) for reason in reasons]


def test_validator_applies_custom_price_range(spark):
    results = validate_messages(spark, message(price()), price_range=(0.0, 1000.0))
    assert results == [("SpotPriceDKK out of range: 1490.0",)]


def test_validator_adds_event_id_and_casts_price_in_valid_payloads(spark):
    price_cases = {-5000: -5000, 50000: 50000, "12.5": 12.5, True: 1, "nan": "nan"}
    message_rows = [message(price(SpotPriceDKK=dkk, Note=["ø"])) for dkk in price_cases]
    message_rows.append(message(f" {json.dumps(price(Note=['ø'], event_id='old'))}\n"))
    results = validate_messages(spark, *message_rows, columns=("event_id", "payload"))
    for (event_id, payload), dkk in zip(
        results, [*price_cases.values(), 1490], strict=True
    ):
        assert json.loads(payload) == price(
            SpotPriceDKK=dkk, Note=["ø"], event_id=event_id
        )
        assert payload.count("event_id") == 1 and "true" not in payload


def test_rejected_messages_preserve_raw_payload(spark):
    columns = ("payload", "event_id", "spot_price_dkk")
    payload = '{"SpotPriceDKK":  "3"}'
    assert validate_messages(spark, message(payload), columns=columns) == [
        (payload, None, None)
    ]


def test_stable_id_hashes_topic_area_and_hours(spark):
    cases = [
        (price(), "elspot_topic|DK1|2022-05-01T00:00:00|2022-05-01T02:00:00"),
        (
            price(PriceArea=" ø", HourDK=ABSENT),
            "elspot_topic| ø|2022-05-01T00:00:00|None",
        ),
        (
            production(PriceArea=7, HourUTC=[1, "a"], HourDK=None),
            'declaration_topic|7|[1,"a"]|None',
        ),
    ]
    event_ids = validate_messages(
        spark, *(message(payload) for payload, _ in cases), columns=("event_id",)
    )
    assert event_ids == [(sha256(key.encode()).hexdigest(),) for _, key in cases]


def test_extra_key_fields_distinguish_production_types(spark):
    parsed_df = parse_json_document(
        messages(
            spark, [message(production(ProductionType=t)) for t in ("Wind", "Gas")]
        )
    )
    keys = (
        stable_key("topic", PAYLOAD),
        stable_key("topic", PAYLOAD, ["ProductionType"]),
    )
    assert [parsed_df.select(key).distinct().count() for key in keys] == [1, 2]


def test_decode_populates_only_columns_of_source_feed(spark):
    hour = at("2022-05-01")
    cases = [
        (message(price(Production_MWh="junk")), ("DK1", None, None, None, 200.0, hour)),
        (message(production(SpotPriceEUR=5)), ("DK1", "Wind", 120.5, 11.0, None, hour)),
        (
            message(price(PriceArea=[7], SpotPriceEUR="nan")),
            ("[7]", None, None, None, NAN, hour),
        ),
        (
            message(price(PriceArea=" dk1", HourUTC="soon")),
            (" dk1", None, None, None, 200.0, None),
        ),
        (message({"CO2PerkWh": None}, TOPICS.production), (None,) * 6),
    ]
    message_rows, expected = zip(*cases)
    measures = ("production_mwh", "co2_per_kwh", "spot_price_eur")
    valid_df = decode(messages(spark, message_rows)).where("reason IS NULL")
    assert_same_rows(
        valid_df.select("price_area", "production_type", *measures, "hour_utc"),
        expected,
    )


def test_decode_reports_reason_for_invalid_messages(spark):
    message_rows = [
        message("{bad"),
        message(price(SpotPriceEUR=True)),
        message(production(CO2PerkWh="low")),
        message(price(), "other_topic"),
    ]
    reasons = [
        "Malformed payload",
        "SpotPriceEUR is not a number",
        "CO2PerkWh is not a number",
    ]
    assert_same_rows(
        decode(messages(spark, message_rows)).select("reason"), [(r,) for r in reasons]
    )
