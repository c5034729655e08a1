"""Tests for batch job output, idempotency and failure recovery."""

import json
from datetime import date
from decimal import Decimal
from functools import cache

import pytest

from spotwatt import schemas
from spotwatt.feeds import PRICE_DATASET, PRODUCTION_DATASET
from spotwatt.operators import daily
from spotwatt.plans import hourly, upkeep
from spotwatt.plans.end_to_end import run_signal_pipeline
from spotwatt.plans.fetch import inspect_range
from spotwatt.plans.publish import publish_feeds
from spotwatt.plans.validate import validate_messages
from spotwatt.queries import feeds
from spotwatt.sources.archive import Archive
from spotwatt.sources.records import RecordTable
from spotwatt.sources.tables import read_table
from spotwatt.sources.topics import FolderBroker
from tests import builders as make
from tests.builders import NAN, at, fact, price, production, record, response
from tests.comparing import assert_same_rows, rows
from tests.failures import (
    drop_last_log_entry,
    simulate_executor_loss,
    stopped_before_write,
)


def test_producer_accounts_for_every_response_and_record(spark, tmp_path, caplog):
    responses = [
        response([price(PriceArea="dk2"), price(SpotPriceEUR=-1), None], response_id=1),
        response([price()], response_id=2, http_status=500),
        # Synthetic truncated response body.
        response(response_id=3, body='{"records": [{"PriceArea": "DK1"}'),
        response([], response_id=4),
        response([production()], PRODUCTION_DATASET, response_id=5),
    ]
    broker = FolderBroker(str(tmp_path / "topics"))
    with caplog.at_level("INFO", "spotwatt"):
        for _ in range(2):
            result = publish_feeds(make.responses(spark, responses), broker, "r")
    topic_files = tmp_path.glob("topics/*_topic/*/*.txt")
    lines = [line for file in topic_files for line in file.read_text().splitlines()]
    assert sorted(map(json.loads, lines), key=len) == [
        price(PriceArea="DK2"),
        production(),
    ]
    assert sorted(rows(result.skipped(), "position", "drop_reason")) == [
        (1, "negative_price"),
        (2, "empty_record"),
    ]
    errors_df = result.faulty_answers().select("response_id", "fault")
    assert_same_rows(errors_df, [(2, "failed"), (3, "unreadable")])
    expected_counts = [
        (PRICE_DATASET, 3, 1, 2, 1, 1),
        (PRODUCTION_DATASET, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(
        [(name, *counts.values()) for name, counts in result.counts.items()],
        expected_counts,
    )
    assert "Elspotprices: 3 records fetched, 1 sent, 2 skipped" in caplog.text


@pytest.mark.parametrize("scale", ["sf0.1", None], ids=["ordinary", "odd"])
def test_payloads_match_source_responses(spark, data_dir, odd_archive, scale):
    archive_dir = str(data_dir / scale if scale else odd_archive)
    bodies = dict(rows(Archive(spark, archive_dir).responses(), "response_id", "body"))
    parse_records = cache(
        lambda response_id: json.loads(bodies[response_id])["records"]
    )
    source_records = {}
    for row in feeds.explode_responses(spark, archive_dir).toArrow().to_pylist():
        element = parse_records(row["response_id"])[row["position"]]
        source_record = element["fields"] if row["wrapped"] else element
        assert json.loads(row["payload"]) == source_record
        source_records[row["response_id"], row["position"]] = source_record

    published = rows(feeds.publish_feeds(spark, archive_dir).drop("topic"))
    assert 0 < len(published) < len(source_records)
    for response_id, position, area, hour, payload in published:
        normalized_fields = {"PriceArea": area} | (
            {} if hour is None else {"HourUTC": hour}
        )
        assert (
            json.loads(payload)
            == source_records[response_id, position] | normalized_fields
        )


def test_payloads_preserve_extreme_numeric_values(spark, tmp_path):
    numbers = (
        f'[1e999, -1.5E-999, {"9" * 43}, 0.{"1" * 60}, 12.5], "text": "1e999 \\" 2e999"'
    )
    raw_records = [
        f'{{"PriceArea": "{area}", "SpotPriceEUR": 1e999, "n": {numbers}}}'
        for area in "Ab"
    ]
    body = f'{{"total": 2e0, "records": [{raw_records[0]}, {{"fields": {raw_records[1]}}}]}}'
    archive_dir = str(make.write_archive(tmp_path, api_responses=[response(body=body)]))

    def collect_payloads(query):
        payload_rows = rows(query(spark, archive_dir).orderBy("position"), "payload")
        return [json.loads(payload, parse_float=Decimal) for (payload,) in payload_rows]

    first, second = (json.loads(text, parse_float=Decimal) for text in raw_records)
    assert collect_payloads(feeds.explode_responses) == [first, second]
    assert collect_payloads(feeds.publish_feeds) == [first, second | {"PriceArea": "B"}]


def test_inspect_range_reports_failed_requests(spark, tmp_path, caplog):
    hours = ["2022-04-30T23", "2022-05-01T00", "2022-05-01 23", "2022-05-02T00"]
    payloads = [price(HourUTC=f"{hour}:00:00") for hour in hours]
    responses = [response(payloads), response([price()], http_status=None)]
    date_range = (date(2022, 5, 1), date(2022, 5, 2))
    sample = inspect_range(
        make.responses(spark, responses), *date_range, 1, tmp_path / "failed"
    )
    failed_df = spark.read.json(f"{tmp_path}/failed")
    assert rows(failed_df, "response_id") == rows(sample.failed, "response_id")
    assert rows(sample.records, "position", "n_in_range") == [(2, 2)]
    assert rows(sample.failed, "response_id") == [(responses[1]["response_id"],)]
    assert "HTTP status None" in caplog.text


@pytest.mark.parametrize(
    "spelling", ["2022-05-01", r"2022\u002D05-01", r"2022-0\u0035-01"]
)
def test_inspect_range_matches_dates_with_unicode_escapes(spark, spelling):
    api_response = response([price(HourDK=None)])
    api_response["body"] = api_response["body"].replace("2022-05-01", spelling)
    for start in (date(2022, 5, 1), date(2020, 12, 30)):
        sample = inspect_range(
            make.responses(spark, [api_response]), start, date(2022, 5, 2)
        )
        assert rows(sample.records, "hour_utc") == [(at("2022-05-01"),)]


def test_validator_partitions_valid_and_rejected_messages(spark, tmp_path):
    valid_msg = make.message(price())
    invalid_msg = make.message("[]")
    validate_messages(
        make.messages(spark, [valid_msg, valid_msg, invalid_msg]), str(tmp_path / "out")
    )
    valid_df = spark.read.parquet(f"{tmp_path}/out/verdict=valid")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/verdict=rejected")
    ((event_id, payload),) = rows(valid_df, "event_id", "payload")
    assert json.loads(payload) == price(event_id=event_id)
    assert rows(rejected_df, "reason", "payload") == [("Malformed payload", "[]")]


def test_load_facts_appends_with_increasing_ids(spark, tmp_path):
    input_rows = [
        record("", "2022-05-01 01:00", eur=NAN),
        record("B", "2022-05-01 02:00"),
    ] * 2
    input_rows += [
        record("A", "2022-05-01 02:00"),
        record(None, "2022-05-01", event_id="no area"),
    ]
    paths = (tmp_path / "facts", tmp_path / "refused")
    table = hourly.get_fact_table(spark, paths[0])
    hourly.load_facts(make.records(spark, input_rows).repartition(3), *paths)
    first_load = rows(table.read(), "fact_id", "price_area", "created_at")
    assert [area for _, area, _ in first_load] == ["A", "B", "B", "", ""]

    hourly.load_facts(make.records(spark, input_rows), *paths)
    stored_rows = rows(
        table.read().orderBy("fact_id"), "fact_id", "price_area", "created_at"
    )
    assert [fact_id for fact_id, *_ in stored_rows] == list(range(1, 11))
    assert stored_rows[:5] == sorted(first_load) and all(
        created for *_, created in stored_rows
    )
    assert rows(read_table(spark, str(paths[1])), "event_id") == [("no area",)]


def test_fact_ids_are_stable_after_executor_loss(spark, tmp_path, odd_archive):
    shuffled_df = Archive(spark, str(odd_archive)).records().repartition(5).distinct()
    facts_df = hourly.load_facts(shuffled_df, tmp_path / "facts", tmp_path / "refused")
    assigned_ids = rows(facts_df, "fact_id", "event_id")
    simulate_executor_loss(spark)
    assert_same_rows(facts_df.select("fact_id", "event_id"), assigned_ids)
    stored_df = hourly.get_fact_table(spark, tmp_path / "facts").read()
    assert_same_rows(stored_df, rows(facts_df, *stored_df.columns))


@pytest.fixture
def stored_facts(spark, tmp_path):
    table = hourly.get_fact_table(spark, tmp_path / "facts")
    seed_rows = [
        fact(3, "A", "2022-05-01", eur=1),
        fact(9, "A", "2022-05-01", eur=2),
        fact(4, "B", "2022-05-02", eur=NAN),
        fact(5, "C", "2022-05-03", mwh=7),
        fact(6, "C", "2022-05-03", mwh=8),
    ]
    table.append(make.frame(spark, schemas.HOURLY_FACTS, seed_rows))
    return table


def test_upsert_deduplicates_facts_and_is_idempotent(spark, tmp_path, stored_facts):
    updates_df = make.records(
        spark,
        [
            record("A", "2022-05-01", eur=5),
            record("A", "2022-05-01", source_topic="elspot_topic"),
            record("B", "2022-05-02", eur=NAN),
            record("D", "2022-05-04", mwh=1),
        ],
    )
    unchanged_range = (date(2022, 5, 2), date(2022, 5, 3))
    unchanged_files = stored_facts.read_days(*unchanged_range).inputFiles()
    merged_df = hourly.upsert_facts(updates_df, stored_facts.path, tmp_path / "refused")
    actions = [action for (action,) in rows(merged_df.orderBy("price_area"), "action")]
    assert actions == ["updated", "unchanged", "kept", "inserted"]
    result_df = stored_facts.read()
    *existing, inserted = rows(
        result_df.orderBy("price_area"), "fact_id", "price_eur", "production_mwh"
    )
    assert_same_rows(existing, [(9, None, None), (4, NAN, None), (6, None, 8.0)])
    assert inserted[0] > 9
    assert stored_facts.read_days(*unchanged_range).inputFiles() == unchanged_files

    hourly.upsert_facts(updates_df, stored_facts.path, tmp_path / "refused")
    assert sorted(stored_facts.read().inputFiles()) == sorted(result_df.inputFiles())


def test_incremental_upsert_assigns_globally_unique_ids(spark, tmp_path, stored_facts):
    null_hour_row = record("D", None, stored="2022-05-02")
    updates_df = make.records(spark, [record("D", "2022-05-02", mwh=1), null_hour_row])
    merged_df = hourly.upsert_facts(
        updates_df, stored_facts.path, tmp_path / "bad", whole_table=False
    )
    assert_same_rows(
        merged_df.select("price_area", "action"), [("B", "kept"), ("D", "inserted")]
    )
    *existing_ids, new_id = sorted(
        fact_id for (fact_id,) in rows(stored_facts.read(), "fact_id")
    )
    assert existing_ids == [3, 4, 5, 6, 9] and new_id > 9


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path, stored_facts):
    original_rows = rows(stored_facts.read())
    updates_df = make.records(spark, [record("A", "2022-05-01", eur=5)])
    with stopped_before_write("facts"):
        hourly.upsert_facts(updates_df, stored_facts.path, tmp_path / "refused")
    assert_same_rows(stored_facts.read(), original_rows)


def test_history_round_trip_is_lossless(spark, tmp_path, odd_archive):
    records_df = Archive(spark, str(odd_archive)).records()
    stored_df = upkeep.store_history(records_df, tmp_path / "history")
    assert_same_rows(stored_df.select(records_df.columns), rows(records_df))


def test_deduplication_is_idempotent(spark, tmp_path, odd_archive):
    records_df = Archive(spark, str(odd_archive)).records()
    rejected_path = str(tmp_path / "refused")
    deduped_df = upkeep.store_current_records(
        records_df, tmp_path / "once", rejected_path
    )
    rerun_df = upkeep.store_current_records(
        deduped_df, tmp_path / "twice", rejected_path
    )
    assert_same_rows(
        rerun_df.select(records_df.columns), rows(deduped_df, *records_df.columns)
    )
    n_copies = sum(n for (n,) in rows(deduped_df, "n_copies"))
    assert n_copies + read_table(spark, rejected_path).count() == records_df.count()
    assert set(rows(deduped_df, "event_id", "payload")) < set(
        rows(records_df, "event_id", "payload")
    )


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path):
    def run_backfill(prices, start, end):
        payloads = [
            price(HourUTC=f"2022-05-0{day}T00:00:00", SpotPriceEUR=p)
            for day, p in prices
        ]
        responses_df = make.responses(spark, [response(payloads)])
        return upkeep.backfill(
            responses_df, date(2022, 5, start), date(2022, 5, end), tmp_path
        )

    run_backfill([(1, 10), (2, 20), (3, 30)], 1, 4)
    table = run_backfill([(1, 11), (2, 21), (2, 22), (4, 41)], 2, 4)
    expected = [(at("2022-05-01"), 10.0), (at("2022-05-02"), 22.0)]
    assert_same_rows(table.read().select("hour_utc", "amount"), expected)


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    initial_rows = [
        record("A", "2022-05-01", eur=1),
        record("A", "2022-05-02", eur=2, mwh=2),
    ]
    late_row = record("A", "2022-05-01", mwh=5, stored="2022-06-01")
    full_df = make.records(spark, [*initial_rows, late_row])
    table = upkeep.refresh_daily_aggregates(make.records(spark, initial_rows), tmp_path)
    unchanged_files = table.read_days(date(2022, 5, 2)).inputFiles()
    for _ in range(2):
        upkeep.refresh_daily_aggregates(full_df, tmp_path)
    assert table.read_days(date(2022, 5, 2)).inputFiles() == unchanged_files
    assert_same_rows(
        table.read(), rows(daily.compute_partial_aggregates(full_df, "hour_utc"))
    )


def test_refresh_includes_rows_at_high_water_mark(spark, tmp_path):
    tied_rows = [
        record("A", "2022-05-01", mwh=mwh, stored="2022-05-02") for mwh in (2, 5)
    ]
    upkeep.refresh_daily_aggregates(make.records(spark, tied_rows[:1]), tmp_path)
    refreshed_df = upkeep.refresh_daily_aggregates(
        make.records(spark, tied_rows), tmp_path
    ).read()
    assert rows(refreshed_df, "production_sum") == [(7,)]
    rerun_df = upkeep.refresh_daily_aggregates(
        make.records(spark, tied_rows), tmp_path
    ).read()
    assert rerun_df.inputFiles() == refreshed_df.inputFiles()


def test_resumed_signal_pipeline_counts_records_exactly_once(spark, tmp_path):
    prices = [
        price(SpotPriceEUR=10),
        price(PriceArea=" dk2", SpotPriceEUR=30),
        price(HourUTC=1),
    ]
    production_rows = [production(), production(PriceArea="DK2", Production_MWh="1")]
    production_rows.append(production(CO2PerkWh="?"))
    responses_df = make.responses(
        spark, [response(prices), response(production_rows, PRODUCTION_DATASET)]
    )
    with stopped_before_write("run"):
        run_signal_pipeline(responses_df, tmp_path, "run", date(2022, 5, 1))
    run_signal_pipeline(responses_df, tmp_path, "run", date(2022, 5, 1))
    drop_last_log_entry(tmp_path / "checkpoint" / "commits")
    signals_df = run_signal_pipeline(responses_df, tmp_path, "run", date(2022, 5, 1))
    assert_same_rows(
        signals_df, [("DK1", 1, 10.0, 120.5, "BUY"), ("DK2", 1, 30.0, 1.0, "AVOID")]
    )
    assert RecordTable(spark, tmp_path / "records").quarantine().count() == 1
