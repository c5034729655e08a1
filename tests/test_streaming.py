"""Tests for multi-batch streaming jobs, covering restarts, crash recovery and replays."""

import json
import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest

from spotwatt import schemas
from spotwatt.feeds import TOPICS
from spotwatt.operators.offsets import consumer_lag
from spotwatt.queries import live
from spotwatt.queries import messages as message_queries
from spotwatt.sources.archive import Archive
from spotwatt.sources.records import RecordTable
from spotwatt.sources.topics import FolderBroker
from spotwatt.streaming import consumer, daily, monitors
from spotwatt.streaming.groups import GroupConsumer
from spotwatt.streaming.producer import Producer
from tests.builders import (
    SCHEMAS,
    ParquetStreamSource,
    at,
    commit,
    frame,
    message,
    price,
    production,
)
from tests.comparing import assert_matches_sql, assert_same_rows, rows, run_sql
from tests.failures import drop_last_log_entry, stopped_before_write


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetStreamSource(tmp_path / "inbox")


@pytest.fixture
def play_with_a_crash(spark, tmp_path, odd_archive):
    """Run a job over ``odd_archive`` in three batches, crashing and restarting in the second."""

    def run_job(job, crash_at: str, table: str = "topic_messages") -> None:
        source = ParquetStreamSource(tmp_path / "source", SCHEMAS[table])
        checkpoint = tmp_path / "checkpoint"
        first_file, *remaining_files = sorted(
            (odd_archive / f"{table}.parquet").iterdir()
        )
        source.deliver(*pq.read_table(first_file).to_pylist())
        job.run(source.stream(spark), checkpoint)
        for path in remaining_files:
            source.deliver(*pq.read_table(path).to_pylist())
        with stopped_before_write(crash_at):
            job.run(source.stream(spark), checkpoint)
        job.run(source.stream(spark), checkpoint)

    return run_job


@pytest.mark.parametrize(
    ("view_class", "crash_at", "statement"),
    [
        (daily.LiveDailyTable, "tallies", live.STREAM_DAILY_TABLE_SQL),
        (monitors.PriceBoard, "board", live.STREAM_LATEST_AREA_PRICES_SQL),
        (monitors.HourlyMatches, "matches", live.STREAM_HOURLY_MATCH_SQL),
        (monitors.FeedSilences, "silences", live.STREAM_FEED_SILENCES_SQL),
        (monitors.RejectRates, "rates", live.STREAM_REJECT_RATES_SQL),
    ],
    ids=["daily table", "price board", "hourly matches", "silences", "reject rates"],
)
def test_view_matches_sql_across_batches_and_crashes(
    spark, tmp_path, odd_archive, play_with_a_crash, view_class, crash_at, statement
):
    view = view_class(spark, tmp_path)
    play_with_a_crash(view, crash_at)
    assert_matches_sql(view.result(), statement, odd_archive)


def test_signals_recover_from_crash_between_writes(
    spark, tmp_path, odd_archive, play_with_a_crash
):
    view = daily.LiveSignals(spark, tmp_path, date(2022, 4, 30))
    play_with_a_crash(view, "signals", "market_records")
    assert_matches_sql(view.result(), live.STREAM_MARKET_SIGNALS_SQL, odd_archive)


@pytest.mark.parametrize(
    "unfinished_logs", [["commits"], ["commits", "_spark_metadata"]]
)
def test_consumer_writes_each_delivery_exactly_once(
    spark, tmp_path, odd_archive, unfinished_logs
):
    job = consumer.Consumer(RecordTable(spark, tmp_path / "records"))
    archive = Archive(spark, str(odd_archive))
    job.run(archive.message_stream(files_per_batch=1), tmp_path / "checkpoint")
    for log_name in unfinished_logs:
        drop_last_log_entry(next(tmp_path.glob(f"*/{log_name}")))
    job.run(archive.message_stream(files_per_batch=1), tmp_path / "checkpoint")

    records_df = job.records.read()
    n_rows = assert_matches_sql(
        records_df, message_queries.INGEST_MESSAGES_SQL, odd_archive
    )
    assert (
        len({uuid.UUID(event_id) for (event_id,) in rows(records_df, "event_id")})
        == n_rows
    )
    messages_df = archive.messages()
    messages_df = messages_df.where(messages_df.topic.isin(*TOPICS)).select(
        "offset_no", "payload"
    )
    rows_by_sink = [
        rows(df, *messages_df.columns) for df in (records_df, job.records.quarantine())
    ]
    assert_same_rows(messages_df, rows_by_sink[0] + rows_by_sink[1])


def test_consumer_rejects_table_written_with_different_checkpoint(
    spark, tmp_path, inbox
):
    job = consumer.Consumer(RecordTable(spark, tmp_path / "records"))
    inbox.deliver(message(price()))
    job.run(inbox.stream(spark), tmp_path / "checkpoint")
    with pytest.raises(ValueError, match="another checkpoint"):
        job.run(inbox.stream(spark), tmp_path / "new checkpoint")


def test_signals_update_incrementally_from_record_table(spark, tmp_path, inbox):
    job = consumer.Consumer(RecordTable(spark, tmp_path / "records"))
    view = daily.LiveSignals(spark, tmp_path / "view")

    def ingest_and_get_decisions(*payloads):
        inbox.deliver(*map(message, payloads))
        job.run(inbox.stream(spark), tmp_path / "checkpoint")
        return sorted(rows(view.catch_up(job.records.follow()), "area", "decision"))

    assert ingest_and_get_decisions(price(), production()) == [("DK1", "MONITOR")]
    high_price = price(PriceArea="DK2", SpotPriceEUR=900)
    low_output = production(PriceArea="DK2", Production_MWh=1)
    invalid = production(PriceArea="DK2", Production_MWh=9000, CO2PerkWh="low")
    assert ingest_and_get_decisions(high_price, low_output, invalid) == [
        ("DK1", "BUY"),
        ("DK2", "AVOID"),
    ]


def test_group_consumer_recovers_from_crash_with_zero_lag(
    spark, tmp_path, odd_archive, play_with_a_crash
):
    archive = Archive(spark, str(odd_archive))
    archive.commits().write.parquet(f"{tmp_path}/log")
    job = GroupConsumer(spark, tmp_path / "log", "record-loader", tmp_path)
    play_with_a_crash(job, "quarantine")
    receipts_df = job.receipts()
    assert_matches_sql(receipts_df, message_queries.RESUME_INGEST_SQL, odd_archive)
    assert_matches_sql(
        job.outcomes(), message_queries.COMMIT_GROUP_OFFSETS_SQL, odd_archive
    )
    for table, predicate in (
        (job.records, "readable"),
        (job.quarantine, "not readable"),
    ):
        assert_same_rows(
            table.read().select("offset_no"),
            rows(receipts_df.where(predicate), "offset_no"),
        )
    lag_df = consumer_lag(archive.messages(), job.commits()).where(
        "group_name = 'record-loader'"
    )
    assert set(rows(lag_df, "n_unread")) == {(0,)}

    n_commits = job.commits().count()
    new_job = GroupConsumer(
        spark, tmp_path / "log", "record-loader", tmp_path / "later"
    )
    new_job.run(archive.message_stream(), tmp_path / "later" / "checkpoint")
    assert new_job.receipts().isEmpty() and new_job.commits().count() == n_commits


def test_group_consumer_rewinds_stops_and_resumes(spark, tmp_path, inbox):
    commits = [
        commit("g", 9, "2022-05-01"),
        commit("g", 3, "2999-05-02"),
        commit("h", 0, "2022-05-03"),
    ]
    frame(spark, schemas.CONSUMER_OFFSETS, commits).write.parquet(f"{tmp_path}/log")
    for offsets in ([2, 8], [8, 4], [3]):
        inbox.deliver(
            *(message(price(SpotPriceEUR="?"), offset_no=offset) for offset in offsets)
        )
    inbox.deliver(message(None, partition_no=1, offset_no=0))

    initial_job = GroupConsumer(spark, tmp_path / "log", "g", tmp_path)
    initial_job.run_one_batch(inbox.stream(spark), tmp_path / "checkpoint")
    assert rows(initial_job.receipts(), "offset_no") == [(8,)]
    job = GroupConsumer(spark, tmp_path / "log", "g", tmp_path)
    job.run(inbox.stream(spark), tmp_path / "checkpoint")
    receipts_df = job.receipts().select("offset_no", "resumed_from", "readable")
    assert_same_rows(
        receipts_df, [(8, 3, True), (4, 3, True), (3, 3, True), (0, None, False)]
    )
    records_df = job.records.read().select("offset_no", "spot_price_eur")
    assert_same_rows(records_df, [(8, None), (4, None), (3, None)])
    expected_outcomes = [
        ("g", 0, 3, 9, 3, 0),
        ("g", 1, None, 1, 0, 1),
        ("h", 0, 0, 0, 0, 0),
    ]
    assert_same_rows(job.outcomes().drop("topic"), expected_outcomes)

    files_before = sorted(tmp_path.rglob("*.parquet"))
    job.run(inbox.stream(spark), tmp_path / "checkpoint")
    job.run_one_batch(inbox.stream(spark), tmp_path / "checkpoint")
    assert sorted(tmp_path.rglob("*.parquet")) == files_before


def test_single_file_backlog_can_be_partially_consumed(spark, tmp_path, data_dir):
    archive = Archive(spark, str(data_dir / "sf0.01"))
    archive.commits().write.parquet(f"{tmp_path}/log")
    job = GroupConsumer(spark, tmp_path / "log", "record-loader", tmp_path)
    job.run_one_batch(
        archive.message_stream_in_halves(f"{tmp_path}/halves"), tmp_path / "progress"
    )
    backlog_size = run_sql(
        message_queries.RESUME_INGEST_SQL, data_dir / "sf0.01"
    ).num_rows
    assert 0.4 * backlog_size < job.receipts().count() < 0.6 * backlog_size


def test_full_replay_is_idempotent(spark, tmp_path, odd_archive, play_with_a_crash):
    job = consumer.IdempotentConsumer(spark, tmp_path)
    play_with_a_crash(job, "quarantine")
    n_quarantined = job.quarantine.read().count()
    job.run(
        Archive(spark, str(odd_archive)).message_stream(), tmp_path / "new checkpoint"
    )
    assert_matches_sql(
        job.readings.read(), message_queries.STREAM_INGEST_ONCE_SQL, odd_archive
    )
    assert job.quarantine.read().count() == n_quarantined > 0


def test_producer_does_not_republish_responses(
    spark, tmp_path, odd_archive, play_with_a_crash
):
    job = Producer(spark, FolderBroker(str(tmp_path / "topics")), tmp_path / "ledger")
    play_with_a_crash(job, "ledger", "api_responses")
    ledger_df = job.ledger.read()
    assert_matches_sql(
        ledger_df.where("fault IS NULL"), live.STREAM_PUBLISH_FEEDS_SQL, odd_archive
    )
    n_lines = sum(
        path.read_bytes().count(b"\n") for path in tmp_path.glob("topics/*/*/*.txt")
    )
    assert n_lines == sum(n for (n,) in rows(ledger_df, "n_sent"))


def test_state_recovers_from_crash_after_write(spark, tmp_path, inbox):
    class FailingRejectRates(monitors.RejectRates):
        def store(self, batch_df, progress):
            super().store(batch_df, progress)
            raise RuntimeError("stopped for the test")

    inbox.deliver(message(price()))
    with pytest.raises(Exception, match="stopped for the test"):
        FailingRejectRates(spark, tmp_path).catch_up(inbox.stream(spark))
    inbox.deliver(message(None))
    rates_df = monitors.RejectRates(spark, tmp_path).catch_up(inbox.stream(spark))
    assert rows(rates_df, "n_messages", "n_rejected", "alert") == [(2, 1, True)] * 4


def test_reject_rates_drop_messages_older_than_watermark(spark, tmp_path, inbox):
    view = monitors.RejectRates(spark, tmp_path, slide="24 hours", forget_after="1 day")
    for day in (1, 9, 9, 1):
        inbox.deliver(message(price(), sent_at=f"2022-05-0{day} 12:00"))
    counts_df = view.catch_up(inbox.stream(spark)).select("window_start", "n_messages")
    assert_same_rows(counts_df, [(at("2022-05-01"), 1), (at("2022-05-09"), 2)])


def test_late_message_splits_or_removes_feed_gap(spark, tmp_path, inbox):
    view = monitors.FeedSilences(spark, tmp_path)

    def ingest_and_get_gaps(*timestamps):
        inbox.deliver(
            *(message(price(), sent_at=timestamp) for timestamp in timestamps)
        )
        return sorted(
            rows(view.catch_up(inbox.stream(spark)), "silent_from", "resumed_at")
        )

    first = at("2022-05-01")
    middle = at("2022-05-04")
    last = at("2022-05-08")
    assert ingest_and_get_gaps(first, last) == [(first, last)]
    assert ingest_and_get_gaps(middle) == [(first, middle), (middle, last)]
    assert ingest_and_get_gaps("2022-05-02 12:00") == [(middle, last)]


def test_closed_day_is_immutable_and_late_messages_go_to_late_table(
    spark, tmp_path, inbox
):
    view = daily.ClosedDays(spark, tmp_path)
    inbox.deliver(
        message(price(), sent_at="2022-04-30"),
        message(production(), sent_at="2022-05-02"),
    )
    assert view.catch_up(inbox.stream(spark)).isEmpty()

    inbox.deliver(
        message(production(), sent_at="2022-05-02 23:59:59"),
        message(production(), sent_at="2022-05-03", offset_no=-1),
        message(price(HourUTC="2022-05-04T00:00:00"), sent_at="2022-05-03"),
    )
    inbox.deliver(message(price(SpotPriceEUR=1), sent_at="2022-05-01", offset_no=-2))
    with stopped_before_write("open"):
        view.catch_up(inbox.stream(spark))
    assert rows(view.catch_up(inbox.stream(spark))) == [
        (date(2022, 5, 1), "DK1", 241, 200, 2, 1)
    ]
    assert_same_rows(view.late.read().select("offset_no"), [(-1,), (-2,)])
    assert rows(view.open.read(), "date") == [(date(2022, 5, 4),)]


def test_days_close_when_batch_contains_only_late_messages(spark, tmp_path, inbox):
    inbox.deliver(message(price()), message(production()))
    inbox.deliver(message(price(HourUTC="2022-05-02T00:00:00"), sent_at="2022-05-09"))
    inbox.deliver(message(price(SpotPriceEUR=1)))
    view = daily.ClosedDays(spark, tmp_path)
    assert rows(view.catch_up(inbox.stream(spark))) == [
        (date(2022, 5, 1), "DK1", 120.5, 200, 1, 1)
    ]
    assert view.open.read().isEmpty() and view.late.read().count() == 2


@pytest.mark.parametrize("view_class", [monitors.PriceBoard, monitors.HourlyMatches])
def test_single_message_rewrites_only_one_bucket(spark, tmp_path, inbox, view_class):
    view = view_class(spark, tmp_path)
    inbox.deliver(*(message(price(PriceArea=f"A{i}")) for i in range(100)))
    files_before = set(view.catch_up(inbox.stream(spark)).inputFiles())
    inbox.deliver(message(price(PriceArea="A7", SpotPriceEUR=1)))
    files_after = set(view.catch_up(inbox.stream(spark)).inputFiles())
    assert (
        len(files_before) == len(files_after) > 2
        and len(files_after - files_before) == 1
    )


def test_new_messages_do_not_rewrite_closed_gap_partitions(spark, tmp_path, inbox):
    view = monitors.FeedSilences(spark, tmp_path)
    inbox.deliver(*(message(price(), sent_at=f"2022-05-0{day}") for day in (1, 4, 7)))
    files_before = set(view.catch_up(inbox.stream(spark)).inputFiles())
    inbox.deliver(message(price(), sent_at="2022-05-08"))
    [replaced_file] = files_before - set(
        view.catch_up(inbox.stream(spark)).inputFiles()
    )
    assert "part=undated" in replaced_file


def test_running_consumer_ingests_new_messages_from_folder_broker(spark, tmp_path):
    broker = FolderBroker(str(tmp_path / "topics"))
    record_table = RecordTable(spark, tmp_path / "records")
    job = consumer.Consumer(record_table)
    query = job.start(
        broker.subscribe(spark), tmp_path / "checkpoint", every="100 milliseconds"
    )
    try:
        for i, payload in enumerate([price(), production()]):
            broker.publish(
                frame(spark, schemas.TOPIC_MESSAGES, [message(payload)]), f"d{i}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    stored_rows = rows(record_table.read().orderBy("source_topic"), "payload")
    assert [json.loads(payload) for (payload,) in stored_rows] == [
        production(),
        price(),
    ]
