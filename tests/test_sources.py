"""Tests for table storage, message brokers, JDBC, the HTTP client and shared scratch storage."""

import io
import json
from collections import Counter
from datetime import date, timedelta
from email.message import Message
from pathlib import Path
from types import SimpleNamespace
from urllib.error import URLError
from urllib.parse import parse_qs, urlsplit
from urllib.request import HTTPHandler
from urllib.response import addinfourl

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spotwatt import schemas
from spotwatt.feeds import TOPICS, Topics
from spotwatt.plans.fetch import FetchError, fetch_feeds
from spotwatt.plans.report import MarketReport
from spotwatt.sources import archive, service
from spotwatt.sources.batches import BatchFolder
from spotwatt.sources.database import DatabaseTable
from spotwatt.sources.existing import ExistingTable, ParquetFolder
from spotwatt.sources.layout import TableLayout
from spotwatt.sources.scratch import create_scratch_folder, get_shared_folder
from spotwatt.sources.tables import (
    InputProgress,
    Table,
    read_table,
    list_unreferenced_folders,
)
from spotwatt.sources.topics import FolderBroker, KafkaBroker, from_kafka, to_kafka
from spotwatt.streaming.consumer import TableConsumer
from tests.builders import (
    ParquetStreamSource,
    at,
    frame,
    message,
    messages,
    price,
    production,
    record,
    records,
)
from tests.comparing import assert_same_rows, rows
from tests.failures import drop_last_log_entry, stopped_before_write

AMOUNTS_LAYOUT = TableLayout("on date, amount bigint", by_day_of="on")
LEGACY_COLUMN_NAMES = {"ingested_at": "timestamp", "source_topic": "source"}
MAY_1, MAY_2, MAY_3 = (date(2022, 5, day) for day in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    amounts_table = Table(spark, tmp_path / "table", AMOUNTS_LAYOUT)
    amounts_table.append(
        frame(spark, AMOUNTS_LAYOUT.schema, [(MAY_1, 1), (MAY_2, 2), (None, 3)])
    )
    return amounts_table


def make_amounts_df(table, *values):
    return frame(table.spark, AMOUNTS_LAYOUT.schema, values)


def add_up(stored, changes):
    return stored.union(changes).groupBy("on").agg(F.sum("amount").alias("amount"))


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    empty_df = Table(spark, tmp_path / "new", AMOUNTS_LAYOUT).read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("on", "date"), ("amount", "bigint")],
        0,
    )


def test_read_days_prunes_partitions(table):
    range_df = table.read_days(MAY_2, MAY_3)
    assert rows(range_df) == rows(table.read_days(MAY_2)) == [(MAY_2, 2)]
    assert all("part=2022-05-02" in path for path in range_df.inputFiles())


def test_merge_is_idempotent_per_input_position(table):
    for progress in (
        InputProgress("a", 0),
        InputProgress("a", 0),
        InputProgress("b", 0),
        InputProgress("a", 1),
    ):
        table.merge(make_amounts_df(table, (MAY_1, 10), (None, 10)), add_up, progress)
    assert_same_rows(table.read(), [(MAY_1, 31), (MAY_2, 2), (None, 33)])


def test_merge_preserves_other_partitions_and_earlier_snapshots(table):
    snapshot_df = table.read()
    untouched_files = table.read_days(MAY_2).inputFiles()
    table.merge(make_amounts_df(table, (MAY_1, 10)), add_up)
    assert table.read_days(MAY_2).inputFiles() == untouched_files
    assert_same_rows(snapshot_df, [(MAY_1, 1), (MAY_2, 2), (None, 3)])
    (unreferenced_dir,) = list_unreferenced_folders(table.spark, table.path)
    assert (
        unreferenced_dir.endswith("part=2022-05-01") and Path(unreferenced_dir).exists()
    )


def test_repeated_merges_bound_disk_usage_and_preserve_other_writers_files(table):
    existing_paths = set(Path(table.path).rglob("*"))
    zero_retention_table = Table(
        table.spark, table.path, AMOUNTS_LAYOUT, retention=timedelta(0)
    )
    entry_counts = set()
    for position in range(8):
        zero_retention_table.merge(
            make_amounts_df(table, (MAY_1, 10)), add_up, InputProgress("a", position)
        )
        entry_counts.add(len(list(Path(table.path).rglob("*"))))
    assert len(entry_counts) == 1 and all(path.exists() for path in existing_paths)
    assert_same_rows(table.read(), [(MAY_1, 81), (MAY_2, 2), (None, 3)])


def test_batch_interrupted_between_partitions_is_written_exactly_once(
    spark, tmp_path, table
):
    batch_folder = BatchFolder(spark, tmp_path / "batches", AMOUNTS_LAYOUT)
    assert batch_folder.read().isEmpty()
    batch_folder.append(make_amounts_df(table, (MAY_2, 20)), "first")
    with stopped_before_write("part=2022-05-02"):
        batch_folder.append(table.read(), "second")
    for _ in range(2):
        batch_folder.append(table.read(), "second")
    assert_same_rows(
        batch_folder.read(), [(MAY_1, 1), (MAY_2, 2), (MAY_2, 20), (None, 3)]
    )
    assert rows(
        batch_folder.read_days_of(make_amounts_df(table, (MAY_1, 0), (MAY_3, 0)))
    ) == [(MAY_1, 1)]
    assert spark.read.parquet(str(batch_folder.path)).count() == 4


def test_backlog_is_read_in_bounded_micro_batches_by_default(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "BATCH_BYTES_PER_CORE", 1)
    source = ParquetStreamSource(tmp_path / "inbox")
    batch_sizes = []
    for n_messages in (1, 2, 3):
        source.deliver(*[message(price())] * n_messages)
    stream_df = archive.stream_parquet(
        spark, str(source.folder), schemas.TOPIC_MESSAGES
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert batch_sizes == [1, 2, 3]
    assert int(KafkaBroker("host:1").reader_options()["maxOffsetsPerTrigger"]) > 0


def test_replace_parts_can_clear_partitions_and_rejects_rows_outside_them(table):
    table.replace_parts(make_amounts_df(table, (MAY_3, 4)), [MAY_2, MAY_3])
    with pytest.raises(ValueError, match="2022-05-01"):
        table.replace_parts(make_amounts_df(table, (MAY_1, 9)), [MAY_3])
    assert_same_rows(table.read(), [(MAY_1, 1), (MAY_3, 4), (None, 3)])


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "amount", F.raise_error(F.col("amount").cast("string"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert read_table(table.spark, table.path).count() == 3


def test_merge_fails_on_concurrent_write(table):
    def sum_after_concurrent_append(stored, changes):
        table.append(make_amounts_df(table, (MAY_1, 100)))
        return add_up(stored, changes)

    with pytest.raises(FileExistsError):
        table.merge(make_amounts_df(table, (MAY_1, 10)), sum_after_concurrent_append)
    assert_same_rows(table.read_days(MAY_1, MAY_2), [(MAY_1, 1), (MAY_1, 100)])


def test_read_fails_on_schema_mismatch(table):
    with pytest.raises(ValueError, match="other columns"):
        Table(table.spark, table.path, TableLayout("name string")).read()


def test_resolves_latest_version_after_many_commits(table):
    for position in range(11):
        table.replace_parts(make_amounts_df(table), [], InputProgress("a", position))
        assert table.position("a") == position


def test_folder_broker_publishes_json_lines_once_per_delivery_id(spark, tmp_path):
    payloads = [
        json.dumps(payload, ensure_ascii=False)
        for payload in (price(Ø="æ"), production())
    ]
    messages_df = messages(
        spark, [message(payloads[0]), message(payloads[1], TOPICS.production)]
    )
    for delivery_id in ("first", "first", "second"):
        FolderBroker(str(tmp_path)).publish(messages_df, delivery_id)
    lines_by_topic = {
        topic.name: [
            line for f in topic.glob("*/*.txt") for line in f.read_text().splitlines()
        ]
        for topic in tmp_path.iterdir()
    }
    assert lines_by_topic == {
        TOPICS.price: [payloads[0]] * 2,
        TOPICS.production: [payloads[1]] * 2,
    }


def test_kafka_rows_round_trip(spark):
    sent_df = messages(spark, [message('{"Ø": "æ"}'), message(None)])
    kafka_metadata = {"partition": F.lit(3), "offset": F.lit(7).cast("long")}
    kafka_df = to_kafka(sent_df).withColumns(
        {**kafka_metadata, "timestamp": F.lit(at("2022-05-01"))}
    )
    received_df = from_kafka(kafka_df)
    assert to_kafka(sent_df).dtypes == [("topic", "string"), ("value", "binary")]
    assert received_df.dtypes == sent_df.dtypes
    assert rows(received_df, "topic", "payload") == rows(sent_df, "topic", "payload")


def test_kafka_subscription_starts_at_earliest_offset():
    assert KafkaBroker("host:1", 500).reader_options(Topics("a", "b")) == {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_consumer_writes_to_jdbc_table(spark, tmp_path):
    # Derby runs embedded in the driver JVM and does not open a port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    jdbc_table = DatabaseTable(
        spark, "jdbc:derby:memory:market;create=true", "records", "timestamp", 2
    )
    table = ExistingTable(jdbc_table, {**LEGACY_COLUMN_NAMES, "hour_utc": None})
    source = ParquetStreamSource(tmp_path / "inbox")
    source.deliver(message(price()), message(production()))
    source.deliver(message(price(SpotPriceEUR=1)), message(None))
    consumer = TableConsumer(spark, table, tmp_path / "quarantine")
    consumer.run(source.stream(spark), tmp_path / "checkpoint")
    assert jdbc_table.read().columns[:3] == ["event_id", "timestamp", "source"]
    stored_df = table.read()
    expected = [(200.0, None), (None, 120.5), (1.0, None)]
    assert_same_rows(stored_df.select("spot_price_eur", "production_mwh"), expected)
    assert stored_df.rdd.getNumPartitions() == 2
    assert rows(consumer.quarantine.read(), "reason") == [("Malformed payload",)]


def test_consumer_and_report_support_parquet_with_legacy_column_names(spark, tmp_path):
    legacy_df = records(
        spark, [record("DK1", "2022-05-01", mwh=7, event_id="old")]
    ).drop("hour_utc")
    legacy_df.withColumnsRenamed(LEGACY_COLUMN_NAMES).withColumn(
        "note", F.lit(1)
    ).write.parquet(f"{tmp_path}/t")
    parquet_folder = ParquetFolder(spark, f"{tmp_path}/t")
    original_df = parquet_folder.read()
    table = ExistingTable(parquet_folder, {**LEGACY_COLUMN_NAMES, "hour_utc": None})
    source = ParquetStreamSource(tmp_path / "inbox")
    source.deliver(
        message(price()), message(production()), message(price(SpotPriceEUR=True))
    )
    consumer = TableConsumer(spark, table, tmp_path / "quarantine", keep_send_time=True)
    consumer.run(source.stream(spark), tmp_path / "checkpoint")
    drop_last_log_entry(tmp_path / "checkpoint" / "commits")
    consumer.run(source.stream(spark), tmp_path / "checkpoint")

    assert (
        spark.read.parquet(parquet_folder.path, mergeSchema=True).schema
        == original_df.schema
    )
    assert rows(parquet_folder.read().where("event_id = 'old'")) == rows(original_df)
    assert rows(consumer.quarantine.read(), "reason") == [
        ("SpotPriceEUR is not a number",)
    ]
    with MarketReport(table.read(), MAY_1) as report:
        assert rows(report.tables()["daily"]) == [(MAY_1, "DK1", 127.5, 200)]
    with pytest.raises(ValueError, match="has no column hour_utc"):
        ExistingTable(parquet_folder, LEGACY_COLUMN_NAMES).append(
            table.read(), "another"
        )


def make_mock_client(*statuses, total=3, tells_total=True, most=1000):
    """Build a client whose mock handler echoes the URL and returns `statuses` in order per URL."""
    request_counts = Counter()

    class MockHTTPHandler(HTTPHandler):
        def http_open(self, request):
            url = request.full_url
            status = statuses[min(request_counts[url], len(statuses) - 1)]
            request_counts[url] += 1
            if status is None:
                raise URLError("no answer")
            limit = int(parse_qs(urlsplit(url).query)["limit"][0])
            payload = {"url": url, "records": [{}] * min(limit, total, most)}
            body = json.dumps(payload | ({"total": total} if tells_total else {}))
            response = addinfourl(io.BytesIO(body.encode()), Message(), url, status)
            response.msg = "scripted"
            return response

    return service.ServiceClient(
        connections=2, pause_seconds=0, handlers=[MockHTTPHandler()]
    )


def test_fetch_saves_one_response_per_date_range(spark, tmp_path):
    range_requests_df = service.build_range_requests(
        spark, MAY_1, date(2022, 5, 4), 5, 2, ["Elspotprices"]
    )
    for requests_df in (range_requests_df, service.build_latest_requests(spark)):
        client = make_mock_client(503, None, 200)
        fetch_feeds(requests_df, "http://market.test/data/", str(tmp_path), client)
    responses_df = spark.read.parquet(str(tmp_path))
    assert sorted(rows(responses_df, "response_id")) == [(1,), (2,), (3,), (4,)]
    assert sorted(
        json.loads(body)["url"] for (body,) in rows(responses_df, "body")
    ) == [
        "http://market.test/data/DeclarationProduction?limit=10",
        "http://market.test/data/Elspotprices?limit=10",
        "http://market.test/data/Elspotprices?limit=5&start=2022-05-01&end=2022-05-03",
        "http://market.test/data/Elspotprices?limit=5&start=2022-05-03&end=2022-05-04",
    ]


@pytest.mark.parametrize(
    ("tells_total", "limits"), [(True, [10, 25]), (False, [10, 20, 40])]
)
def test_truncated_range_is_refetched_until_complete(
    spark, tmp_path, tells_total, limits
):
    requests_df = service.build_range_requests(
        spark, MAY_1, MAY_2, 10, datasets=["Elspotprices"]
    )
    client = make_mock_client(200, total=25, tells_total=tells_total)
    [(body,)] = rows(
        fetch_feeds(requests_df, "http://market.test", str(tmp_path), client), "body"
    )
    assert len(json.loads(body)["records"]) == 25
    assert sorted(rows(spark.read.parquet(str(tmp_path)), "row_limit")) == [
        (n,) for n in limits
    ]


def test_fetch_fails_if_range_remains_incomplete(spark, tmp_path):
    requests_df = service.build_range_requests(spark, MAY_1, MAY_2, 10)
    client = make_mock_client(200, total=500, most=1)
    with pytest.raises(FetchError, match="2 ranges were not answered in full"):
        fetch_feeds(requests_df, "http://market.test", str(tmp_path), client)


@pytest.mark.parametrize("statuses", [(404, 200), (500, 500, 500, 200), (None,)])
def test_fetch_fails_on_http_errors_but_saves_responses(spark, tmp_path, statuses):
    requests_df = service.build_latest_requests(spark)
    client = make_mock_client(*statuses)
    with pytest.raises(FetchError, match="2 requests failed"):
        fetch_feeds(requests_df, "http://market.test", str(tmp_path), client)
    assert rows(spark.read.parquet(str(tmp_path)), "http_status") == [statuses[:1]] * 2


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_dir = create_scratch_folder(spark, "test")
    second_dir = create_scratch_folder(spark, "test")
    assert first_dir != second_dir and first_dir.startswith(get_shared_folder(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_defaults_to_temporary_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    mock_spark = SimpleNamespace(
        sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert (
        [get_shared_folder(mock_spark)]
        == checkpoint_dirs
        == [f"file:{path}" for path in tmp_path.iterdir()]
    )
