"""End-to-end tests that chain CLI commands into typical workflows."""

import json
import shlex
import shutil
from datetime import date

import pytest

from spotwatt import cli
from spotwatt.feeds import DATASETS
from spotwatt.queries import feeds, live, messages, report
from spotwatt.sources.tables import read_table
from tests.builders import price, production, record, write_archive
from tests.comparing import assert_matches_sql, rows


@pytest.fixture
def archive(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture
def run(spark, tmp_path, archive):
    def run_command(line: str) -> None:
        args = cli.build_parser().parse_args(
            shlex.split(line.format(out=tmp_path, data=archive))
        )
        args.command(spark, args)

    return run_command


def test_publish_consume_load_and_report(spark, tmp_path, archive, run):
    broker_args = "--broker {out}/topics --topics made,priced"
    run(
        "publish --answers {data}/api_responses.parquet --dead-letters bad --run one "
        + broker_args
    )
    run("consume --records {out}/records --checkpoint {out}/progress " + broker_args)
    run(
        "upsert-hourly --records {out}/records --facts {out}/facts --refused {out}/refused"
    )
    run(
        "report --records {out}/records --output {out}/report --as-of 2022-04-30 --clock hour_utc"
    )
    assert {path.name for path in (tmp_path / "topics").iterdir()} == {
        "made",
        "priced",
        "bad",
    }
    assert read_table(spark, f"{tmp_path}/facts").count() > 0
    decisions_sql = f"SELECT area, decision FROM ({feeds.FEEDS_TO_SIGNALS_SQL})"
    assert assert_matches_sql(
        read_table(spark, f"{tmp_path}/report/signals"), decisions_sql, archive
    )


def test_each_producer_run_publishes_only_its_own_responses(tmp_path, run):
    # Stub the API with local files containing synthetic responses.
    for dataset, payload in zip(DATASETS, (production(), price())):
        (tmp_path / f"{dataset}?limit=10").write_text(
            json.dumps({"records": [payload, {}]})
        )
    path_args = "--base-url file://{out} --answers {out}/answers --broker {out}/topics"
    for run_id in ("first", "second"):
        run(f"produce {path_args} --run {run_id}")
    topic_files = tmp_path.glob("topics/*_topic/*/*.txt")
    published = [line for file in topic_files for line in file.read_text().splitlines()]
    assert (
        sorted(map(json.loads, published), key=len)
        == [price()] * 2 + [production()] * 2
    )


def test_rejected_records_can_be_repaired_and_loaded(spark, tmp_path, archive, run):
    load_command = "load-hourly --facts {out}/facts"
    run(
        load_command
        + " --records {data}/market_records.parquet --refused {out}/refused"
    )
    run(
        load_command
        + " --records {out}/refused --refused {out}/hopeless --restore-hours"
    )
    n_facts, n_rejected, n_unrecoverable = (
        read_table(spark, f"{tmp_path}/{name}").count()
        for name in ("facts", "refused", "hopeless")
    )
    assert n_unrecoverable < n_rejected
    assert (
        n_facts + n_unrecoverable
        == read_table(spark, f"{archive}/market_records.parquet").count()
    )


def test_streams_from_an_archive(spark, tmp_path, archive, run):
    io_args = "--messages {data}/topic_messages.parquet --output {out}"
    run(f"watch --view price-board {io_args}")
    (tmp_path / "log").mkdir()
    shutil.copyfile(
        archive / "consumer_offsets.parquet", tmp_path / "log" / "earlier.parquet"
    )
    run(
        "resume --checkpoint {out}/progress --group record-loader --commits {out}/log "
        + io_args
    )
    board_df, records_df = (
        read_table(spark, f"{tmp_path}/{name}") for name in ("board", "records")
    )
    assert assert_matches_sql(board_df, live.STREAM_LATEST_AREA_PRICES_SQL, archive)
    readable_sql = f"SELECT partition_no, offset_no FROM ({messages.RESUME_INGEST_SQL}) WHERE readable"
    assert assert_matches_sql(records_df, readable_sql, archive)


def test_consume_and_reprocess_support_legacy_schema(spark, tmp_path, archive, run):
    legacy_df = read_table(spark, f"{archive}/market_records.parquet").drop("hour_utc")
    legacy_df.withColumnRenamed("ingested_at", "timestamp").write.parquet(
        f"{tmp_path}/older"
    )
    table_args = "--records {out}/older --columns ingested_at=timestamp,hour_utc="
    source_args = "--messages {data}/topic_messages.parquet --checkpoint {out}/progress"
    run(
        f"consume {table_args} {source_args} --quarantine {{out}}/unfit --keep-send-time"
    )
    run(
        f"reprocess {table_args} --output {{out}}/newer --add local:HourDK:elspot_topic:string"
    )
    rebuilt_df = read_table(spark, f"{tmp_path}/newer")
    assert (
        rebuilt_df.count() > legacy_df.count()
        and rebuilt_df.dropna(subset=["hour_utc", "local"]).count() > 0
    )


def test_query_reads_options_from_environment(
    spark, tmp_path, archive, run, monkeypatch
):
    monkeypatch.setenv("SPOTWATT_ARCHIVE", str(archive))
    monkeypatch.setenv("SPOTWATT_OUTPUT", str(tmp_path / "overruled"))
    run("query --name latest_prices --output {out}/result")
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert assert_matches_sql(result_df, report.LATEST_PRICES_SQL, archive) == 20


def test_query_accepts_parameters(spark, tmp_path, run):
    days = ("2030-01-01", "2030-03-01")
    write_archive(
        tmp_path,
        market_records=[record(a, d, eur=1, mwh=2) for a in "AB" for d in days],
    )
    parameters = "--set area=B --set as_of=2030-04-01"
    run("query --name area_series --archive {out} --output {out}/result " + parameters)
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [(date(2030, 3, 1), 1, 2)]


@pytest.mark.parametrize(
    "line",
    [
        "fetch --base-url http://market.test --answers {out} --start 2022-05-01",
        "watch --view silences --output {out}",
        "consume --records jdbc:none --checkpoint {out} --broker {out}",
        "resume --commits {data} --group g --output {out} --checkpoint {out} --broker {out}",
        "validate --messages {data} --output {out} --topics only_one",
        "query --name latest_prices --archive {data} --set area=A",
        "query --name latest_prices --archive {data} --set limit=many",
        "query --name unknown --archive {data}",
    ],
)
def test_invalid_arguments_are_rejected(run, line):
    with pytest.raises((SystemExit, cli.UsageError)):
        run(line)
