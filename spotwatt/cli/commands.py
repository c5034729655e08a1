"""CLI subcommands. Each is a thin wrapper that maps its options to one job's arguments."""

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spotwatt import schemas
from spotwatt.cli import options
from spotwatt.cli.options import KAFKA_SCHEME, VIEWS, UsageError
from spotwatt.operators import repairs
from spotwatt.plans import end_to_end, hourly, upkeep
from spotwatt.plans.fetch import fetch_feeds, inspect_range
from spotwatt.plans.publish import publish_feeds
from spotwatt.plans.report import MarketReport
from spotwatt.plans.validate import validate_messages
from spotwatt.queries import catalog
from spotwatt.sources.archive import stream_parquet
from spotwatt.sources.records import RecordTable
from spotwatt.sources.tables import read_table, list_unreferenced_folders
from spotwatt.streaming import consumer, daily, groups
from spotwatt.streaming.producer import Producer

Command = Callable[[SparkSession, Namespace], None]


class CommandSpec(NamedTuple):
    """A command handler and the names of its required and optional ``OPTIONS``."""

    function: Command
    required: list[str]
    optional: list[str]


COMMAND_SPECS: list[CommandSpec] = []


def command(required: str, optional: str = "") -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand with the given space-separated options."""

    def register(handler: Command) -> Command:
        COMMAND_SPECS.append(CommandSpec(handler, required.split(), optional.split()))
        return handler

    return register


@command("base-url answers", "limit start end")
def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the latest records or a date range from both datasets and save the API responses."""
    fetch_feeds(options.requests(spark, args), args.base_url, args.answers)


@command(
    "base-url answers broker run",
    "limit start end topics keep-negative-prices dead-letters",
)
def produce(spark: SparkSession, args: Namespace) -> None:
    """Fetch both datasets, publish the cleaned records from this fetch only, and exit."""
    _publish(
        fetch_feeds(options.requests(spark, args), args.base_url, args.answers), args
    )


@command("base-url answers")
def refetch(spark: SparkSession, args: Namespace) -> None:
    """Retry the date ranges with failed or truncated API responses."""
    requests_df = repairs.build_refetch_requests(read_table(spark, args.answers))
    fetch_feeds(requests_df, args.base_url, args.answers)


@command("answers start end", "limit output")
def inspect(spark: SparkSession, args: Namespace) -> None:
    """Show the latest saved records in a date range and write failed requests to --output."""
    responses_df = read_table(spark, args.answers)
    for df in inspect_range(
        responses_df, args.start, args.end, args.limit, args.output
    ):
        df.show(max(2 * args.limit, 20), truncate=False)


@command("answers broker run", "topics keep-negative-prices dead-letters")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Clean and publish the records from all saved API responses, and exit once delivered."""
    _publish(read_table(spark, args.answers), args)


@command(
    "answers broker output checkpoint", "topics keep-negative-prices every batch-size"
)
def keep_publishing(spark: SparkSession, args: Namespace) -> None:
    """Publish records from API responses as they arrive and track them in a ledger."""
    broker = options.broker(args)
    producer = Producer(
        spark, broker, args.output, args.topics, args.keep_negative_prices
    )
    responses_df = stream_parquet(
        spark, args.answers, schemas.API_RESPONSES, args.batch_size
    )
    producer.run(responses_df, args.checkpoint, args.every)


@command(
    "records checkpoint",
    "broker messages topics every batch-size columns jdbc-table quarantine keep-send-time",
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Stream both topics into the record table and quarantine malformed messages."""
    table = options.resolve_existing_table(spark, args)
    if bool(table) != (args.quarantine is not None) or (
        args.keep_send_time and not table
    ):
        raise UsageError(
            "--quarantine and --keep-send-time go with a database or with --columns"
        )
    if table:
        consumer_args = (args.quarantine, args.topics, args.keep_send_time)
        job = consumer.TableConsumer(spark, table, *consumer_args)
    else:
        job = consumer.Consumer(RecordTable(spark, args.records), args.topics)
    job.run(options.messages(spark, args), args.checkpoint, args.every)


@command("output checkpoint", "broker messages topics every batch-size")
def consume_once(spark: SparkSession, args: Namespace) -> None:
    """Validate messages and store readings idempotently, so replays create no duplicates."""
    job = consumer.IdempotentConsumer(spark, args.output, args.topics)
    job.run(options.messages(spark, args), args.checkpoint, args.every)


@command("commits group output checkpoint", "broker messages topics every batch-size")
def resume(spark: SparkSession, args: Namespace) -> None:
    """Resume from a stopped consumer group's committed offsets and commit new ones."""
    if args.broker is not None and not args.broker.startswith(KAFKA_SCHEME):
        raise UsageError("a folder of topics has no offsets to resume from")
    job = groups.GroupConsumer(
        spark, args.commits, args.group, args.output, args.topics
    )
    job.run(options.messages(spark, args), args.checkpoint, args.every)


@command("messages output", "topics")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Write valid messages with a stable id and rejected messages with a rejection reason."""
    validate_messages(read_table(spark, args.messages), args.output, args.topics)


@command("view output", "broker messages topics every batch-size")
def watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view over both topics."""
    view = VIEWS[args.view](spark, args.output, args.topics)
    view.run(options.messages(spark, args), view.checkpoint, args.every)


@command("records output", "as-of every batch-size")
def watch_signals(spark: SparkSession, args: Namespace) -> None:
    """Update the market signals as rows are appended to the record table."""
    view = daily.LiveSignals(spark, args.output, args.as_of)
    view.run(
        RecordTable(spark, args.records).follow(args.batch_size),
        view.checkpoint,
        args.every,
    )


@command("records facts refused", "start end restore-hours columns jdbc-table")
def load_hourly(spark: SparkSession, args: Namespace) -> None:
    """Append records to the hourly fact table, optionally filtered by ingestion date range."""
    hourly.load_facts(options.records(spark, args), args.facts, args.refused)


@command(
    "records facts refused",
    "start end touched-days-only restore-hours columns jdbc-table",
)
def upsert_hourly(spark: SparkSession, args: Namespace) -> None:
    """Upsert records into the hourly fact table, keeping one row per reading."""
    records_df = options.records(spark, args)
    hourly.upsert_facts(
        records_df, args.facts, args.refused, whole_table=not args.touched_days_only
    )


@command("records output", "restore-hours columns jdbc-table")
def store_history(spark: SparkSession, args: Namespace) -> None:
    """Copy records into a history table partitioned by ingestion date."""
    upkeep.store_history(options.records(spark, args), args.output)


@command("records output refused", "restore-hours columns jdbc-table")
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write the latest record for each reading to a new table."""
    upkeep.store_current_records(
        options.records(spark, args), args.output, args.refused
    )


@command("records output", "add topics columns jdbc-table")
def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Rebuild records from their payloads into a new table, cleaned and with additional columns."""
    records_df = options.records(spark, args)
    upkeep.store_reprocessed_records(
        records_df, args.output, args.add or (), args.topics
    )


@command("answers start end output", "topics")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of delivery dates from saved API responses, overwriting those dates."""
    upkeep.backfill(
        read_table(spark, args.answers), args.start, args.end, args.output, args.topics
    )


@command("records output", "restore-hours columns jdbc-table")
def refresh_daily(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored daily aggregates with new and late-arriving records."""
    upkeep.refresh_daily_aggregates(options.records(spark, args), args.output)


@command("records output", "as-of clock headings columns jdbc-table")
def report(spark: SparkSession, args: Namespace) -> None:
    """Write all market report tables to a new directory."""
    with MarketReport(
        options.records(spark, args), args.as_of, args.clock
    ) as market_report:
        market_report.write(args.output, args.headings)


@command("answers output run", "as-of topics")
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the producer, consumer and report in sequence and show the signals."""
    responses_df = read_table(spark, args.answers)
    signals_df = end_to_end.run_signal_pipeline(
        responses_df, args.output, args.run, args.as_of, args.topics
    )
    signals_df.orderBy("area").show(truncate=False)


@command("name archive", "set output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result as Parquet or show its first rows."""
    query_fn = catalog()[args.name]
    result_df = query_fn(
        spark, args.archive, **options.parse_query_arguments(query_fn, args.set or ())
    )
    if args.output is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(args.output)


@command("table")
def list_retired(spark: SparkSession, args: Namespace) -> None:
    """List the directories that a table no longer references, without deleting them."""
    for folder in list_unreferenced_folders(spark, args.table):
        print(folder)


def _publish(responses_df: DataFrame, args: Namespace) -> None:
    publish_args = (args.topics, args.keep_negative_prices, args.dead_letters)
    publish_feeds(responses_df, options.broker(args), args.run, *publish_args)
