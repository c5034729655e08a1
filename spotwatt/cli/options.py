"""CLI option definitions and helpers that resolve them to tables, streams and brokers."""

import argparse
import os
from argparse import Namespace
from collections.abc import Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from spotwatt import schemas
from spotwatt.feeds import TOPICS, Topics
from spotwatt.operators import repairs
from spotwatt.operators.daily import filter_date_range
from spotwatt.operators.reprocessing import Field
from spotwatt.plans.publish import DEAD_LETTER_TOPIC
from spotwatt.queries import Query, catalog
from spotwatt.sources import service
from spotwatt.sources.archive import stream_parquet
from spotwatt.sources.database import DatabaseTable
from spotwatt.sources.existing import ExistingTable, ParquetFolder
from spotwatt.sources.records import RecordTable
from spotwatt.sources.tables import is_table, read_table
from spotwatt.sources.topics import Broker, FolderBroker, KafkaBroker
from spotwatt.streaming import daily, monitors

KAFKA_SCHEME = "kafka://"
JDBC_SCHEME = "jdbc:"

VIEWS = {
    "daily-table": daily.LiveDailyTable,
    "closed-days": daily.ClosedDays,
    "price-board": monitors.PriceBoard,
    "hourly-matches": monitors.HourlyMatches,
    "silences": monitors.FeedSilences,
    "reject-rates": monitors.RejectRates,
}


def topic_pair(text: str) -> Topics:
    """Parse the production and price topic names from a string such as "production,prices"."""
    names = text.split(",")
    if len(names) != 2 or "" in names or names[0] == names[1]:
        raise argparse.ArgumentTypeError(
            "expected two different names with a comma between them"
        )
    return Topics(*names)


def column_names(text: str) -> dict[str, str | None]:
    """Read a table's own names from text such as "ingested_at=timestamp,hour_utc="."""
    return {
        name: mapped_name or None
        for name, mapped_name in (pair.split("=") for pair in text.split(","))
    }


def payload_field(text: str) -> Field:
    """Parse the spec of a column to extract from payloads, such as "stage:Stage:production:string"."""
    return Field(*text.split(":"))


OPTIONS = {
    "add": {
        "action": "append",
        "type": payload_field,
        "metavar": "COLUMN:KEY:TOPIC:TYPE",
        "help": "further column to fill from the payloads; its type is string or double",
    },
    "answers": {"help": "Parquet folder of the service's saved answers"},
    "archive": {"help": "folder that holds the tables as <table>.parquet"},
    "as-of": {
        "type": date.fromisoformat,
        "help": "day that the period ends on (default: today)",
    },
    "base-url": {"help": "address below which the service offers its datasets"},
    "batch-size": {
        "type": int,
        "help": "most files, or Kafka messages, per batch (default: 64 MB a core)",
    },
    "broker": {"help": f"folder of topics, or {KAFKA_SCHEME}host:port[,host:port]"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "clock": {
        "choices": ["ingested_at", "hour_utc"],
        "default": "ingested_at",
        "help": "count days by the time of storing (default) or of delivery",
    },
    "columns": {
        "type": column_names,
        "metavar": "NAME=THEIRS,...",
        "help": "names in an existing --records table; leave THEIRS out for a column that it lacks",
    },
    "commits": {
        "help": "Parquet folder with the consumer groups' offsets, to read and add to"
    },
    "dead-letters": {
        "default": DEAD_LETTER_TOPIC,
        "help": "topic for bad answers and skipped records",
    },
    "end": {"type": date.fromisoformat, "help": "first day after the range"},
    "every": {"help": 'keep running at this interval, such as "30 seconds"'},
    "facts": {"help": "hourly fact table"},
    "group": {"help": "consumer group to take over from"},
    "headings": {"action": "store_true", "help": "name the columns for readers"},
    "jdbc-table": {
        "default": "market_records",
        "help": "table to use if --records is a database",
    },
    "keep-negative-prices": {
        "action": "store_true",
        "help": "publish prices below zero too",
    },
    "keep-send-time": {
        "action": "store_true",
        "help": "date records by when they were sent",
    },
    "limit": {
        "type": int,
        "default": 10,
        "help": "most newest records; a range is fetched whole",
    },
    "messages": {"help": "Parquet folder of delivered messages"},
    "name": {
        "choices": sorted(catalog()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "folder to write to"},
    "quarantine": {
        "help": "table for unfit messages; needed only for an existing table"
    },
    "records": {"help": "record table: a path or a JDBC address"},
    "refused": {"help": "table for the records that lack an area or an hour"},
    "restore-hours": {
        "action": "store_true",
        "help": "take a missing hour from the local one",
    },
    "run": {"help": "name of this run; repeat it to finish a run that stopped"},
    "set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "set a parameter of the query",
    },
    "start": {"type": date.fromisoformat, "help": "first day of the range"},
    "table": {"help": "folder of a table that one of the jobs keeps"},
    "topics": {
        "type": topic_pair,
        "default": TOPICS,
        "metavar": "PRODUCTION,PRICE",
        "help": f"names of the two topics (default: {','.join(TOPICS)})",
    },
    "touched-days-only": {
        "action": "store_true",
        "help": "do not search other days for repeats",
    },
    "view": {"choices": sorted(VIEWS)},
}


class UsageError(Exception):
    """Raised when a command's options are invalid or incompatible."""


def default_from_environment(option: str) -> dict[str, str]:
    """Return argparse kwargs with the option's ``default`` from the environment, if any."""
    value = os.environ.get(f"SPOTWATT_{option.upper().replace('-', '_')}")
    return {} if value is None or "action" in OPTIONS[option] else {"default": value}


def parse_query_arguments(
    query_fn: Query, overrides: Sequence[str]
) -> dict[str, object]:
    """Parse NAME=VALUE overrides using the type annotations of the query's optional parameters."""
    parameters = signature(query_fn).parameters.values()
    types = {p.name: p.annotation for p in parameters if p.default is not p.empty}
    kwargs = {}
    for name, _, value in (override.partition("=") for override in overrides):
        if name not in types:
            raise UsageError(
                f"{query_fn.__name__} takes {', '.join(types) or 'no parameters'}"
            )
        try:
            kwargs[name] = (
                date.fromisoformat(value) if types[name] is date else types[name](value)
            )
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from None
    return kwargs


def requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build API requests for the latest records, or for the date range from --start to --end."""
    if (args.start is None) != (args.end is None):
        raise UsageError("--start and --end go together")
    if args.start is None:
        return service.build_latest_requests(spark, args.limit)
    return service.build_range_requests(spark, args.start, args.end, args.limit)


def resolve_existing_table(
    spark: SparkSession, args: Namespace
) -> ExistingTable | None:
    """Return the table at --records if it is a JDBC URL or --columns is set, otherwise None."""
    if not args.records.startswith(JDBC_SCHEME):
        return args.columns and ExistingTable(
            ParquetFolder(spark, args.records), args.columns
        )
    env_vars = {"user": "SPOTWATT_DB_USER", "password": "SPOTWATT_DB_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    column_mapping = args.columns or {}
    partition_col = column_mapping.get("ingested_at", "ingested_at")
    db_table = DatabaseTable(
        spark, args.records, args.jdbc_table, partition_col, options=credentials
    )
    return ExistingTable(db_table, column_mapping)


def records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the table at --records, applying --start, --end and --restore-hours if set."""
    if table := resolve_existing_table(spark, args):
        df = table.read()
    elif is_table(spark, args.records):
        df = read_table(spark, args.records)
    else:
        df = RecordTable(spark, args.records).read()
    df = filter_date_range(df, getattr(args, "start", None), getattr(args, "end", None))
    return repairs.restore_hours(df) if getattr(args, "restore_hours", False) else df


def broker(args: Namespace) -> Broker:
    """Return the Kafka or file-based broker specified by --broker."""
    batch_size = getattr(args, "batch_size", None)
    if args.broker.startswith(KAFKA_SCHEME):
        return KafkaBroker(args.broker.removeprefix(KAFKA_SCHEME), batch_size)
    return FolderBroker(args.broker, batch_size)


def messages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return a streaming DataFrame of messages from --broker or --messages."""
    if (args.broker is None) == (args.messages is None):
        raise UsageError("give either --broker or --messages")
    if args.broker is None:
        return stream_parquet(
            spark, args.messages, schemas.TOPIC_MESSAGES, args.batch_size
        )
    return broker(args).subscribe(spark, args.topics)
