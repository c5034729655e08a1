"""Builders for small test rows and tables. All values are synthetic, including corrupted text."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotwatt import schemas
from spotwatt.feeds import PRICE_DATASET, TOPICS
from spotwatt.sources.archive import stream_parquet

NAN, INF = float("nan"), float("inf")
ABSENT = object()

SCHEMAS = {
    "api_responses": schemas.API_RESPONSES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "consumer_offsets": schemas.CONSUMER_OFFSETS,
    "market_records": schemas.MARKET_RECORDS,
    "hourly_facts": schemas.HOURLY_FACTS,
}

_id_counter = count(1)


def at(timestamp: str | datetime | None) -> datetime | None:
    """Parse a string such as "2022-05-01 13:00" as UTC. Other values pass through unchanged."""
    return (
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
        if isinstance(timestamp, str)
        else timestamp
    )


def price(**overrides) -> dict:
    """Build a price payload. Keys set to ``ABSENT`` are omitted."""
    return _payload({"SpotPriceEUR": 200.0, "SpotPriceDKK": 1490.0, **overrides})


def production(**overrides) -> dict:
    """Build a production payload. Keys set to ``ABSENT`` are omitted."""
    return _payload(
        {
            "ProductionType": "Wind",
            "Production_MWh": 120.5,
            "CO2PerkWh": 11,
            **overrides,
        }
    )


def response(
    records=(), dataset=PRICE_DATASET, fetched_at="2022-05-02", **columns
) -> dict:
    """Build a successful API response containing the given records."""
    return {
        "response_id": next(_id_counter),
        "dataset": dataset,
        "row_limit": 10,
        "fetched_at": at(fetched_at),
        "http_status": 200,
        "body": json.dumps({"records": list(records)}),
        **columns,
    }


def message(payload, topic=None, sent_at="2022-05-01 12:00", **columns) -> dict:
    """Build a message with the next offset. By default, the topic is inferred from the payload."""
    is_production = isinstance(payload, dict) and "ProductionType" in payload
    return {
        "topic": topic or (TOPICS.production if is_production else TOPICS.price),
        "partition_no": 0,
        "offset_no": next(_id_counter),
        "sent_at": at(sent_at),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **columns,
    }


def commit(
    group, next_offset, committed_at, topic=TOPICS.price, partition_no=0
) -> dict:
    """Build a consumer offset commit row."""
    return {
        "group_name": group,
        "topic": topic,
        "partition_no": partition_no,
        "next_offset": next_offset,
        "committed_at": at(committed_at),
    }


def record(area, hour, eur=None, mwh=None, kind=None, stored=None, **columns) -> dict:
    """Build a market record with an increasing event id. Ingestion time defaults to ``hour``."""
    return {
        "event_id": f"e{next(_id_counter):09d}",
        "ingested_at": at(stored or hour),
        "source_topic": TOPICS.production if eur is None else TOPICS.price,
        "price_area": area,
        "production_type": kind,
        "production_mwh": mwh,
        "spot_price_eur": eur,
        "payload": "{}",
        "hour_utc": at(hour),
        **columns,
    }


def fact(fact_id, area, hour, eur=None, mwh=None, kind=None) -> dict:
    """Build a row of the hourly fact table."""
    return record(
        area, hour, eur, mwh, kind, fact_id=fact_id, price_eur=eur, created_at=at(hour)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def records(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of market records."""
    return frame(spark, schemas.MARKET_RECORDS, rows)


def messages(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of topic messages."""
    return frame(spark, schemas.TOPIC_MESSAGES, rows)


def responses(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of API responses."""
    return frame(spark, schemas.API_RESPONSES, rows)


def write_archive(folder: Path, n_files: int = 1, **tables: list[dict]) -> Path:
    """Write an archive with ``n_files`` Parquet files per table. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        source = ParquetStreamSource(folder / f"{name}.parquet", schema)
        for file_index in range(n_files):
            source.deliver(*tables.get(name, [])[file_index::n_files])
    return folder


class ParquetStreamSource:
    """A Parquet directory that tests append files to and stream one file at a time."""

    def __init__(self, folder: Path, schema: str = schemas.TOPIC_MESSAGES) -> None:
        folder.mkdir(parents=True)
        self.folder, self.schema = folder, schema

    def deliver(self, *rows: dict) -> None:
        """Write the rows to a new file with a later modification time than all previous files."""
        file_id = next(_id_counter)
        path = self.folder / f"part-{file_id:09d}.parquet"
        pq.write_table(_to_arrow_table(self.schema, rows), path)
        os.utime(path, (1e9 + file_id, 1e9 + file_id))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream that reads one file per micro-batch."""
        return stream_parquet(spark, str(self.folder), self.schema, files_per_batch=1)


def _payload(values: dict) -> dict:
    defaults = {
        "PriceArea": "DK1",
        "HourUTC": "2022-05-01T00:00:00",
        "HourDK": "2022-05-01T02:00:00",
    }
    return {
        key: value for key, value in (defaults | values).items() if value is not ABSENT
    }


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
