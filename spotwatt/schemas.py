"""Schemas and keys of the tables shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

API_RESPONSES = """
    response_id bigint NOT NULL, dataset string NOT NULL, row_limit int NOT NULL,
    range_start date, range_end date, fetched_at timestamp NOT NULL, http_status int, body string
"""

TOPIC_MESSAGES = """
    topic string NOT NULL, partition_no bigint NOT NULL, offset_no bigint NOT NULL,
    sent_at timestamp NOT NULL, payload string
"""

QUARANTINED_MESSAGES = f"{TOPIC_MESSAGES}, reason string"

CONSUMER_OFFSETS = """
    group_name string NOT NULL, topic string NOT NULL, partition_no bigint NOT NULL,
    next_offset bigint NOT NULL, committed_at timestamp NOT NULL
"""

MARKET_RECORDS = """
    event_id string NOT NULL, ingested_at timestamp NOT NULL, source_topic string NOT NULL,
    price_area string, production_type string, production_mwh double, co2_per_kwh double,
    spot_price_eur double, payload string NOT NULL, hour_utc timestamp
"""

HOURLY_FACTS = """
    fact_id bigint NOT NULL, hour_utc timestamp NOT NULL, price_area string NOT NULL,
    production_type string, production_mwh double, price_eur double,
    source_topic string NOT NULL, created_at timestamp
"""

DAILY_AGGREGATES = """
    date date, area string, production_sum double, n_production bigint,
    price_sum double, n_prices bigint
"""

# The partition column of a record table partitioned by the UTC date of ``ingested_at``.
INGEST_DATE = "ingest_date"

PARTITION_KEY = ("topic", "partition_no")
MESSAGE_KEY = ("topic", "partition_no", "offset_no")

# A reading can be stored many times; ARRIVAL_ORDER determines which of its rows is the latest.
READING_KEY = ("source_topic", "price_area", "hour_utc", "production_type")
ARRIVAL_ORDER = ("ingested_at", "event_id")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the schema's columns, in order, and cast them to its types."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )
