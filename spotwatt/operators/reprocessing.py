"""Recompute the record table's columns from its stored payloads."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt import feeds
from spotwatt.feeds import TOPICS, Topics
from spotwatt.functions.cleaning import clean_area
from spotwatt.functions.documents import VariantDocument
from spotwatt.functions.numbers import finite_or_null
from spotwatt.functions.times import parse_hour
from spotwatt.operators.parsing import (
    PAYLOAD,
    add_pushdown_barrier,
    parse_json_document,
)

PRESERVED_COLUMNS = ("event_id", "ingested_at", "source_topic", "payload")
RECORD = VariantDocument("record")


class Field(NamedTuple):
    """Maps a payload ``key`` to a "string" or "double" ``column`` for one ``topic``."""

    column: str
    key: str
    topic: str
    type: str

    def value(self) -> Column:
        """Extract the raw string or finite number (numeric strings included), otherwise null."""
        extractors = {
            "string": RECORD.text(self.key),
            "double": finite_or_null(RECORD.number(self.key)),
        }
        if self.type not in extractors:
            raise ValueError(
                f"{self.column} must be a string or a double, not {self.type}"
            )
        return F.when(F.col("source_topic") == self.topic, extractors[self.type]).alias(
            self.column
        )


def get_consumer_fields(topics: Topics = TOPICS) -> list[Field]:
    """Return the payload fields that the consumer extracts."""
    return [
        Field("production_type", feeds.PRODUCTION_TYPE, topics.production, "string"),
        Field("production_mwh", feeds.PRODUCTION_MWH, topics.production, "double"),
        Field("co2_per_kwh", feeds.CO2_PER_KWH, topics.production, "double"),
        Field("spot_price_eur", feeds.PRICE_EUR, topics.price, "double"),
    ]


def reprocess(
    records: DataFrame, extra_fields: Sequence[Field], topics: Topics = TOPICS
) -> DataFrame:
    """Rebuild each record's cleaned columns from its payload alone and add ``extra_fields``.

    A payload wrapped in ``fields`` is unwrapped once. ``changed`` flags rows where any consumer
    column differs from its stored value. Runs in a single pass without a shuffle.
    """
    consumer_fields = get_consumer_fields(topics)
    consumer_values = F.struct(
        "price_area", "hour_utc", *(field.column for field in consumer_fields)
    )
    parsed = parse_json_document(
        records.select(*PRESERVED_COLUMNS, consumer_values.alias("stored"))
    )
    record = F.coalesce(PAYLOAD.member(feeds.WRAPPER), PAYLOAD.value())
    rebuilt = add_pushdown_barrier(
        parsed.select(*PRESERVED_COLUMNS, "stored", record.alias(RECORD.name))
    ).select(
        *PRESERVED_COLUMNS,
        "stored",
        clean_area(RECORD.text(feeds.AREA)).alias("price_area"),
        parse_hour(RECORD.text(feeds.HOUR_UTC)).alias("hour_utc"),
        *(field.value() for field in (*consumer_fields, *extra_fields)),
    )
    return (
        add_pushdown_barrier(rebuilt)
        .withColumn("changed", consumer_values != F.col("stored"))
        .drop("stored")
    )
