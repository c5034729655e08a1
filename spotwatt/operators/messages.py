"""Parse topic messages into typed rows. All functions support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.feeds import (
    AREA,
    CO2_PER_KWH,
    HOUR_UTC,
    PRICE_DKK,
    PRICE_EUR,
    PRODUCTION_MWH,
    PRODUCTION_TYPE,
    TOPICS,
    Topics,
)
from spotwatt.functions.columns import all_not_null
from spotwatt.functions.documents import json_type
from spotwatt.functions.numbers import finite_or_null, is_finite
from spotwatt.functions.times import parse_hour
from spotwatt.functions.validation import (
    PRICE_RANGE_DKK,
    envelope_error,
    price_dkk,
    rejection_reason,
    stable_id,
    stable_key,
)
from spotwatt.operators.parsing import (
    PAYLOAD,
    add_pushdown_barrier,
    parse_json_document,
)


def filter_topics(messages: DataFrame, topics: Topics = TOPICS) -> DataFrame:
    """Keep only messages from the production and price topics."""
    return messages.where(F.col("topic").isin(*topics))


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate broker redeliveries, which appear as identical rows."""
    return messages.distinct()


def is_accepted() -> Column:
    """Return whether a row has no rejection ``reason``."""
    return F.col("reason").isNull()


def add_record_columns(parsed: DataFrame, topics: Topics = TOPICS) -> DataFrame:
    """Add the record table's typed columns to parsed messages, and a ``reason`` to invalid ones.

    The table is sparse: a message populates only its own feed's columns, ignoring other payload
    fields. A valid payload is a JSON object whose measures are numeric or null.
    """
    is_production, is_price = (F.col("topic") == topic for topic in topics)
    measures = {
        "production_mwh": (is_production, PRODUCTION_MWH),
        "co2_per_kwh": (is_production, CO2_PER_KWH),
        "spot_price_eur": (is_price, PRICE_EUR),
    }
    columns = {
        "source_topic": F.col("topic"),
        "price_area": PAYLOAD.printed(AREA),
        "production_type": F.when(is_production, PAYLOAD.printed(PRODUCTION_TYPE)),
        "hour_utc": parse_hour(PAYLOAD.text(HOUR_UTC)),
    }
    reason = envelope_error("topic", PAYLOAD, topics)
    for name, (in_feed, key) in measures.items():
        columns[name] = F.when(in_feed, PAYLOAD.number(key))
        is_non_numeric = in_feed & F.col(name).isNull() & PAYLOAD.has_value(key)
        reason = reason.when(is_non_numeric, f"{key} is not a number")
    return add_pushdown_barrier(parsed.withColumns(columns)).withColumn(
        "reason", reason
    )


def decode(messages: DataFrame, topics: Topics = TOPICS) -> DataFrame:
    """Parse messages from both feeds and apply :func:`add_record_columns`."""
    return add_record_columns(
        parse_json_document(filter_topics(messages, topics)), topics
    ).drop(PAYLOAD.name)


def add_ingest_metadata(decoded: DataFrame) -> DataFrame:
    """Add a random event id and an ingestion timestamp to each message."""
    return decoded.withColumns(
        {"event_id": F.expr("uuid()"), "ingested_at": F.current_timestamp()}
    )


def add_rejection_reason(
    parsed: DataFrame,
    topics: Topics = TOPICS,
    price_range: tuple[float, float] = PRICE_RANGE_DKK,
) -> DataFrame:
    """Add the rejection ``reason`` and the ``spot_price_dkk`` used for validation."""
    price = F.when(F.col("topic") == topics.price, price_dkk(PAYLOAD))
    reason = rejection_reason(
        "topic", PAYLOAD, F.col("spot_price_dkk"), topics, price_range
    )
    return parsed.withColumn("spot_price_dkk", price).withColumn("reason", reason)


def validate(
    messages: DataFrame,
    topics: Topics = TOPICS,
    price_range: tuple[float, float] = PRICE_RANGE_DKK,
) -> DataFrame:
    """Add a rejection ``reason`` to invalid messages and a deterministic ``event_id`` to the rest.

    Valid messages also get ``hour_utc`` and, depending on the feed, ``spot_price_dkk`` or
    ``production_type``. Their payload is normalised to include the id and a numeric price (NaN
    stays a string, as it is not a JSON number). Rejected messages keep their raw payload.
    """
    validated = add_pushdown_barrier(
        add_rejection_reason(parse_json_document(messages), topics, price_range)
    )
    is_production, is_price = (
        is_accepted() & (F.col("topic") == topic) for topic in topics
    )
    enriched = validated.withColumns(
        {
            "event_id": F.when(is_accepted(), stable_id(stable_key("topic", PAYLOAD))),
            "spot_price_dkk": F.when(is_price, F.col("spot_price_dkk")),
            "production_type": F.when(is_production, PAYLOAD.text(PRODUCTION_TYPE)),
            "hour_utc": F.when(is_accepted(), parse_hour(PAYLOAD.text(HOUR_UTC))),
        }
    )
    payload = F.when(is_accepted(), _build_normalised_payload()).otherwise(
        F.col("payload")
    )
    return (
        add_pushdown_barrier(enriched).withColumn("payload", payload).drop(PAYLOAD.name)
    )


def extract_measurements(
    messages: DataFrame, *passthrough_cols: str, topics: Topics = TOPICS
) -> DataFrame:
    """Extract finite price and production values from messages with an area and a parseable hour.

    Each row has the ``passthrough_cols``, ``area``, ``hour_utc``, and either ``production_mwh`` or
    ``spot_price_eur``.
    """
    is_price = F.col("topic") == topics.price
    required_cols = dict.fromkeys(("topic", "payload", *passthrough_cols))
    amount = F.when(is_price, PAYLOAD.number(PRICE_EUR)).otherwise(
        PAYLOAD.number(PRODUCTION_MWH)
    )
    typed = parse_json_document(
        filter_topics(messages, topics).select(*required_cols)
    ).select(
        *passthrough_cols,
        PAYLOAD.text(AREA).alias("area"),
        parse_hour(PAYLOAD.text(HOUR_UTC)).alias("hour_utc"),
        is_price.alias("is_price"),
        amount.alias("amount"),
    )
    valid = add_pushdown_barrier(typed).where(
        all_not_null("area", "hour_utc") & is_finite("amount")
    )
    return valid.withColumns(
        {
            "production_mwh": F.when(~F.col("is_price"), F.col("amount")),
            "spot_price_eur": F.when(F.col("is_price"), F.col("amount")),
        }
    ).drop("is_price", "amount")


def _build_normalised_payload() -> Column:
    """Build the payload with its event id and a numeric price. Most only need the id prepended."""
    price = finite_or_null("spot_price_dkk")
    needs_conversion = price.isNotNull() & (
        json_type(PAYLOAD.member(PRICE_DKK)) != "number"
    )
    rewritten = PAYLOAD.to_json_with({"event_id": F.col("event_id"), PRICE_DKK: price})
    with_id = PAYLOAD.source_with(
        "event_id", F.concat(F.lit('"'), "event_id", F.lit('"'))
    )
    return F.when(needs_conversion | PAYLOAD.has("event_id"), rewritten).otherwise(
        with_id
    )
