"""Reconciliation and data quality checks for messages and records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.feeds import AREA, HOUR_UTC, PRICE_DKK, PRODUCTION_TYPE, TOPICS, Topics
from spotwatt.functions.cleaning import drop_reason
from spotwatt.functions.documents import json_type
from spotwatt.functions.numbers import is_finite
from spotwatt.functions.times import parse_hour, utc_date
from spotwatt.functions.validation import stable_id, stable_key
from spotwatt.operators.messages import (
    add_rejection_reason,
    is_accepted,
    filter_topics,
    drop_redeliveries,
)
from spotwatt.operators.parsing import (
    PAYLOAD,
    add_pushdown_barrier,
    parse_json_document,
)
from spotwatt.operators.readings import has_area_and_hour
from spotwatt.scaling.joins import Lookup
from spotwatt.scaling.medians import compute_exact_medians
from spotwatt.schemas import ARRIVAL_ORDER, READING_KEY
from spotwatt.sources.scratch import materialize


def record_inventory(records: DataFrame) -> DataFrame:
    """Compute control totals per ingest date and topic, for comparing two copies of the table."""
    return records.groupBy(utc_date("ingested_at").alias("date"), "source_topic").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("price_area").alias("n_areas"),
        F.count("spot_price_eur").alias("n_prices"),
        F.count("production_mwh").alias("n_production"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def stable_id_collisions(records: DataFrame) -> DataFrame:
    """Find stable IDs shared by duplicate records or by records of different production types."""
    parsed = parse_json_document(
        records.select("source_topic", "production_type", "ingested_at", "payload")
    )
    keyed = parsed.where(
        PAYLOAD.text(AREA).isNotNull() & PAYLOAD.text(HOUR_UTC).isNotNull()
    )
    # Keys compress in a shuffle but hashes do not, so aggregate first and hash only colliding keys.
    by_type = keyed.groupBy(
        stable_key("source_topic", PAYLOAD).alias("key"), "production_type"
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    return (
        by_type.groupBy(F.col("key").alias("stable_id"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_types"),
            (F.sum("n_rows") - F.count("*")).alias("n_repeats"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("stable_id", stable_id("stable_id"))
    )


def reconcile(
    messages: DataFrame, records: DataFrame, topics: Topics = TOPICS
) -> DataFrame:
    """Count readings only published, only stored, or both, per topic, area and delivery date."""
    is_production = F.col("topic") == topics.production
    published = parse_json_document(
        filter_topics(messages, topics).select("topic", "payload")
    ).select(
        F.col("topic").alias("source_topic"),
        PAYLOAD.text(AREA).alias("price_area"),
        parse_hour(PAYLOAD.text(HOUR_UTC)).alias("hour_utc"),
        F.when(is_production, PAYLOAD.text(PRODUCTION_TYPE)).alias("production_type"),
        F.lit(False).alias("is_record"),
    )
    stored = records.where(F.col("source_topic").isin(*topics))
    readings = (
        add_pushdown_barrier(published)
        .unionByName(stored.select(*READING_KEY, F.lit(True).alias("is_record")))
        .where(has_area_and_hour())
        .groupBy(*READING_KEY)
        .agg(
            F.bool_or("is_record").alias("stored"),
            F.bool_or(~F.col("is_record")).alias("sent"),
        )
    )
    return readings.groupBy(
        F.col("source_topic").alias("topic"),
        F.col("price_area").alias("area"),
        utc_date("hour_utc").alias("date"),
    ).agg(
        F.count_if(F.col("sent") & F.col("stored")).alias("n_both"),
        F.count_if(~F.col("stored")).alias("n_only_published"),
        F.count_if(~F.col("sent")).alias("n_only_stored"),
    )


def rule_agreement(messages: DataFrame, topics: Topics = TOPICS) -> DataFrame:
    """Count messages per topic by whether they pass the cleaning and the validation rules."""
    parsed = parse_json_document(
        filter_topics(messages, topics).select("topic", "payload")
    )
    return (
        add_rejection_reason(parsed, topics)
        .groupBy(
            "topic",
            drop_reason(PAYLOAD).isNull().alias("cleaner_keeps"),
            is_accepted().alias("validator_accepts"),
        )
        .agg(F.count("*").alias("n_messages"))
    )


def replay_inflation(records: DataFrame) -> DataFrame:
    """Compare daily production before and after deduplicating to each reading's latest value."""
    readings = (
        records.where(has_area_and_hour() & is_finite("production_mwh"))
        .groupBy(F.col("price_area").alias("area"), "hour_utc", "production_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("production_mwh").alias("all_copies"),
            F.max_by("production_mwh", F.struct(*ARRIVAL_ORDER)).alias("latest"),
        )
    )
    return readings.groupBy(utc_date("hour_utc").alias("date"), "area").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_readings"),
        F.sum("all_copies").alias("stored_production"),
        F.sum("latest").alias("deduplicated_production"),
    )


def payload_key_profile(messages: DataFrame) -> DataFrame:
    """Profile each topic's top-level payload keys: JSON type, frequency, first and last seen."""
    parsed = parse_json_document(
        drop_redeliveries(messages).select("topic", "sent_at", "payload")
    )
    member_cols = F.posexplode_outer(PAYLOAD.members()).alias(
        "index", "key_name", "value"
    )
    members = parsed.where(PAYLOAD.is_object()).select("topic", "sent_at", member_cols)
    # Each object has exactly one row with index 0 (null if empty), so the same pass counts objects.
    profile = materialize(
        members.groupBy(
            "topic", "key_name", json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("n_as_first"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )
    object_counts = profile.groupBy("topic").agg(F.sum("n_as_first").alias("n_objects"))
    share = (F.col("n_messages") / F.col("n_objects")).alias("share")
    return (
        profile.where(F.col("key_name").isNotNull())
        .join(object_counts, "topic")
        .select(
            "topic",
            "key_name",
            "json_type",
            "n_messages",
            share,
            "first_seen",
            "last_seen",
        )
    )


def currency_mismatches(records: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find price records whose DKK-per-EUR rate deviates from the median for their delivery date.

    Prices below 1 EUR in absolute value are excluded, as rounding to cents distorts their rates.
    """
    price = F.col("spot_price_eur")
    priced = records.where(
        F.col("hour_utc").isNotNull() & is_finite(price) & (F.abs(price) >= 1)
    )
    parsed = parse_json_document(
        priced.select("event_id", "hour_utc", "price_area", price, "payload")
    )
    implied_rates = parsed.select(
        "event_id",
        utc_date("hour_utc").alias("date"),
        F.col("price_area").alias("area"),
        (PAYLOAD.number(PRICE_DKK) / price).alias("rate"),
    )
    rates = materialize(add_pushdown_barrier(implied_rates).where(is_finite("rate")))
    medians = compute_exact_medians(rates, "date", "rate").withColumnRenamed(
        "median", "day_rate"
    )
    return (
        Lookup(medians, ["date"])
        .attach_to(rates)
        .where(F.abs(F.col("rate") - F.col("day_rate")) > tolerance * F.abs("day_rate"))
        .select("event_id", "date", "area", "rate", "day_rate")
    )
