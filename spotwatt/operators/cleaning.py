"""Apply the producer's cleaning rules to fetched records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.feeds import (
    AREA,
    HOUR_UTC,
    PRICE_DATASET,
    PRICE_EUR,
    PRODUCTION_MWH,
    PRODUCTION_TYPE,
    TOPICS,
    Topics,
)
from spotwatt.functions.cleaning import clean_area, clean_hour, drop_reason
from spotwatt.functions.documents import unquote_numbers
from spotwatt.functions.numbers import finite_or_null, is_finite
from spotwatt.functions.times import month_start, parse_hour, within_days
from spotwatt.operators.parsing import add_pushdown_barrier
from spotwatt.operators.responses import (
    PRINTABLE,
    RECORD,
    feed_topic,
    extract_fetched_records,
    is_feed_request,
    may_contain_date_range,
    parse_responses,
    explode_records,
)
from spotwatt.schemas import READING_KEY


def clean_responses(
    responses: DataFrame, topics: Topics = TOPICS, keep_negative_prices: bool = False
) -> DataFrame:
    """Clean both feeds' responses and record every outcome, in one pass without a shuffle.

    Each record yields one row. Its ``payload`` is cleaned if ``drop_reason`` is null, and left as
    fetched otherwise. A response without records yields one row with a null ``position``, and with
    ``fault`` set unless the response was simply empty.
    """
    passthrough_cols = ("response_id", "dataset", "http_status")
    parsed = parse_responses(
        responses.where(is_feed_request()), *passthrough_cols, printable=True
    )
    is_record = F.col("position").isNotNull()
    flagged = explode_records(parsed, keep_empty=True).withColumns(
        {
            "drop_reason": F.when(is_record, drop_reason(RECORD, keep_negative_prices)),
            "fetched_area": RECORD.text(AREA),
            "fetched_hour": RECORD.text(HOUR_UTC),
        }
    )
    normalized = flagged.withColumns(
        {
            "price_area": clean_area("fetched_area"),
            "hour_text": clean_hour("fetched_hour"),
        }
    )
    area = F.col("price_area")
    hour = F.col("hour_text")
    is_changed = (area != F.col("fetched_area")) | (hour != F.col("fetched_hour"))
    cleaned_json = PRINTABLE.to_json_with({AREA: area, HOUR_UTC: hour})
    serialized = F.when(is_publishable() & is_changed, cleaned_json).otherwise(
        PRINTABLE.to_json()
    )
    return add_pushdown_barrier(normalized).select(
        *passthrough_cols,
        "fault",
        "position",
        "drop_reason",
        feed_topic(topics).alias("topic"),
        area,
        hour,
        unquote_numbers(serialized).alias("payload"),
    )


def is_publishable() -> Column:
    """Return a predicate matching the rows of :func:`clean_responses` that should be published."""
    return F.col("position").isNotNull() & F.col("drop_reason").isNull()


def outcomes() -> dict[str, Column]:
    """Map each outcome metric to a predicate for the rows of :func:`clean_responses` it counts."""
    return {
        "n_fetched": F.col("position").isNotNull(),
        "n_sent": is_publishable(),
        "n_skipped": F.col("drop_reason").isNotNull(),
        "n_failed": F.col("fault") == "failed",
        "n_unreadable": F.col("fault") == "unreadable",
    }


def count_outcomes(cleaned: DataFrame, *group_cols: str) -> DataFrame:
    """Count :func:`clean_responses` records by outcome, plus failed and unreadable responses."""
    counts = (
        F.count_if(predicate).alias(name) for name, predicate in outcomes().items()
    )
    return cleaned.groupBy(*group_cols).agg(*counts)


def skipped_records(responses: DataFrame) -> DataFrame:
    """Return the fetched records that cleaning drops, each with the first rule it violates."""
    records = extract_fetched_records(
        responses.where(is_feed_request()), "response_id", "dataset"
    )
    reason = drop_reason(RECORD).alias("drop_reason")
    flagged = add_pushdown_barrier(
        records.select("response_id", "position", "dataset", reason)
    )
    return flagged.where(F.col("drop_reason").isNotNull())


def latest_fetched_readings(
    responses: DataFrame,
    start: date,
    end: date,
    topics: Topics = TOPICS,
    keep_negative_prices: bool = False,
) -> DataFrame:
    """Return the latest version of each clean reading for delivery from ``start`` up to ``end``.

    Fetches overlap, so readings must be deduplicated. ``amount`` holds the production or the price.
    """
    fetch_order = ("fetched_at", "response_id", "position")
    is_price = F.col("dataset") == PRICE_DATASET
    amount = F.when(is_price, RECORD.number(PRICE_EUR)).otherwise(
        RECORD.number(PRODUCTION_MWH)
    )
    relevant = responses.where(is_feed_request() & may_contain_date_range(start, end))
    records = extract_fetched_records(relevant, "dataset", "fetched_at", "response_id")
    readings = records.where(drop_reason(RECORD, keep_negative_prices).isNull()).select(
        feed_topic(topics).alias("source_topic"),
        clean_area(RECORD.text(AREA)).alias("price_area"),
        parse_hour(RECORD.text(HOUR_UTC)).alias("hour_utc"),
        F.when(~is_price, RECORD.text(PRODUCTION_TYPE)).alias("production_type"),
        F.struct(*fetch_order, amount.alias("amount")).alias("fetch"),
    )
    return (
        add_pushdown_barrier(readings)
        .where(within_days(F.col("hour_utc"), start, end))
        .groupBy(*READING_KEY)
        .agg(F.max("fetch").alias("last"))
        .select(
            *READING_KEY,
            "last.response_id",
            finite_or_null("last.amount").alias("amount"),
        )
    )


def negative_price_bias(responses: DataFrame) -> DataFrame:
    """Compute monthly mean prices per area with and without the negative prices cleaning drops."""
    records = extract_fetched_records(
        responses.where(F.col("dataset") == PRICE_DATASET)
    ).select(
        RECORD.text(AREA).alias("fetched_area"),
        parse_hour(RECORD.text(HOUR_UTC)).alias("hour_utc"),
        RECORD.number(PRICE_EUR).alias("price"),
    )
    price = F.col("price")
    return (
        add_pushdown_barrier(records)
        .where(
            (F.col("fetched_area") != "")
            & F.col("hour_utc").isNotNull()
            & is_finite(price)
        )
        .groupBy(
            clean_area("fetched_area").alias("area"),
            month_start("hour_utc").alias("month"),
        )
        .agg(
            F.count("*").alias("n_prices"),
            F.count_if(price < 0).alias("n_negative"),
            F.avg(price).alias("avg_all"),
            F.avg(F.when(price >= 0, price)).alias("avg_kept"),
        )
    )
