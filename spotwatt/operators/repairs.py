"""Data quality repairs for missing delivery hours, uncleaned area codes and incomplete fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.feeds import HOUR_LOCAL, MARKET_ZONE, RECORDS, TOTAL
from spotwatt.functions.cleaning import clean_area
from spotwatt.functions.columns import all_not_null
from spotwatt.functions.numbers import finite_or_null
from spotwatt.functions.times import parse_local_hour
from spotwatt.operators.parsing import (
    BODY,
    PAYLOAD,
    add_pushdown_barrier,
    parse_json_document,
)
from spotwatt.operators.responses import is_feed_request, succeeded

REQUEST_KEY = ("dataset", "range_start", "range_end")


def restore_hours(records: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Return all records, backfilling null ``hour_utc`` values from the payload's local hour.

    The value stays null if the local hour is unparseable, or is nonexistent or ambiguous due to a
    DST transition. Payloads are parsed only for records with a null hour.
    """
    missing_hour = parse_json_document(records.where(F.col("hour_utc").isNull()))
    hour = parse_local_hour(PAYLOAD.text(HOUR_LOCAL), zone)
    restored = add_pushdown_barrier(
        missing_hour.withColumn("hour_utc", hour).drop(PAYLOAD.name)
    )
    return records.where(all_not_null("hour_utc")).union(restored)


def find_uncleaned_area_codes(records: DataFrame) -> DataFrame:
    """Find stored area codes that bypassed cleaning, with the totals reported under each.

    The report matches areas by exact string, so records under " dk1" are missing from "DK1".
    """
    raw_code_stats = records.groupBy(F.col("price_area").alias("spelling")).agg(
        F.count("*").alias("n_records"),
        F.count("spot_price_eur").alias("n_prices"),
        F.sum(finite_or_null("production_mwh")).alias("production_mwh"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    normalized = raw_code_stats.select(clean_area("spelling").alias("area"), "*")
    return normalized.where(F.col("area") != F.col("spelling"))


def build_refetch_requests(responses: DataFrame) -> DataFrame:
    """Build new requests for the date ranges that never received a complete response.

    A response is complete if its record count reaches its ``total`` or, without a total, is below
    its row limit. ``row_limit`` is raised to fit the range, or doubled if the size is unknown.
    ``reason`` is "cut_short", or "unanswered" if no response contained a records array.
    """
    range_responses = responses.where(
        is_feed_request() & all_not_null(*REQUEST_KEY)
    ).select(
        *REQUEST_KEY, "row_limit", F.when(succeeded(), F.col("body")).alias("body")
    )
    parsed = parse_json_document(range_responses, BODY).select(
        *REQUEST_KEY,
        F.col("row_limit").cast("bigint"),
        F.array_size(BODY.member(RECORDS, "array<variant>")).alias("n_records"),
        BODY.number(TOTAL).try_cast("bigint").alias("total"),
    )
    n_records = F.col("n_records")
    row_limit = F.col("row_limit")
    is_complete = F.coalesce(
        n_records >= F.col("total"), n_records < row_limit, F.lit(False)
    )
    required_limit = F.coalesce("total", F.when(n_records.isNotNull(), 2 * row_limit))
    return (
        parsed.groupBy(*REQUEST_KEY)
        .agg(
            F.max(
                F.greatest(required_limit.try_cast("int"), row_limit.cast("int"))
            ).alias("row_limit"),
            F.when(F.count(n_records) > 0, "cut_short")
            .otherwise("unanswered")
            .alias("reason"),
            F.count("*").alias("n_attempts"),
            F.bool_or(is_complete).alias("answered"),
        )
        .where(~F.col("answered"))
        .drop("answered")
    )
