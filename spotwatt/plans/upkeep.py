"""Maintenance jobs that reorganise, repair and refresh stored tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt import schemas
from spotwatt.feeds import TOPICS, Topics
from spotwatt.functions.times import DAY, days_between, period_number, period_start_time
from spotwatt.operators.cleaning import latest_fetched_readings
from spotwatt.operators.daily import DAY_KEY, compute_partial_aggregates
from spotwatt.operators.readings import deduplicate
from spotwatt.operators.reprocessing import Field, reprocess
from spotwatt.plans.hourly import store_rejected_records
from spotwatt.scaling.joins import anti_join_null_safe
from spotwatt.sources.layout import TableLayout
from spotwatt.sources.records import RecordTable
from spotwatt.sources.scratch import cached
from spotwatt.sources.tables import InputProgress, Table

BACKFILLED_READINGS_LAYOUT = TableLayout(
    """
    source_topic string, price_area string, hour_utc timestamp, production_type string,
    response_id bigint, amount double
    """,
    by_day_of="hour_utc",
    then_by=("price_area", "hour_utc"),
)

DAILY_AGGREGATES_LAYOUT = TableLayout(
    schemas.DAILY_AGGREGATES, by_day_of="date", small_parts=True
)


def store_history(records: DataFrame, path: str) -> DataFrame:
    """Write all records to a new table partitioned by ingestion date, and read it back."""
    table = RecordTable(records.sparkSession, path)
    table.create(records)
    return table.read()


def store_current_records(
    records: DataFrame, path: str, rejected_path: str
) -> DataFrame:
    """Write the latest record for each reading to a new Parquet table, and read it back.

    Records with an incomplete key (missing area or hour) are written to ``rejected_path``.
    """
    latest_df = deduplicate(schemas.conform_to_schema(records, schemas.MARKET_RECORDS))
    store_rejected_records(records, rejected_path)
    latest_df.write.parquet(str(path))
    return records.sparkSession.read.schema(latest_df.schema).parquet(str(path))


def store_reprocessed_records(
    records: DataFrame,
    path: str,
    extra_fields: Sequence[Field],
    topics: Topics = TOPICS,
) -> DataFrame:
    """Reprocess all payloads into a new Parquet table with extra columns, and read it back."""
    reprocessed_df = reprocess(records, extra_fields, topics)
    reprocessed_df.write.parquet(str(path))
    return records.sparkSession.read.schema(reprocessed_df.schema).parquet(str(path))


def backfill(
    responses: DataFrame, start: date, end: date, path: str, topics: Topics = TOPICS
) -> Table:
    """Backfill delivery dates from ``start`` to ``end`` (exclusive) from archived API responses.

    Readings are partitioned by delivery date rather than ingestion date. Every partition in the
    range is overwritten, even if the responses have no data for it. Other partitions are unchanged.
    """
    table = Table(responses.sparkSession, path, BACKFILLED_READINGS_LAYOUT)
    readings = latest_fetched_readings(responses, start, end, topics)
    table.replace_parts(readings, days_between(start, end))
    return table


def refresh_daily_aggregates(records: DataFrame, path: str) -> Table:
    """Recompute aggregates for delivery dates that have new records since the last refresh.

    The table stores the latest ingestion timestamp as a high-water mark. The bound is inclusive,
    since more records with the same timestamp may have arrived. Only partitions whose counts
    changed are rewritten, and the refresh is idempotent.

    Days with only prices or only production are stored too, since a late-arriving record may
    complete them. Use ``finalize_paired_metrics`` to derive the daily table.
    """
    table = Table(records.sparkSession, path, DAILY_AGGREGATES_LAYOUT)
    watermark = table.position("ingested_at")
    new_df = records
    if watermark is not None:
        new_df = records.where(
            F.col("ingested_at") >= F.timestamp_micros(F.lit(watermark))
        )
    day = period_number("hour_utc", DAY)
    max_ts, days = new_df.agg(
        F.unix_micros(F.max("ingested_at")), F.collect_set(day)
    ).first()
    if not days:
        return table
    # Unlike the isin filter on days, this predicate is pushed down to the scan.
    lower_bound = F.col("hour_utc") >= period_start_time(F.lit(min(days)), DAY)
    with cached(
        compute_partial_aggregates(
            records.where(lower_bound & day.isin(days)), "hour_utc"
        )
    ) as agg_df:
        stored_df = table.read(
            set(DAILY_AGGREGATES_LAYOUT.parts_of(agg_df)).__contains__
        )
        changed_df = anti_join_null_safe(
            agg_df, stored_df, [*DAY_KEY, "n_production", "n_prices"]
        )
        if changed_partitions := DAILY_AGGREGATES_LAYOUT.parts_of(changed_df):
            output_df = agg_df.where(
                DAILY_AGGREGATES_LAYOUT.part().isin(changed_partitions)
            )
            table.replace_parts(
                output_df, changed_partitions, InputProgress("ingested_at", max_ts)
            )
    return table
