"""The most recent observations in the record table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.columns import ColumnOrName, all_not_null
from spotwatt.functions.numbers import sum_skipping_nan
from spotwatt.functions.times import utc_date

# Number of most recent rows shown in the report.
PRICE_ROWS = 20
PRODUCTION_ROWS = 50


def latest_prices(
    records: DataFrame, limit: int = PRICE_ROWS, clock: str = "ingested_at"
) -> DataFrame:
    """Return the latest spot prices across all areas; ``place`` 1 is the most recent."""
    prices = records.where(all_not_null("spot_price_eur", clock))
    return _latest_records(
        prices, limit, clock, F.col("spot_price_eur").alias("spot_price")
    )


def latest_production(
    records: DataFrame, limit: int = PRODUCTION_ROWS, clock: str = "ingested_at"
) -> DataFrame:
    """Return the latest production records across all areas; ``place`` 1 is the most recent."""
    production = records.where(all_not_null("production_mwh", clock))
    return _latest_records(
        production, limit, clock, "production_type", "production_mwh"
    )


def production_by_type(production: DataFrame) -> DataFrame:
    """Sum :func:`latest_production` by day, area and type, excluding rows with a null key."""
    key = ("date", "area", "production_type")
    return (
        production.where(all_not_null(*key))
        .groupBy(*key)
        .agg(sum_skipping_nan("production_mwh").alias("production_mwh"))
        .orderBy(*key)
    )


def _latest_records(
    records: DataFrame, limit: int, clock: str, *value_cols: ColumnOrName
) -> DataFrame:
    """Rank the latest records. Top-N runs per partition, so only ``limit`` rows are numbered."""
    sort_keys = (F.desc(clock), "event_id")
    top_rows = records.orderBy(*sort_keys).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"),
        "event_id",
        utc_date(clock).alias("date"),
        F.col("price_area").alias("area"),
        *value_cols,
        F.col("source_topic").alias("source"),
    )
