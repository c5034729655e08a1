"""Daily price and production aggregates per area.

The two feeds never share a record, so a row-level join would fan out both sides. They are combined
only at the daily grain, in a single aggregation that needs one scan and no join.

``clock`` is the timestamp column that determines a record's date: ``ingested_at`` for ingestion
time, or ``hour_utc`` for power delivery time.
"""

import operator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.columns import all_not_null
from spotwatt.functions.numbers import finite_or_null, nan_as_null
from spotwatt.functions.times import midnight, months_before, today, utc_date
from spotwatt.scaling.numbering import add_sequential_ids
from spotwatt.schemas import INGEST_DATE

# The report's lookback in calendar months, and the day count below which an area gets a warning.
PERIOD_MONTHS = 2
MIN_DAYS = 3

DAY_KEY = ("date", "area")
PARTIAL_AGGREGATE_COLUMNS = ("production_sum", "n_production", "price_sum", "n_prices")


def period_start(as_of: date | None = None, months: int = PERIOD_MONTHS) -> date:
    """Return the first day of the reporting period for ``as_of``, which defaults to today."""
    return months_before(as_of or today(), months)


def filter_period(
    records: DataFrame,
    as_of: date | None = None,
    months: int = PERIOD_MONTHS,
    clock: str = "ingested_at",
) -> DataFrame:
    """Keep records from the start of the period onward, including those after ``as_of``."""
    return filter_date_range(records, period_start(as_of, months), clock=clock)


def filter_date_range(
    records: DataFrame,
    start: date | None,
    end: date | None = None,
    clock: str = "ingested_at",
) -> DataFrame:
    """Keep records in the date range ``[start, end)``. Either bound may be None."""
    for bound, compare in ((start, operator.ge), (end, operator.lt)):
        if bound is None:
            continue
        records = records.where(compare(F.col(clock), F.lit(midnight(bound))))
        if clock == "ingested_at" and INGEST_DATE in records.columns:
            # Partition pruning requires a filter on the partition column itself.
            partition_col = F.col(INGEST_DATE)
            records = records.where(
                partition_col.isNull() | compare(partition_col, F.lit(bound))
            )
    return records


def compute_partial_aggregates(
    records: DataFrame, clock: str = "ingested_at", area_col: str = "price_area"
) -> DataFrame:
    """Sum and count each measure per day and area. NaN propagates to the sum.

    Partial aggregates are additive, so they can be stored and updated incrementally.
    """
    has_measure = (
        F.col("production_mwh").isNotNull() | F.col("spot_price_eur").isNotNull()
    )
    return (
        records.where(has_measure & F.col(clock).isNotNull())
        .groupBy(utc_date(clock).alias("date"), F.col(area_col).alias("area"))
        .agg(
            F.sum("production_mwh").alias("production_sum"),
            F.count("production_mwh").alias("n_production"),
            F.sum("spot_price_eur").alias("price_sum"),
            F.count("spot_price_eur").alias("n_prices"),
        )
    )


def add_tallies(some: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two sets of partial aggregates by summing them per day and area."""
    combined = some.unionByName(more)
    return combined.groupBy(*DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in PARTIAL_AGGREGATE_COLUMNS)
    )


def finalize_metrics(partials: DataFrame) -> DataFrame:
    """Derive ``total_production`` and ``avg_price`` from partial aggregates; null if no data."""
    return partials.select(
        *DAY_KEY,
        F.col("production_sum").alias("total_production"),
        F.try_divide("price_sum", "n_prices").alias("avg_price"),
        "n_production",
        "n_prices",
    )


def finalize_paired_metrics(partials: DataFrame) -> DataFrame:
    """Apply :func:`finalize_metrics` to rows with a non-null area and both measures."""
    has_both_measures = (F.col("n_production") > 0) & (F.col("n_prices") > 0)
    return finalize_metrics(
        partials.where(F.col("area").isNotNull() & has_both_measures)
    )


def daily_production(records: DataFrame, clock: str = "ingested_at") -> DataFrame:
    """Return total production per day and area. Null areas form their own group."""
    metrics = finalize_metrics(
        compute_partial_aggregates(records.where(all_not_null("production_mwh")), clock)
    )
    return metrics.select(
        *DAY_KEY, "total_production", F.col("n_production").alias("n_records")
    )


def daily_price(records: DataFrame, clock: str = "ingested_at") -> DataFrame:
    """Return the unweighted mean price per day and area. Null areas form their own group."""
    metrics = finalize_metrics(
        compute_partial_aggregates(records.where(all_not_null("spot_price_eur")), clock)
    )
    return metrics.select(*DAY_KEY, "avg_price", F.col("n_prices").alias("n_records"))


def daily_table(records: DataFrame, clock: str = "ingested_at") -> DataFrame:
    """Return total production and mean price for each day and area that has both."""
    return finalize_paired_metrics(compute_partial_aggregates(records, clock)).drop(
        "n_production", "n_prices"
    )


def daily_table_with_counts(
    records: DataFrame, clock: str = "ingested_at"
) -> DataFrame:
    """Return :func:`daily_table` plus ``n_records``, which includes records with no measure."""
    daily = records.groupBy(
        utc_date(clock).alias("date"), F.col("price_area").alias("area")
    ).agg(
        F.sum("production_mwh").alias("total_production"),
        F.avg("spot_price_eur").alias("avg_price"),
        F.count("*").alias("n_records"),
    )
    return daily.where(all_not_null(*daily.columns))


def finite_daily_table(records: DataFrame, clock: str = "ingested_at") -> DataFrame:
    """Build :func:`daily_table` from finite measures only, so that NaN does not propagate."""
    measures = {
        name: finite_or_null(name) for name in ("production_mwh", "spot_price_eur")
    }
    return daily_table(records.withColumns(measures), clock)


def unmatched_days(records: DataFrame, clock: str = "ingested_at") -> DataFrame:
    """Return the days and areas that have records but no daily table row, with the reason."""
    reason = (
        F.when(F.col("area").isNull(), "no_area")
        .when(F.col("n_prices") == 0, "no_price")
        .when(F.col("n_production") == 0, "no_production")
    )
    unmatched = compute_partial_aggregates(records, clock).where(reason.isNotNull())
    return unmatched.select(
        *DAY_KEY, reason.alias("reason"), "n_production", "n_prices"
    )


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Finalize the ``after`` aggregates and label each row "added", "updated" or "unchanged"."""
    n_values = F.col("n_production") + F.col("n_prices")
    previous_counts = finalize_paired_metrics(before).select(
        *DAY_KEY, n_values.alias("n_before")
    )
    change = (
        F.when(F.col("n_before").isNull(), "added")
        .when(F.col("n_before") != n_values, "updated")
        .otherwise("unchanged")
    )
    joined = finalize_paired_metrics(after).join(previous_counts, list(DAY_KEY), "left")
    return joined.select(
        *DAY_KEY, "total_production", "avg_price", change.alias("change")
    )


def area_summaries(daily: DataFrame) -> DataFrame:
    """Return each area's date range and the sums and counts of its non-NaN metrics."""
    price = nan_as_null("avg_price")
    production = nan_as_null("total_production")
    return daily.groupBy("area").agg(
        F.count("*").alias("n_days"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.sum(price).alias("price"),
        F.count(price).alias("n_price"),
        F.sum(production).alias("production"),
        F.count(production).alias("n_production"),
    )


def production_by_area(summaries: DataFrame) -> DataFrame:
    """Select total production from :func:`area_summaries`, using 0 where all values were NaN."""
    return summaries.select(
        "area", F.coalesce("production", F.lit(0.0)).alias("total_production")
    )


def area_series(daily: DataFrame, area: str) -> DataFrame:
    """Return one area's daily price and production, ordered by date."""
    area_daily = daily.where(F.col("area") == area)
    return area_daily.select("date", "avg_price", "total_production").orderBy("date")


def all_area_series(daily: DataFrame) -> DataFrame:
    """Return the :func:`area_series` of every area, ordered by area and date."""
    return daily.select("area", "date", "avg_price", "total_production").orderBy(
        "area", "date"
    )


def area_coverage(summaries: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Number :func:`area_summaries` by area; add low-coverage flags and the overall date range."""
    summaries = add_sequential_ids(
        summaries.select("area", "n_days", "first", "last").orderBy("area"), "place"
    )
    period = F.struct(
        F.min("first").alias("period_start"), F.max("last").alias("period_end")
    )
    return summaries.withColumn("period", summaries.agg(period).scalar()).select(
        "area",
        F.col("place").cast("int"),
        "n_days",
        (F.col("n_days") < min_days).alias("limited_range"),
        (F.col("n_days") == 1).alias("single_day"),
        "period.*",
    )
