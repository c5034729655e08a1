"""Track revisions to each reading's value over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.feeds import TOPICS, Topics
from spotwatt.functions.columns import null_safe_join_condition
from spotwatt.functions.numbers import is_finite
from spotwatt.functions.times import midnight, utc_date
from spotwatt.operators.readings import feed_measure, has_area_and_hour
from spotwatt.scaling.shuffles import get_shuffle_partitions
from spotwatt.schemas import ARRIVAL_ORDER, READING_KEY
from spotwatt.sources.scratch import materialize

# Reading keys are hashed into this many buckets to detect skew. A bucket is skewed if its row
# count exceeds both SKEW_ROW_THRESHOLD and SKEW_FACTOR times the mean bucket size.
NUM_BUCKETS = 4096
SKEW_ROW_THRESHOLD = 100_000
SKEW_FACTOR = 2


def build_revision_history(
    records: DataFrame, topics: Topics = TOPICS, crowd_rows: int = SKEW_ROW_THRESHOLD
) -> DataFrame:
    """Return one row per reading version: a run of consecutive records with the same amount.

    A version is valid from its first record until the next version starts. Detecting versions
    needs a window per reading, which a single task must sort. Skewed keys are instead
    range-partitioned by arrival order, and their versions are merged across partitions.
    """
    readings = records.where(
        has_area_and_hour() & is_finite(feed_measure(topics))
    ).select(*READING_KEY, *ARRIVAL_ORDER, feed_measure(topics).alias("amount"))
    bucket = F.pmod(F.xxhash64(*READING_KEY), F.lit(NUM_BUCKETS))
    bucket_sizes = dict(readings.groupBy(bucket).count().collect())
    skew_threshold = max(
        crowd_rows, SKEW_FACTOR * sum(bucket_sizes.values()) / NUM_BUCKETS
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return _compute_versions(readings)
    unskewed_versions = _compute_versions(readings.where(~bucket.isin(skewed_buckets)))
    return unskewed_versions.union(
        _compute_skewed_versions(readings.where(bucket.isin(skewed_buckets)))
    )


def find_restated_days(
    records: DataFrame, as_of: date, topics: Topics = TOPICS
) -> DataFrame:
    """Find delivery days before ``as_of`` whose values have changed since the start of that date.

    Each reading counts once, comparing its latest finite value at the cutoff with its current one.
    ``n_added`` counts readings that arrived later, and ``n_revised`` those whose value changed.
    """
    cutoff = F.lit(midnight(as_of))
    ordered_amount = F.struct(*ARRIVAL_ORDER, feed_measure(topics).alias("amount"))
    readings = (
        records.where(
            has_area_and_hour()
            & is_finite(feed_measure(topics))
            & (F.col("hour_utc") < cutoff)
        )
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.when(F.col("ingested_at") < cutoff, ordered_amount))[
                "amount"
            ].alias("earlier"),
            F.max(ordered_amount)["amount"].alias("current"),
        )
    )
    is_price = F.col("source_topic") == topics.price
    earlier = F.col("earlier")
    current = F.col("current")
    return (
        readings.groupBy(
            utc_date("hour_utc").alias("date"), F.col("price_area").alias("area")
        )
        .agg(
            F.count_if(earlier.isNull()).alias("n_added"),
            F.count_if(earlier != current).alias("n_revised"),
            F.sum(F.when(~is_price, earlier)).alias("earlier_production"),
            F.sum(F.when(~is_price, current)).alias("total_production"),
            F.avg(F.when(is_price, earlier)).alias("earlier_price"),
            F.avg(F.when(is_price, current)).alias("avg_price"),
        )
        .where(F.col("n_added") + F.col("n_revised") > 0)
    )


def _compute_versions(readings: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Compute the versions of each reading, further partitioned by any ``extra_key_cols``."""
    key_cols = (*READING_KEY, *extra_key_cols)
    arrival_window = Window.partitionBy(*key_cols).orderBy(*ARRIVAL_ORDER)
    unbounded_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = readings.withColumns(
        {
            "repeats": F.col("amount").eqNullSafe(F.lag("amount").over(arrival_window)),
            "row_no": F.row_number().over(arrival_window),
            "n_rows": F.count("*").over(unbounded_window),
        }
    ).where(~F.col("repeats"))
    next_row_no = F.coalesce(F.lead("row_no").over(arrival_window), F.col("n_rows") + 1)
    return version_starts.select(
        *key_cols,
        F.row_number().over(arrival_window).alias("version_no"),
        "amount",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(arrival_window).alias("valid_to"),
        (next_row_no - F.col("row_no")).alias("n_copies"),
    )


def _compute_skewed_versions(readings: DataFrame) -> DataFrame:
    """Compute the result of :func:`_compute_versions`, splitting each key's rows across tasks."""
    partitioned = readings.repartitionByRange(
        get_shuffle_partitions(readings), *READING_KEY, *ARRIVAL_ORDER
    )
    runs = materialize(
        _compute_versions(
            partitioned.withColumn("slice", F.spark_partition_id()), "slice"
        )
    )

    slice_key = (*READING_KEY, "slice")
    slice_stats = runs.groupBy(*slice_key).agg(
        F.count("*").alias("n_runs"),
        F.min_by("amount", "version_no").alias("opens_with"),
        F.max_by("amount", "version_no").alias("closes_with"),
        F.min("valid_from").alias("opens_at"),
    )
    slice_window = Window.partitionBy(*READING_KEY).orderBy("slice")
    continues_run = F.col("opens_with").eqNullSafe(
        F.lag("closes_with").over(slice_window)
    )
    boundaries = slice_stats.withColumn(
        "n_new", F.col("n_runs") - continues_run.cast("int")
    ).select(
        *slice_key,
        (F.sum("n_new").over(slice_window) - F.col("n_runs")).alias("shift"),
        F.lead("opens_at").over(slice_window).alias("next_slice_at"),
    )

    partial_versions = runs.alias("run").join(
        boundaries.alias("seam"), null_safe_join_condition("run", "seam", slice_key)
    )
    version_no = (F.col("version_no") + F.col("shift")).cast("int").alias("version_no")
    return partial_versions.groupBy(
        *(f"run.{name}" for name in READING_KEY), version_no, "amount"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by(F.coalesce("valid_to", "next_slice_at"), "run.slice").alias(
            "valid_to"
        ),
        F.sum("n_copies").alias("n_copies"),
    )
