"""Exact medians of groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.scaling.joins import Lookup
from spotwatt.sources.scratch import materialize

# Maximum number of distinct values per group that a single task may sort.
MAX_SORTED_VALUES = 1_000_000

# Number of ranges that a group's values are split into on each narrowing pass.
NUM_RANGES = 64


def compute_exact_medians(
    df: DataFrame, key: str, value_col: str, max_sorted_values: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Return the exact ``median`` of finite values for each non-null key.

    For an even number of values, this is the mean of the middle two.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This
    function first counts equal values. While a group has more than ``max_sorted_values`` distinct
    values, it is split into ranges at approximate quantiles, and each range without a middle value
    is collapsed to one weighted value. The middle values and their ranks are preserved, so the
    result is exact.
    """
    weighted_df = df.groupBy(key, F.col(value_col).alias("value")).agg(
        F.count("*").alias("weight")
    )
    weighted_df = materialize(weighted_df)
    while _get_max_group_size(weighted_df, key) > max(
        max_sorted_values, 4 * NUM_RANGES
    ):
        weighted_df = materialize(_collapse_outer_ranges(weighted_df, key))
    middle_df = _flag_median_candidates(weighted_df, key).where("holds_middle")
    return middle_df.groupBy(key).agg(
        (F.min("value") / 2 + F.max("value") / 2).alias("median")
    )


def _get_max_group_size(df: DataFrame, key: str) -> int:
    return df.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def _flag_median_candidates(df: DataFrame, key: str) -> DataFrame:
    """Flag the weighted values that have at most half of their group's weight on either side."""
    window = Window.partitionBy(key).orderBy("value")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = F.sum("weight").over(window)
    total = F.sum("weight").over(full_window)
    preceding = cumulative - F.col("weight")
    return df.withColumn(
        "holds_middle", (2 * preceding <= total) & (2 * cumulative >= total)
    )


def _collapse_outer_ranges(df: DataFrame, key: str) -> DataFrame:
    quantiles = [step / NUM_RANGES for step in range(1, NUM_RANGES)]
    bounds_df = df.groupBy(key).agg(
        F.percentile_approx("value", quantiles).alias("cuts")
    )
    range_no = F.array_size(F.filter("cuts", lambda bound: bound <= F.col("value")))
    binned_df = (
        Lookup(bounds_df, [key])
        .attach_to(df)
        .withColumn("range_no", range_no)
        .drop("cuts")
    )
    totals_df = binned_df.groupBy(key, "range_no").agg(
        F.min("value").alias("value"), F.sum("weight").alias("weight")
    )
    ranges_df = materialize(_flag_median_candidates(totals_df, key))
    middle_df = Lookup(ranges_df.where("holds_middle"), [key, "range_no"]).attach_to(
        binned_df, "left_semi"
    )
    outer_df = ranges_df.where(~F.col("holds_middle"))
    return middle_df.select(df.columns).union(outer_df.select(df.columns))
