"""Lookback windows that avoid sorting a series' entire history in one task.

A series is split into buckets that are sorted independently. The lookback rows that each bucket
needs are replicated into it and dropped after the window is evaluated.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spotwatt.functions.times import to_micros
from spotwatt.scaling.shuffles import get_shuffle_partitions

TIME_BUCKET_SIZE = timedelta(weeks=10)


def add_previous_value(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Add ``previous``: the preceding row's time and value, if it is within ``lookback``."""
    bucket_us = to_micros(max(TIME_BUCKET_SIZE, lookback))
    time_us = F.unix_micros(time_col)
    row_bucket, last_bucket = (
        _time_bucket_start(time_us + offset, bucket_us)
        for offset in (0, to_micros(lookback))
    )
    window = Window.partitionBy(*key, "stretch").orderBy(time_col)
    within_lookback = time_us - F.unix_micros(F.col("previous")[time_col]) <= to_micros(
        lookback
    )
    return (
        df.withColumn(
            "stretch", F.explode(F.sequence(row_bucket, last_bucket, F.lit(bucket_us)))
        )
        .withColumn("previous", F.lag(F.struct(time_col, value_col)).over(window))
        .where(F.col("stretch") == row_bucket)
        .withColumn("previous", F.when(within_lookback, F.col("previous")))
        .drop("stretch")
    )


def add_trailing_moments(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Add ``n``, ``mean`` and sample ``stddev`` over the ``lookback`` window before each row.

    The current row is excluded, and constant values have a standard deviation of exactly zero.
    Spark would recompute a sliding window frame for every row. With time buckets as long as the
    lookback, a row's window is instead the head of its own bucket plus the tail of the previous
    one, which takes only two running aggregates.
    """
    bucket_us = to_micros(lookback)
    time_us = F.unix_micros(time_col)
    bucket = _time_bucket_start(time_us, bucket_us) + F.when(
        F.col("lent"), bucket_us
    ).otherwise(0)
    bucket_window = Window.partitionBy(*key, "stretch")
    head_window = bucket_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = bucket_window.orderBy(F.desc("offset"))
    moments_df = (
        df.withColumn("lent", F.explode(F.lit([False, True])))
        .withColumns({"stretch": bucket, "offset": F.pmod(time_us, F.lit(bucket_us))})
        .withColumn(
            "head", _moments(F.when(~F.col("lent"), F.col(value_col)), head_window)
        )
        .withColumn(
            "tail", _moments(F.when(F.col("lent"), F.col(value_col)), tail_window)
        )
        .where(~F.col("lent"))
    )

    head, tail = F.col("head"), F.col("tail")
    n = head["n"] + tail["n"]
    mean = F.try_divide(head["n"] * head["mean"] + tail["n"] * tail["mean"], n)
    sum_of_squares = sum(
        m["n"] * (m["variance"] + (m["mean"] - mean) ** 2) for m in (head, tail)
    )
    has_variance = F.least(head["min"], tail["min"]) < F.greatest(
        head["max"], tail["max"]
    )
    stddev = F.when(has_variance, F.sqrt(sum_of_squares / (n - 1))).when(n > 1, 0.0)
    return moments_df.select(
        *df.columns, n.alias("n"), mean.alias("mean"), stddev.alias("stddev")
    )


def add_earlier_maximum(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` of strictly earlier ``lookup_df`` rows with the same key.

    This is an as-of join of distinct rows with a much smaller table. The rows are spread evenly
    across hash buckets regardless of key or time, and the lookup rows that set the running maximum
    are replicated to every bucket.
    """
    n_buckets = get_shuffle_partitions(df)
    running_max = F.max(value_col).over(Window.partitionBy(*key).orderBy(time_col))
    maxima_df = lookup_df.withColumn("rises", F.col(value_col) == running_max).where(
        "rises"
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("share")
    window = Window.partitionBy(*key, "share").orderBy(F.unix_micros(time_col))
    preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("share", F.pmod(F.xxhash64(*df.columns), F.lit(n_buckets)))
        .unionByName(
            maxima_df.select(*key, time_col, value_col, all_buckets),
            allowMissingColumns=True,
        )
        .withColumn("greatest", F.max(value_col).over(preceding_window))
        .where(F.col(value_col).isNull())
        .select(*df.columns, F.col("greatest").alias(value_col))
    )


def _time_bucket_start(time_us: Column, bucket_us: int) -> Column:
    """Return the start of the time bucket containing ``time_us``, in microseconds."""
    return time_us - F.pmod(time_us, F.lit(bucket_us))


def _moments(value: Column, window: WindowSpec) -> Column:
    return F.struct(
        F.count(value).over(window).alias("n"),
        F.coalesce(F.avg(value).over(window), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop(value).over(window), F.lit(0.0)).alias("variance"),
        F.min(value).over(window).alias("min"),
        F.max(value).over(window).alias("max"),
    )
