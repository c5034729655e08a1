"""Compute current and historical signals by comparing each area with the overall market."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spotwatt.functions.numbers import round_half_even
from spotwatt.functions.signals import decision, describe_signal
from spotwatt.operators.daily import PERIOD_MONTHS, area_summaries
from spotwatt.scaling.shuffles import repartition_by_key
from spotwatt.sources.scratch import materialize

# Tolerance in EUR: a price must be more than this far below the market price to count as cheaper.
PRICE_MARGIN = 1e-6

SUM_COLUMNS = ("n_days", "avg_price", "total_production")


def market_means(daily: DataFrame) -> DataFrame:
    """Compute each area's mean daily price and production, alongside the market-wide means.

    NaN values are ignored. Market means are derived from the per-area sums and counts, so the
    daily table is computed once and all of its rows are weighted equally.
    """
    return compare_areas(materialize(area_summaries(daily)))


def compare_areas(summaries: DataFrame) -> DataFrame:
    """Compute :func:`market_means` from the output of ``area_summaries``, which is read twice."""
    market = summaries.agg(
        F.struct(
            F.try_divide(F.sum("price"), F.sum("n_price")).alias("global_avg_price"),
            F.try_divide(F.sum("production"), F.sum("n_production")).alias(
                "global_avg_production"
            ),
        )
    )
    return summaries.withColumn("market", market.scalar()).select(
        "area",
        "n_days",
        F.try_divide("price", "n_price").alias("avg_price"),
        F.try_divide("production", "n_production").alias("avg_production"),
        "market.*",
    )


def compute_market_signals(daily: DataFrame) -> DataFrame:
    """Return one ``decision`` per area, with the unrounded means it is based on."""
    return market_means(daily).select(
        "area", "n_days", "avg_price", "avg_production", decision().alias("decision")
    )


def format_signals(means: DataFrame) -> DataFrame:
    """Format :func:`market_means` as signals for display, with two decimals and descriptions."""
    signals = means.withColumn("decision", decision())
    return signals.withColumn("words", describe_signal("decision")).select(
        "area",
        round_half_even("avg_price", 2).alias("avg_price"),
        round_half_even("avg_production", 2).alias("avg_production"),
        "decision",
        "words.*",
    )


def signal_history(daily: DataFrame, months: int = PERIOD_MONTHS) -> DataFrame:
    """Return each area's end-of-day signal for every date in a daily table of finite values."""
    history = _compute_historical_signals(materialize(daily), months)
    area_window = Window.partitionBy("area").orderBy("as_of")
    return history.withColumn("previous_decision", F.lag("decision").over(area_window))


def signal_backtest(daily: DataFrame, months: int = PERIOD_MONTHS) -> DataFrame:
    """Backtest each decision by comparing its areas' next-day prices with the market price."""
    daily = materialize(daily)
    next_day_window = (
        Window.partitionBy("area").orderBy(F.unix_date("date")).rangeBetween(1, 1)
    )
    next_area_prices = daily.select(
        "area",
        F.col("date").alias("as_of"),
        F.max("avg_price").over(next_day_window).alias("next_price"),
    ).where(F.col("next_price").isNotNull())
    next_market_prices = daily.groupBy(F.date_sub("date", 1).alias("as_of")).agg(
        F.avg("avg_price").alias("next_market_price")
    )
    saving = F.col("next_market_price") - F.col("next_price")
    return (
        next_area_prices.join(
            _compute_historical_signals(daily, months), ["area", "as_of"]
        )
        .join(next_market_prices, "as_of")
        .groupBy("decision")
        .agg(
            F.count("*").alias("n_cases"),
            F.avg("next_price").alias("avg_next_price"),
            F.avg("next_market_price").alias("avg_next_market_price"),
            F.count_if(saving > PRICE_MARGIN).alias("n_cheaper"),
        )
    )


def _compute_historical_signals(daily: DataFrame, months: int) -> DataFrame:
    """Compute signals per ``as_of`` and area, for every date on which any area has data."""
    metrics = daily.withColumn("n_days", F.lit(1))
    daily_totals = metrics.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    global_means = (
        _compute_trailing_means(daily_totals, [], months)
        .join(daily_totals.select(F.col("date").alias("as_of")), "as_of")
        .select("as_of", "avg_price", "avg_production")
        .toDF("as_of", "global_avg_price", "global_avg_production")
    )
    area_means = _compute_trailing_means(
        repartition_by_key(metrics, "area"), ["area"], months
    )
    return area_means.join(global_means, "as_of").select(
        *area_means.columns, decision().alias("decision")
    )


def _compute_trailing_means(
    daily: DataFrame, key_cols: list[str], months: int
) -> DataFrame:
    """Compute trailing means for every ``as_of`` date whose lookback period contains data.

    Calendar months vary in length, so a window frame cannot express these periods. Instead, each
    period combines a suffix sum of its first month with prefix sums of the following months.
    """
    day = F.col("date")
    month = F.trunc("date", "month")
    prefix_window = Window.partitionBy(*key_cols, month).orderBy(day)
    suffix_window = Window.partitionBy(*key_cols, month).orderBy(day.desc())

    def get_last_as_of(start: Column) -> Column:
        shifted = F.add_months(start, months)
        return F.when(start == F.last_day(start), F.last_day(shifted)).otherwise(
            shifted
        )

    def build_partial_sums(
        first_as_of: Column, last_as_of: Column, window: WindowSpec
    ) -> Column:
        sums = (F.sum(name).over(window).alias(name) for name in SUM_COLUMNS)
        return F.struct(
            F.unix_date(first_as_of).alias("first"),
            F.unix_date(last_as_of).alias("last"),
            *sums
        )

    prefix_last_as_of = F.coalesce(
        F.lead(day).over(prefix_window) - 1, get_last_as_of(month - 1)
    )
    previous_date = F.coalesce(F.lag(day).over(prefix_window), month - 1)
    prefix_sums = build_partial_sums(day, prefix_last_as_of, prefix_window)
    suffix_sums = build_partial_sums(
        get_last_as_of(previous_date) + 1, get_last_as_of(day), suffix_window
    )
    return (
        daily.select(*key_cols, F.array(prefix_sums, suffix_sums).alias("pieces"))
        .select(*key_cols, F.inline("pieces"))
        .where("first <= last")
        .withColumn("as_of", F.explode(F.sequence("first", "last")))
        .groupBy(F.date_from_unix_date("as_of").alias("as_of"), *key_cols)
        .agg(
            F.sum("n_days").alias("n_days"),
            (F.sum("avg_price") / F.sum("n_days")).alias("avg_price"),
            (F.sum("total_production") / F.sum("n_days")).alias("avg_production"),
        )
    )
