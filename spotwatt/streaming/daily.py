"""Daily metrics and market signals, updated incrementally from a stream.

A message may correct any past day, so no watermark could safely evict a day from Spark's state
store. These jobs keep partial aggregates in a table instead: each batch is aggregated separately
and merged into the stored aggregates for the affected days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt import schemas
from spotwatt.feeds import TOPICS, Topics
from spotwatt.functions.times import DAY, day_start, shift_timestamp, utc_date
from spotwatt.operators.daily import (
    add_tallies,
    filter_period,
    finalize_paired_metrics,
    period_start,
    compute_partial_aggregates,
)
from spotwatt.operators.messages import extract_measurements, filter_topics
from spotwatt.operators.signals import compute_market_signals
from spotwatt.plans.upkeep import DAILY_AGGREGATES_LAYOUT
from spotwatt.sources.batches import BatchFolder
from spotwatt.sources.layout import TableLayout
from spotwatt.sources.scratch import cached
from spotwatt.sources.tables import InputProgress
from spotwatt.streaming.job import MaterializedView

OPEN_AGGREGATES_LAYOUT = TableLayout(schemas.DAILY_AGGREGATES)
STREAM_TIME_KEY = "sent_at"

LATE_MESSAGES_LAYOUT = TableLayout("""
    topic string, partition_no bigint, offset_no bigint, sent_at timestamp,
    area string, hour_utc timestamp, production_mwh double, spot_price_eur double
    """)

SIGNALS_LAYOUT = TableLayout(
    "area string, n_days bigint, avg_price double, avg_production double, decision string"
)


class LiveDailyTable(MaterializedView):
    """Maintains price and production metrics per delivery day and area, read from the topics."""

    def __init__(
        self, spark: SparkSession, folder: str, topics: Topics = TOPICS
    ) -> None:
        super().__init__(spark, folder)
        self.topics = topics
        self.tallies = self._table("tallies", DAILY_AGGREGATES_LAYOUT)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Extract measurements from the messages."""
        return extract_measurements(stream_df, topics=self.topics)

    def store(self, batch_df: DataFrame, progress: InputProgress) -> None:
        """Merge the batch into the daily aggregates, including days still missing one feed."""
        self.tallies.merge(
            compute_partial_aggregates(batch_df, "hour_utc", "area"),
            add_tallies,
            progress,
        )

    def result(self) -> DataFrame:
        """Return metrics for each day and area with data from both feeds."""
        return finalize_paired_metrics(self.tallies.read())


class LiveSignals(MaterializedView):
    """Maintains the market signal for each area from a stream of records.

    Without ``as_of``, the lookback window rolls forward with the current date.
    """

    def __init__(
        self, spark: SparkSession, folder: str, as_of: date | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.as_of = as_of
        self.tallies = self._table("tallies", DAILY_AGGREGATES_LAYOUT)
        self.signals = self._table("signals", SIGNALS_LAYOUT)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Filter records to the lookback window and select the columns needed for aggregation."""
        recent_df = filter_period(stream_df, self.as_of)
        return recent_df.select(
            "ingested_at", "price_area", "production_mwh", "spot_price_eur"
        )

    def store(self, batch_df: DataFrame, progress: InputProgress) -> None:
        """Merge the batch, then recompute all signals because the market averages have changed."""
        self.tallies.merge(compute_partial_aggregates(batch_df), add_tallies, progress)
        daily_df = finalize_paired_metrics(
            self.tallies.read_days(period_start(self.as_of))
        )
        self.signals.replace(compute_market_signals(daily_df), progress)

    def result(self) -> DataFrame:
        """Return the current signals."""
        return self.signals.read()


class ClosedDays(MaterializedView):
    """Publishes each delivery day's final result once, when stream time is ``grace`` past its end.

    Stream time is the maximum ``sent_at`` across all messages, including late ones. It cannot be
    based on delivery hours, because prices arrive a day ahead of production. Only open days are
    kept as state. A message is late if it was sent after its day's closing time, or if it arrives
    after that day has closed. A watermark would silently drop late messages, so they are written
    to a separate table instead and every message is accounted for.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics = TOPICS,
        grace: timedelta = DAY,
    ) -> None:
        super().__init__(spark, folder)
        self.topics, self.grace = topics, grace
        self.open = self._table("open", OPEN_AGGREGATES_LAYOUT)
        self.closed = BatchFolder(spark, f"{folder}/closed", DAILY_AGGREGATES_LAYOUT)
        self.late = BatchFolder(spark, f"{folder}/late", LATE_MESSAGES_LAYOUT)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Filter by topic only, since messages without a measurement still advance stream time."""
        return filter_topics(stream_df, self.topics)

    def store(self, batch_df: DataFrame, progress: InputProgress) -> None:
        """Store late messages, aggregate the rest and publish the days that have closed.

        The open-day state is committed last so that a failed batch can be retried.
        """
        if self.open.covers(progress):
            return
        prev_stream_time = _timestamp_from_micros(self.open.position(STREAM_TIME_KEY))
        [stream_time_micros] = batch_df.agg(
            F.unix_micros(F.greatest(F.max("sent_at"), prev_stream_time))
        ).first()
        if stream_time_micros is None:
            return
        measurements_df = extract_measurements(
            batch_df, *schemas.MESSAGE_KEY, "sent_at", topics=self.topics
        )
        is_late = self._closing_time(utc_date("hour_utc")) <= F.greatest(
            "sent_at", prev_stream_time
        )
        daily_df = add_tallies(
            self.open.read(),
            compute_partial_aggregates(
                measurements_df.where(~is_late), "hour_utc", "area"
            ),
        )
        is_closed = self._closing_time(F.col("date")) <= _timestamp_from_micros(
            stream_time_micros
        )
        with cached(measurements_df), cached(daily_df):
            self.late.append(measurements_df.where(is_late), progress)
            self.closed.append(daily_df.where(is_closed), progress)
            self.open.replace(
                daily_df.where(~is_closed),
                progress,
                InputProgress(STREAM_TIME_KEY, stream_time_micros),
            )

    def result(self) -> DataFrame:
        """Return metrics for each closed day and area with data from both feeds."""
        return finalize_paired_metrics(self.closed.read())

    def _closing_time(self, day: Column) -> Column:
        return shift_timestamp(day_start(day), DAY + self.grace)


def _timestamp_from_micros(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
