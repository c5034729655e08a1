"""Streaming views of the two topics, all independent of arrival order and batch boundaries."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.feeds import AREA, TOPICS, Topics
from spotwatt.functions.cleaning import clean_area
from spotwatt.functions.times import HOUR, SECOND, elapsed, period_number, utc_date
from spotwatt.operators.messages import (
    add_rejection_reason,
    is_accepted,
    extract_measurements,
    filter_topics,
)
from spotwatt.operators.parsing import (
    PAYLOAD,
    add_pushdown_barrier,
    parse_json_document,
)
from spotwatt.scaling.joins import anti_join_null_safe
from spotwatt.sources.layout import UNDATED_PARTITION, TableLayout
from spotwatt.sources.scratch import cached
from spotwatt.sources.tables import InputProgress, Table
from spotwatt.streaming.job import MaterializedView

LATEST_PRICES = TableLayout(
    "area string, hour_utc timestamp, spot_price double, sent_at timestamp",
    by_hash_of="area",
    small_parts=True,
)

REJECT_RATES = TableLayout("""
    topic string, window_start timestamp, n_messages bigint, n_rejected bigint,
    reject_rate double, alert boolean
    """)

HOURLY_MATCHES = TableLayout(
    """
    area string, hour_utc timestamp, price_at timestamp, production_at timestamp,
    status string, wait_seconds double
    """,
    by_day_of="hour_utc",
    by_hash_of="area",
)

FEED_GAPS = TableLayout(
    "topic string, area string, silent_from timestamp, resumed_at timestamp",
    by_day_of="resumed_at",
)


class PriceBoard(MaterializedView):
    """Maintains each area's price for its latest delivery hour. The state is one row per area.

    The table is hashed by area into ``n_buckets``, and a batch rewrites only the affected buckets.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics = TOPICS,
        n_buckets: int = 32,
    ) -> None:
        super().__init__(spark, folder)
        self.topics = topics
        self.board = self._table("board", replace(LATEST_PRICES, n_buckets=n_buckets))

    def transform(self, stream: DataFrame) -> DataFrame:
        """Rank by delivery hour first, so that a late message cannot overwrite a newer price."""
        order_cols = ("sent_at", "partition_no", "offset_no")
        prices = stream.where(F.col("topic") == self.topics.price)
        price_struct = F.struct(
            "hour_utc", *order_cols, F.col("spot_price_eur").alias("spot_price")
        )
        return (
            extract_measurements(prices, *order_cols, topics=self.topics)
            .groupBy("area")
            .agg(F.max(price_struct).alias("newest"))
            .select("area", "newest.hour_utc", "newest.spot_price", "newest.sent_at")
        )

    def store(self, batch: DataFrame, progress: InputProgress) -> None:
        """Upsert the batch by area."""
        _upsert(self.board, batch, ["area"], progress)

    def result(self) -> DataFrame:
        """Return the latest price for each area."""
        return self.board.read()


class RejectRates(MaterializedView):
    """Monitors the rate of invalid messages per topic in sliding windows over ``sent_at``.

    Late messages are counted, so by default windows never close. That costs four small state rows
    per topic and day; ``forget_after`` sets a watermark that evicts them and drops late rows.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics = TOPICS,
        length: str = "24 hours",
        slide: str = "6 hours",
        alert_percent: int = 5,
        forget_after: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.topics = topics
        self.length = length
        self.slide = slide
        self.alert_percent = alert_percent
        self.forget_after = forget_after
        self.rates = self._table("rates", REJECT_RATES)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Validate each message once, then count it in every window that contains it."""
        parsed = parse_json_document(stream.select("topic", "sent_at", "payload"))
        validated = add_rejection_reason(parsed, self.topics).withColumn(
            "rejected", ~is_accepted()
        )
        rejection_flags = add_pushdown_barrier(
            validated.select("topic", "sent_at", "rejected")
        )
        if self.forget_after is not None:
            rejection_flags = rejection_flags.withWatermark(
                "sent_at", self.forget_after
            )
        n_messages = F.col("n_messages")
        n_rejected = F.col("n_rejected")
        return (
            rejection_flags.groupBy(
                "topic", F.window("sent_at", self.length, self.slide)
            )
            .agg(
                F.count("*").alias("n_messages"),
                F.count_if("rejected").alias("n_rejected"),
            )
            .select(
                "topic",
                F.col("window.start").alias("window_start"),
                n_messages,
                n_rejected,
                (n_rejected / n_messages).alias("reject_rate"),
                (100 * n_rejected > self.alert_percent * n_messages).alias("alert"),
            )
        )

    def store(self, batch: DataFrame, progress: InputProgress) -> None:
        """Upsert the batch by topic and window start."""
        _upsert(self.rates, batch, ["topic", "window_start"], progress)

    def result(self) -> DataFrame:
        """Return all windows so far, including the latest, which are still incomplete."""
        return self.rates.read()


class HourlyMatches(MaterializedView):
    """Matches the first price message and the first production message of each area and hour.

    The delay between the two sides is unbounded, so a stream-stream join could never evict its
    state or emit an unmatched hour. Unmatched hours are kept in the stored table instead. Each
    day is hashed by area into ``n_buckets``, and a late message rewrites only its own bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics = TOPICS,
        n_buckets: int = 4,
    ) -> None:
        super().__init__(spark, folder)
        self.topics = topics
        self.matches = self._table(
            "matches", replace(HOURLY_MATCHES, n_buckets=n_buckets)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Map ``sent_at`` to ``price_at`` or ``production_at``, depending on the measurement."""
        sides = {"price_at": "spot_price_eur", "production_at": "production_mwh"}
        return extract_measurements(stream, "sent_at", topics=self.topics).select(
            "area",
            "hour_utc",
            *(
                F.when(F.col(value_col).isNotNull(), F.col("sent_at")).alias(ts_col)
                for ts_col, value_col in sides.items()
            ),
        )

    def store(self, batch: DataFrame, progress: InputProgress) -> None:
        """Merge the batch into the stored rows for its delivery days."""
        self.matches.merge(batch, _merge_matches, progress)

    def result(self) -> DataFrame:
        """Return every area and hour that either feed has reported."""
        return self.matches.read()


class FeedSilences(MaterializedView):
    """Detects gaps in which an area's feed sent nothing for longer than ``gap_threshold``.

    The stored gaps are the only state. They include two open-ended gaps per feed and area: one
    before its first message and one since its last. A message changes the state only if it falls
    inside a gap, which it splits. Gaps are partitioned by end date, so a batch rewrites the
    ongoing gaps, and rewrites a closed gap only if a late message falls inside it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics = TOPICS,
        gap_threshold: timedelta = 36 * HOUR,
    ) -> None:
        super().__init__(spark, folder)
        self.topics, self.patience = topics, gap_threshold
        self.silences = self._table("silences", FEED_GAPS)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Extract each message's area, dropping messages that have none."""
        parsed = parse_json_document(
            filter_topics(stream, self.topics).select("topic", "sent_at", "payload")
        )
        events = parsed.select(
            "topic", clean_area(PAYLOAD.text(AREA)).alias("area"), "sent_at"
        )
        return add_pushdown_barrier(events).where(F.col("area") != "")

    def store(self, batch: DataFrame, progress: InputProgress) -> None:
        """Replace each gap that contains messages from the batch with its remaining subintervals."""
        # No gap fits inside one period, so only each period's first and last messages are needed.
        periods = batch.groupBy(
            "topic", "area", period_number("sent_at", self.patience)
        )
        period_bounds = periods.agg(
            F.array(F.min("sent_at"), F.max("sent_at")).alias("ends")
        )
        with cached(
            period_bounds.select("topic", "area", F.explode("ends").alias("at"))
        ) as events:
            [min_date] = events.agg(utc_date(F.min("at")).cast("string")).first()
            stored_gaps = self.silences.read(
                lambda partition: partition >= (min_date or UNDATED_PARTITION)
            )
            self.silences.merge(
                self._splits(stored_gaps, events), _symmetric_difference, progress
            )

    def result(self) -> DataFrame:
        """Return all gaps so far; ``resumed_at`` is null for ongoing gaps."""
        max_event_time = (
            self.silences.read(UNDATED_PARTITION.__eq__)
            .agg(F.max("silent_from"))
            .scalar()
        )
        return self.silences.read().where(
            elapsed("silent_from", max_event_time, self.patience) > 1
        )

    def _splits(self, stored_gaps: DataFrame, events: DataFrame) -> DataFrame:
        """Return the gaps that contain an event, together with the subintervals that replace them."""
        start = F.col("silent_from")
        end = F.col("resumed_at")
        event_time = F.col("at")
        boundaries = F.concat(
            F.array(start), F.sort_array(F.collect_set(event_time)), F.array(end)
        )

        def build_interval(boundary: Column, index: Column) -> Column:
            next_boundary = F.col("edges")[index + 1]
            return F.struct(
                boundary.alias("silent_from"), next_boundary.alias("resumed_at")
            )

        intervals = F.transform(
            F.slice("edges", 1, F.size("edges") - 1), build_interval
        )
        return (
            events.join(stored_gaps, ["topic", "area"], "left")
            .where(
                (start.isNull() | (start < event_time))
                & (end.isNull() | (event_time < end))
            )
            .groupBy(*stored_gaps.columns)
            .agg(boundaries.alias("edges"))
            .select(
                "topic",
                "area",
                F.inline(F.array_append(intervals, F.struct(start, end))),
            )
            .where(
                (start.isNull() != end.isNull())
                | (elapsed(start, end, self.patience) > 1)
            )
        )


def _symmetric_difference(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Delete the rows of ``changes`` that are already stored, and insert the rest."""
    return (
        stored.union(changes)
        .groupBy(*stored.columns)
        .count()
        .where(F.col("count") == 1)
    )


def _merge_matches(stored: DataFrame, sides: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("production_at").isNull(), "price_only")
        .when(F.col("price_at").isNull(), "production_only")
        .otherwise("matched")
    )
    return (
        sides.union(stored.select(sides.columns))
        .groupBy("area", "hour_utc")
        .agg(
            F.min("price_at").alias("price_at"),
            F.min("production_at").alias("production_at"),
        )
        .withColumn("status", status)
        .withColumn("wait_seconds", elapsed("price_at", "production_at", SECOND))
    )


def _upsert(
    table: Table, updates: DataFrame, key_cols: list[str], progress: InputProgress
) -> None:
    with cached(updates):
        # Spark commits a batch's state only when it is evaluated, so force evaluation on replay too.
        updates.count()
        table.merge(
            updates,
            lambda old, new: new.unionByName(anti_join_null_safe(old, new, key_cols)),
            progress,
        )
