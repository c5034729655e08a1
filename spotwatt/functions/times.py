"""Date and time helpers. All use UTC unless given a time zone, regardless of the session's zone."""

import calendar
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotwatt.functions.columns import ColumnOrName

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The feeds' delivery hour format, with "T" or a space between date and time.
HOUR_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def midnight(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time(), UTC)


def months_before(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def days_between(start: date, end: date) -> list[date]:
    """List the dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return [start + DAY * offset for offset in range((end - start).days)]


def period_number(instant: ColumnOrName, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` from the Unix epoch to a timestamp."""
    return F.floor(F.unix_seconds(instant) / duration.total_seconds())


def period_start_time(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given :func:`period_number`."""
    return F.timestamp_micros(period_index.cast("bigint") * to_micros(duration))


def shift_timestamp(instant: ColumnOrName, offset: timedelta) -> Column:
    """Add an offset to a timestamp. Unlike adding an interval, this ignores the session time zone."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(offset))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def week_start(instant: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def month_start(instant: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def whole_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return period_start_time(period_number(instant, HOUR), HOUR)


def hour_of_day(instant: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_number(instant, HOUR), F.lit(24)).cast("int")


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= int(calendar.SATURDAY)


def day_start(day: ColumnOrName) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return period_start_time(F.unix_date(day), DAY)


def within_days(instant: Column, start: date, end: date) -> Column:
    """Check whether a timestamp falls in the UTC date range ``[start, end)``."""
    return (instant >= F.lit(midnight(start))) & (instant < F.lit(midnight(end)))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of the given unit."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def local_date(instant: ColumnOrName, zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(F.from_utc_timestamp(instant, zone))


def hours_in_local_day(day: ColumnOrName, zone: str) -> Column:
    """Return the number of hours in a local day: 24, or 23 or 25 on DST transitions."""
    start_utc = F.to_utc_timestamp(day_start(day), zone)
    end_utc = F.to_utc_timestamp(day_start(F.date_add(day, 1)), zone)
    return elapsed(start_utc, end_utc, HOUR).cast("int")


def parse_hour(text: ColumnOrName) -> Column:
    """Parse a feed's hour string as a UTC timestamp; null for malformed input or invalid dates."""
    # Computing epoch seconds from timestamp_ntz avoids a time zone lookup for every row.
    ts_ntz = F.regexp_extract(text, HOUR_PATTERN, 0).try_cast("timestamp_ntz")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, ts_ntz))


def parse_local_hour(text: ColumnOrName, zone: str) -> Column:
    """Parse a local hour string in ``zone`` to UTC; null if the time is ambiguous or nonexistent."""
    local_ts = parse_hour(text)
    utc_ts = F.to_utc_timestamp(local_ts, zone)
    prev_hour_matches, round_trips, next_hour_matches = (
        F.from_utc_timestamp(shift_timestamp(utc_ts, HOUR * offset), zone) == local_ts
        for offset in (-1, 0, 1)
    )
    return F.when(round_trips & ~prev_hour_matches & ~next_hour_matches, utc_ts)
