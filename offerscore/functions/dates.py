"""UTC date helpers and the date ranges used by a run.

All functions are independent of the session time zone.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# Catalog snapshot lookback for past offers, in days before the run date.
CATALOG_HISTORY_DAYS = 31


def utc_day(ts_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(ts_col: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    seconds = F.unix_seconds(ts_col)
    return F.timestamp_seconds(seconds - F.pmod(seconds, SECONDS_PER_HOUR))


def utc_datetime(day: date, time_of_day: time = time.min) -> datetime:
    """Combine a date and a time (midnight by default) into a UTC datetime."""
    return datetime.combine(day, time_of_day, UTC)


def utc_now() -> datetime:
    return datetime.now(UTC)


def utc_today() -> date:
    return utc_now().date()


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def since(ts_col: str, day: date) -> Column:
    """Match timestamps on or after the UTC day. Supports Parquet predicate pushdown."""
    return F.col(ts_col) >= utc_datetime(day)


def until(ts_col: str, day: date) -> Column:
    """Match timestamps on or before the UTC day. Supports Parquet predicate pushdown."""
    return F.col(ts_col) < utc_datetime(day + ONE_DAY)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def covers(self, ts_col: str) -> Column:
        """Check whether a timestamp column falls within the range."""
        return since(ts_col, self.first) & until(ts_col, self.last)

    def includes(self, day: str) -> Column:
        """Check whether a date column falls within the range."""
        return F.col(day).between(self.first, self.last)

    def days(self) -> list[date]:
        return [
            self.first + ONE_DAY * i for i in range((self.last - self.first).days + 1)
        ]


def single_day_range(day: date) -> DateRange:
    return DateRange(day, day)


def event_month_range(run_date: date) -> DateRange:
    """Return the trailing month: after the same day of the previous month, through the run date.

    If the previous month is too short, that day is clamped to the end of the month.
    """
    prev_month_end = run_date.replace(day=1) - ONE_DAY
    one_month_ago = prev_month_end.replace(day=min(run_date.day, prev_month_end.day))
    return DateRange(one_month_ago + ONE_DAY, run_date)


def catalog_history_range(run_date: date) -> DateRange:
    """Return the snapshot date range used to look up the run's past offers."""
    return DateRange(run_date - ONE_DAY * CATALOG_HISTORY_DAYS, run_date - ONE_DAY)


def following_week_range(run_date: date) -> DateRange:
    """Return the seven days after the run date, used to evaluate the run's scores."""
    return DateRange(run_date + ONE_DAY, run_date + ONE_DAY * 7)
