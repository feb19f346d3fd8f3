"""Date and time arithmetic in exchange local time, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, expr, lit, localtimestamp, trunc

EXCHANGE_TIME_ZONE = "Asia/Taipei"


def exchange_now() -> Column:
    """Return the query start time in the exchange's time zone."""
    return convert_timezone(None, lit(EXCHANGE_TIME_ZONE), localtimestamp())


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return expr(f"INTERVAL '{count:d}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def in_months(day: str, month_starts: Iterable[date]) -> Column:
    """Check whether a date is in any of the months, using merged ranges for predicate pushdown."""
    months = set(month_starts)
    next_months = {(month + timedelta(days=31)).replace(day=1) for month in months}
    date_ranges = zip(sorted(months - next_months), sorted(next_months - months))
    predicates = (
        f"{day} >= DATE '{start}' AND {day} < DATE '{end}'"
        for start, end in date_ranges
    )
    return expr(" OR ".join(predicates) or "false")


def in_year(day: Column, year: int) -> Column:
    """Check whether a date is in the year, using a range for Parquet predicate pushdown."""
    start, end = (
        lit(f"{year:04d}-{month_day}").cast("date") for month_day in ("01-01", "12-31")
    )
    return day.between(start, end)
