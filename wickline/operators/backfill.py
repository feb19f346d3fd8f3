"""Determine which months of history still need to be backfilled."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    explode,
    expr,
    last_day,
    lit,
    replace,
    sequence,
    when,
)

from wickline.functions.text import normalize_stock_code
from wickline.functions.times import month_start
from wickline.operators.quotes import get_watchlist_codes
from wickline.sources.history import with_data_flag
from wickline.sources.schemas import END_OF_DAY

FAILED = "failed"
TODO = "todo"


def request_date(day: Column) -> Column:
    """Format the date's month as ``YYYYMM01`` for a history request."""
    return replace(month_start(day).cast("string"), lit("-"))


def get_backfill_status(
    watchlist: DataFrame,
    responses: DataFrame,
    stock_data: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Return fetch ``attempts``, ``stored_days`` and ``status`` per watchlist stock and month."""
    if last_month.replace(day=1) < first_month.replace(day=1):
        raise ValueError("last_month lies before first_month")
    start, end = (month_start(lit(day)) for day in (first_month, last_month))
    months = sequence(start, end, expr("INTERVAL 1 MONTH"))
    attempts = (
        with_data_flag(responses)
        .groupBy(normalize_stock_code("stock_code").alias("stock_code"), "request_date")
        .agg(count("*").alias("attempts"), bool_or("has_data").alias("fetched"))
    )
    # A bitmask with one bit per day of the month counts distinct days in a single small aggregate.
    day_bit = expr("shiftleft(1L, dayofmonth(trade_date))")
    stored_day_counts = (
        stock_data.filter(col("trade_time") == END_OF_DAY)
        .filter(col("trade_date").between(start, last_day(end)))
        .groupBy("stock_code", month_start("trade_date").alias("month"))
        .agg(bit_count(bit_or(day_bit)).cast("bigint").alias("stored_days"))
    )
    status = (
        when(col("fetched"), "fetched")
        .when(col("stored_days") > 0, "stored")
        .when(col("attempts") > 0, FAILED)
        .otherwise(TODO)
    )
    return (
        get_watchlist_codes(watchlist)
        .withColumn("month", explode(months))
        .join(stored_day_counts, ["stock_code", "month"], "left")
        .withColumn("request_date", request_date(col("month")))
        .join(attempts, ["stock_code", "request_date"], "left")
        .fillna(0, ["attempts", "stored_days"])
        .select(
            "stock_code",
            "request_date",
            "attempts",
            "stored_days",
            status.alias("status"),
        )
    )
