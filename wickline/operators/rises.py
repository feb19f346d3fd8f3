"""Price rise counts over each stock's latest records, and streaks of consecutive rises."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
)

from wickline.operators.histories import by_date, trailing_window, lag_by_stock
from wickline.operators.latest import STOCK, STOCK_DAY
from wickline.operators.skew import transform_with_skew_split

# A stock is rising if more than RISE_COUNT_THRESHOLD of its last RECENT_RECORDS records rose.
RECENT_RECORDS = 5
RISE_COUNT_THRESHOLD = 3

RECORD_ORDER = ("trade_date", "trade_time", "record_id")


def _get_latest_records(
    stock_data: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` records per key.

    Spark applies the rank filter both before and after the shuffle.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, RECORD_ORDER))
    ranked = stock_data.withColumn("recency", row_number().over(newest_first))
    return ranked.filter(col("recency") <= limit).drop("recency")


def _count_rises_per_day(records: DataFrame, window_size: int) -> DataFrame:
    stock_window = Window.partitionBy("stock_code").orderBy(*RECORD_ORDER)
    window_columns = {
        "rose": col("c") > lag("c").over(stock_window),
        "next_date": lead("trade_date").over(stock_window),
    }
    rise_count = count_if("rose").over(stock_window.rowsBetween(1 - window_size, 0))
    return (
        records.withColumns(window_columns)
        .withColumn("days_price_up", rise_count.cast("int"))
        .filter("next_date IS DISTINCT FROM trade_date")
    )


def count_latest_rises(
    stock_data: DataFrame, records: int = RECENT_RECORDS
) -> DataFrame:
    """Count the closing price rises in each stock's latest records as ``days_price_up``."""
    # Counting rises in the last N records needs only the last N + 1, regardless of history length.
    rise_counts = _count_rises_per_day(
        _get_latest_records(stock_data, STOCK, records + 1), records
    )
    return rise_counts.filter(col("next_date").isNull()).select(
        "stock_code", "days_price_up"
    )


def count_rises_by_date(
    stock_data: DataFrame, records: int = RECENT_RECORDS
) -> DataFrame:
    """Compute :func:`count_latest_rises` as of the end of each of a stock's trade dates."""
    pruned = transform_with_skew_split(
        stock_data,
        "record_id",
        lambda hot_rows: _get_latest_records(hot_rows, STOCK_DAY, records + 1),
    )
    return _count_rises_per_day(pruned, records).select(*STOCK_DAY, "days_price_up")


def with_recent_rises(bars: DataFrame, records: int = RECENT_RECORDS) -> DataFrame:
    """Add ``days_price_up`` to current bars."""
    return (
        bars.withColumn("_rose", col("close_price") > lag_by_stock("close_price"))
        .withColumn(
            "days_price_up",
            count_if("_rose").over(trailing_window(records)).cast("int"),
        )
        .drop("_rose")
    )


def find_rising_streaks(traded_bars: DataFrame, min_rises: int) -> DataFrame:
    """Find every maximal streak of at least ``min_rises`` consecutive higher closes."""
    is_rise = coalesce(col("close_price") > col("close_before"), lit(False))
    return (
        traded_bars.withColumn("close_before", lag_by_stock("close_price"))
        .withColumn("breaks", count_if(~is_rise).over(by_date()))
        .filter(is_rise)
        .groupBy("stock_code", "breaks")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").cast("int").alias("rises"),
            (F.max("close_price") / F.min("close_before")).alias("growth"),
        )
        .filter(col("rises") >= min_rises)
        .drop("breaks")
    )
