"""Candlestick classification, resampling and OHLCV export jobs."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, struct

from wickline.functions.signals import PRICE_COLUMNS
from wickline.functions.times import in_year
from wickline.operators.audits import find_duplicate_days
from wickline.operators.candles import (
    classify_candles,
    compute_class_transitions,
    find_gap_fills,
    resample_candles,
)
from wickline.operators.latest import STOCK, STOCK_DAY
from wickline.operators.quotes import is_in_stocks
from wickline.operators.sequences import with_row_number
from wickline.plans.inputs import read_bars
from wickline.reporting import report_counts
from wickline.sources.warehouse import Warehouse

_CHUNK_ROWS = 20_000


def candlestick_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every daily candle relative to the stock's previous candle.

    ``up_down`` is 3 for a gap up, 2 if all four prices rose and 1 if only the close did. Declines
    use the corresponding negative values. It is 0 for an unchanged close and 99 if undetermined.
    """
    warehouse = Warehouse(spark, data_dir)
    duplicate_key_count = find_duplicate_days(warehouse.read("daily_bars")).count()
    report_counts("stock and date pairs", with_several_rows=duplicate_key_count)
    return classify_candles(read_bars(warehouse))


def candlestick_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each pair of consecutive candle classes, across all stocks."""
    bars = read_bars(Warehouse(spark, data_dir))
    return compute_class_transitions(classify_candles(bars))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily candles to weekly (Monday to Sunday) and monthly candles for charting."""
    return resample_candles(read_bars(Warehouse(spark, data_dir)))


def price_gap_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price gap with the date it was first filled, if any."""
    return find_gap_fills(read_bars(Warehouse(spark, data_dir)))


def ohlcv_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = 2024,
    stocks: str | Sequence[str] | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Export a year of stored candles for charting, numbered per stock in date order.

    Publishes ``ohlcv_<year>``, overwriting any previous export of that year. Stocks are
    hash-partitioned into sorted ``buckets``, so :func:`exported_series` reads only one partition.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = f"ohlcv_{year}"
    value_columns = [*PRICE_COLUMNS, "volume"]
    bars = warehouse.read("daily_bars").filter(
        in_year(col("trade_date"), year) & is_in_stocks(stocks)
    )
    series = with_row_number(
        bars.select("bar_id", *STOCK_DAY, *value_columns),
        STOCK,
        ["trade_date", "bar_id"],
        "seq_no",
    )
    bucket = crc32("stock_code") % buckets
    # Split very long series across files so that no single task has to write an entire series.
    chunked = series.withColumn(
        "file", struct(bucket, floor(col("seq_no") / _CHUNK_ROWS))
    )
    with warehouse.publish() as publication:
        return publication.replace_partitions(
            table,
            chunked.hint("rebalance", "file").select(
                "stock_code", "seq_no", "trade_date", *value_columns
            ),
            bucket,
            covering=warehouse.partitions(table),
            sort_by=["stock_code", "seq_no"],
            buckets=buckets,
        )


def exported_series(
    spark: SparkSession, data_dir: str, year: int, stock: str
) -> DataFrame:
    """Read one stock's candles in date order from a yearly OHLCV export."""
    warehouse = Warehouse(spark, data_dir)
    table = f"ohlcv_{year}"
    bucket = zlib.crc32(stock.encode()) % warehouse.facts(table).get("buckets", 1)
    return (
        warehouse.read(table, [bucket])
        .filter(col("stock_code") == stock)
        .orderBy("seq_no")
    )
