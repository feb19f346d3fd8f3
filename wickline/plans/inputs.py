"""Readers for the daily bars that most jobs use as input."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.operators.latest import get_daily_histories, filter_by_stocks, traded
from wickline.sources.warehouse import Warehouse


def has_deduplicated_bars(warehouse: Warehouse) -> bool:
    """Return whether the table metadata marks the stored bars as unique per stock and date."""
    return warehouse.facts("daily_bars").get("one_per_day", False)


def read_bars(
    warehouse: Warehouse, stocks: DataFrame | None = None, through: date | None = None
) -> DataFrame:
    """Read one bar per stock and date, optionally filtered by stock and inclusive end date."""
    bars = warehouse.read("daily_bars")
    if through is not None:
        bars = bars.filter(col("trade_date") <= through)
    if has_deduplicated_bars(warehouse):
        return filter_by_stocks(bars, stocks)
    return get_daily_histories(bars, "bar_id", stocks)


def read_traded_bars(
    warehouse: Warehouse, stocks: DataFrame | None = None
) -> DataFrame:
    """Return the bars from :func:`read_bars` that have a positive close."""
    return traded(read_bars(warehouse, stocks))
