"""Jobs that compute market, category and index fund metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.candles import classify_candles
from wickline.operators.histories import compute_log_returns
from wickline.operators.holdings import compute_equal_weight_index
from wickline.operators.latest import get_end_of_day_histories
from wickline.operators.market import (
    compute_betas,
    compute_market_breadth,
    compute_mean_closes,
    find_top_movers,
    compute_turnover,
    compute_volume_quantiles,
)
from wickline.plans.inputs import read_bars, read_traded_bars
from wickline.sources.pages import extract_top_holdings
from wickline.sources.warehouse import Warehouse


def avg_price_all(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = date(2023, 1, 1),
    end_date: date = date(2023, 12, 31),
) -> DataFrame:
    """Compute each stock's average close in a date range, over all rows and over traded days only.

    The first average includes duplicates, intraday rows and zeros, so the difference shows how much
    they distort it.
    """
    return compute_mean_closes(
        Warehouse(spark, data_dir).read("stock_data"), start_date, end_date
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and gapping stocks per day, with the advance-decline line."""
    return compute_market_breadth(
        classify_candles(read_bars(Warehouse(spark, data_dir)))
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate beta against the equal-weight market for each stock with at least 60 returns."""
    return compute_betas(
        compute_log_returns(read_traded_bars(Warehouse(spark, data_dir)))
    )


def category_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly traded value and share volume by market and category, with subtotals.

    ``rollup_level`` is 0 for a category, 1 for a market and 2 for the month's total.
    """
    warehouse = Warehouse(spark, data_dir)
    return compute_turnover(
        get_end_of_day_histories(warehouse.read("stock_data")),
        warehouse.read("stock_list"),
    )


def category_top_movers(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Rank the best-performing stocks per category and month."""
    warehouse = Warehouse(spark, data_dir)
    return find_top_movers(
        read_traded_bars(warehouse), warehouse.read("stock_list"), count
    )


def volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly volume quantiles per category to compare a stock with its peers."""
    warehouse = Warehouse(spark, data_dir)
    return compute_volume_quantiles(read_bars(warehouse), warehouse.read("stock_list"))


def top_holdings_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index of the fund's ten largest holdings, with a base value of 100.

    Each day uses only the constituents known before that day, to avoid look-ahead bias.
    """
    warehouse = Warehouse(spark, data_dir)
    holdings = extract_top_holdings(warehouse.read("holdings_pages"))
    return compute_equal_weight_index(read_traded_bars(warehouse, holdings), holdings)
