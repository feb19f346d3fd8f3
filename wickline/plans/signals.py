"""Jobs for price rises, oscillator crosses, volume classes and the combined indicator table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wickline.operators.candles import is_close_in_range
from wickline.operators.crosses import kd_crosses
from wickline.operators.indicators import (
    INDICATOR_COLUMNS,
    find_confirmed_crosses,
    filter_to_lookback,
    with_indicators,
)
from wickline.operators.latest import STOCK_DAY, current_listings
from wickline.operators.rises import (
    RISE_COUNT_THRESHOLD,
    count_latest_rises,
    count_rises_by_date,
    find_rising_streaks,
)
from wickline.operators.smoothing import stochastic_oscillator
from wickline.operators.volume import classify_volumes
from wickline.plans.inputs import read_bars, read_traded_bars
from wickline.sources.warehouse import Warehouse


def rising_stocks(
    spark: SparkSession, data_dir: str, *, target_date: date = date(2023, 12, 31)
) -> DataFrame:
    """List the stocks that rose in more than three of their last five records as of a date.

    Every stored quote counts as a record, including duplicates and intraday rows.
    """
    quotes = (
        Warehouse(spark, data_dir)
        .read("stock_data")
        .filter(col("trade_date") <= target_date)
    )
    return count_latest_rises(quotes).filter(
        col("days_price_up") > RISE_COUNT_THRESHOLD
    )


def rising_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rising-stocks screen for every stock and date."""
    rise_counts = count_rises_by_date(Warehouse(spark, data_dir).read("stock_data"))
    return rise_counts.withColumn(
        "is_rising", col("days_price_up") > RISE_COUNT_THRESHOLD
    )


def rising_streaks(
    spark: SparkSession, data_dir: str, *, min_rises: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_rises`` consecutive higher closes in each stock's traded bars.

    ``growth`` is the streak's last close divided by the close before its first rise.
    """
    return find_rising_streaks(read_traded_bars(Warehouse(spark, data_dir)), min_rises)


def kd_cross_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stochastic oscillator crosses for all stocks and dates.

    K rising through D from below 20 is a golden cross; K falling through D from above 80 is a death
    cross.
    """
    bars = read_bars(Warehouse(spark, data_dir))
    return kd_crosses(bars).select(*STOCK_DAY, "result")


def kd_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine-bar stochastic oscillator from the bars, without relying on vendor values."""
    bars = read_bars(Warehouse(spark, data_dir))
    return stochastic_oscillator(bars.filter(is_close_in_range()))


def volume_type_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and classify the volume of every bar for every configured window length."""
    store = Warehouse(spark, data_dir)
    bars = read_bars(store)
    return classify_volumes(
        bars, store.read("trading_calendar"), store.read("volume_thresholds")
    )


def _compute_indicators(
    store: Warehouse, years: Sequence[int] | None = None
) -> DataFrame:
    """Compute indicators over all bars, or over the span of ``years`` plus the lookback it needs."""
    if years:
        bars = read_bars(store, through=date(max(years), 12, 31))
        bars = filter_to_lookback(bars, lit(date(min(years), 1, 1)))
    else:
        bars = read_bars(store)
    calendar = store.read("trading_calendar")
    thresholds = store.read("volume_thresholds")
    return with_indicators(bars, calendar, thresholds).select(*INDICATOR_COLUMNS)


def indicator_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build one table with every bar's candle class, averages, rises, cross and volume class.

    Publishes ``indicators`` partitioned by year, overwriting only ``years`` if given. Lookback
    windows still include bars from earlier years.
    """
    store = Warehouse(spark, data_dir, output_dir)
    indicators = _compute_indicators(store, years)
    year = F.year("trade_date")
    if years is not None:
        indicators = indicators.filter(year.isin(*years))
    partitions = store.partitions("indicators") if years is None else years
    with store.publish() as changes:
        return changes.replace_partitions(
            "indicators", indicators, year, partitions, STOCK_DAY
        )


def confirmed_kd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List oscillator crosses confirmed by heavy volume and a candle in the same direction.

    The confirmation must occur on the bar of the cross or one of the next two bars.
    """
    store = Warehouse(spark, data_dir)
    stock_names = current_listings(store.read("stock_list")).select(
        "stock_code", "stock_name"
    )
    return find_confirmed_crosses(_compute_indicators(store)).join(
        stock_names, "stock_code", "left"
    )
