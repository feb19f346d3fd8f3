"""Compute all daily indicators and the composite signals derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

from wickline.functions.signals import (
    GOLDEN_CROSS,
    HEAVY_VOLUME,
    VERY_HEAVY_VOLUME,
    is_advance,
    is_decline,
)
from wickline.operators.averages import LOOK_BACK_DAYS, with_calendar_averages
from wickline.operators.candles import with_candle_class
from wickline.operators.crosses import with_kd_signal
from wickline.operators.histories import lead_by_stock
from wickline.operators.latest import STOCK_DAY
from wickline.operators.rises import with_recent_rises
from wickline.operators.volume import with_volume_class
from wickline.sources.schemas import MA_COLUMNS

VOLUME_WINDOW = 20
BARS_TO_CONFIRM = 2

INDICATOR_COLUMNS = (
    *STOCK_DAY,
    "close_price",
    "up_down",
    "kd_signal",
    *MA_COLUMNS,
    "days_price_up",
    "volume_type",
)


def with_indicators(
    bars: DataFrame, calendar: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Add all indicators to deduplicated bars. They share one shuffle and one sort."""
    return (
        bars.transform(with_volume_class, calendar, thresholds, VOLUME_WINDOW)
        .transform(with_candle_class)
        .transform(with_kd_signal)
        .transform(with_recent_rises)
        .transform(with_calendar_averages)
    )


def filter_to_lookback(bars: DataFrame, start_date: Column) -> DataFrame:
    """Filter deduplicated bars to those needed for indicators from ``start_date`` onward."""
    in_bar_lookback = (
        coalesce(lead_by_stock("trade_date", VOLUME_WINDOW), start_date) >= start_date
    )
    in_ma_lookback = col("trade_date") >= start_date - LOOK_BACK_DAYS
    return (
        bars.withColumn("_needed", in_bar_lookback | in_ma_lookback)
        .filter("_needed")
        .drop("_needed")
    )


def find_confirmed_crosses(
    indicators: DataFrame, within_bars: int = BARS_TO_CONFIRM
) -> DataFrame:
    """Find crossovers with a same-direction, heavy-volume candle 0 to ``within_bars`` bars later."""
    candle = struct(col("trade_date").alias("confirmed_on"), "up_down", "volume_type")
    candidates = array(
        candle, *(lead_by_stock(candle, offset + 1) for offset in range(within_bars))
    )

    def confirms_cross(candidate: Column) -> Column:
        up_down = candidate["up_down"]
        matches_direction = when(col("kd_signal") == GOLDEN_CROSS, is_advance(up_down))
        is_heavy_volume = candidate["volume_type"].isin(HEAVY_VOLUME, VERY_HEAVY_VOLUME)
        return matches_direction.otherwise(is_decline(up_down)) & is_heavy_volume

    return (
        indicators.select(*STOCK_DAY, "kd_signal", candidates.alias("candidates"))
        .filter(col("kd_signal").isNotNull())
        .select(
            *STOCK_DAY,
            "kd_signal",
            inline(F.slice(F.filter("candidates", confirms_cross), 1, 1))
        )
    )
