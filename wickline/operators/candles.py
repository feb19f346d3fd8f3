"""Candlestick classification, resampling, class transitions and gap fill detection."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_add,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    unix_date,
    when,
)
from pyspark.sql.types import IntegerType

from wickline.functions.signals import (
    GAP,
    PRICE_COLUMNS,
    UNCLASSIFIED,
    all_positive,
    candle_class,
)
from wickline.operators.histories import map_histories, lag_by_stock
from wickline.operators.latest import STOCK_DAY

PERIOD_KINDS = ("week", "month")


def is_close_in_range() -> Column:
    """Check that a bar's low is positive and its close lies between its low and high."""
    low = col("low_price")
    high = col("high_price")
    return (low > 0) & col("close_price").between(low, high)


def with_candle_class(bars: DataFrame) -> DataFrame:
    """Add ``up_down``, the class of each deduplicated bar relative to the stock's previous bar."""
    return (
        bars.withColumn("_before", lag_by_stock(struct(*PRICE_COLUMNS)))
        .withColumn("up_down", candle_class("_before"))
        .drop("_before")
    )


def classify_candles(bars: DataFrame) -> DataFrame:
    """Return the stock code, date and candle class of each deduplicated bar."""
    return with_candle_class(bars).select(*STOCK_DAY, "up_down")


def resample_candles(
    bars: DataFrame, periods: tuple[str, ...] = PERIOD_KINDS
) -> DataFrame:
    """Resample bars whose prices are all positive by stock and week, month, quarter or year."""
    period_starts = create_map(
        *(item for p in periods for item in (lit(p), trunc("trade_date", p)))
    )
    return (
        bars.filter(all_positive(*PRICE_COLUMNS))
        .select("*", explode(period_starts).alias("period_kind", "period_start"))
        .groupBy("stock_code", "period_kind", "period_start")
        .agg(
            min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("bars"),
        )
    )


def compute_class_transitions(classes: DataFrame) -> DataFrame:
    """Compute the count and probability of each candle class given the previous two classes."""
    trigrams = classes.select(
        lag_by_stock("up_down", 2).alias("first_class"),
        lag_by_stock("up_down").alias("second_class"),
        col("up_down").alias("next_class"),
    )
    prefix_window = Window.partitionBy("first_class", "second_class")
    return (
        trigrams.filter(~lit(UNCLASSIFIED).isin(*map(col, trigrams.columns)))
        .groupBy(*trigrams.columns)
        .agg(count("*").alias("occurrences"))
        .withColumn(
            "share", col("occurrences") / F.sum("occurrences").over(prefix_window)
        )
    )


def _find_first_at_most(
    values: np.ndarray, limits: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """For each query, return the first index in [start, stop) with value <= limit, or else stop.

    Uses binary lifting over a sparse table of range minima, so each query takes O(log n) steps.
    """
    sparse_table = [values]
    while 2 ** len(sparse_table) <= (stops - starts).max(initial=0):
        half = 2 ** (len(sparse_table) - 1)
        sparse_table.append(
            np.minimum(sparse_table[-1][:-half], sparse_table[-1][half:])
        )
    positions = starts.copy()
    for level, minima in reversed(list(enumerate(sparse_table))):
        can_skip = (positions + 2**level <= stops) & (
            minima.take(positions, mode="clip") > limits
        )
        positions[can_skip] += 2**level
    return positions


def _distance_to_gap_fill(age, day, low, high, up_down, gap_edge) -> np.ndarray:
    """Count the bars and days until each bar's gap is filled; 0 if there is no gap or no fill."""
    is_first_bar = age == 0
    stops = np.append(np.flatnonzero(is_first_bar), len(age))[np.cumsum(is_first_bar)]
    distances = np.zeros((2, len(age)), np.int32)
    for sign, prices in ((1, low), (-1, high)):
        gap_idx = np.flatnonzero(up_down == sign * GAP)
        fill_idx = _find_first_at_most(
            sign * prices, sign * gap_edge[gap_idx], gap_idx + 1, stops[gap_idx]
        )
        is_filled = fill_idx < stops[gap_idx]
        gap_idx = gap_idx[is_filled]
        fill_idx = fill_idx[is_filled]
        distances[:, gap_idx] = fill_idx - gap_idx, day[fill_idx] - day[gap_idx]
    return distances


def find_gap_fills(bars: DataFrame) -> DataFrame:
    """Find each price gap and the first later bar, if any, that retraces to the pre-gap level."""
    low = col("low_price")
    high = col("high_price")
    prev_low = col("low_before")
    prev_high = col("high_before")
    is_gap_up = low > prev_high
    is_gap_down = high < prev_low
    flagged_bars = (
        bars.filter((low > 0) & (high >= low))
        .withColumns(
            {"low_before": lag_by_stock(low), "high_before": lag_by_stock(high)}
        )
        .select(
            *STOCK_DAY,
            unix_date("trade_date").alias("day"),
            low,
            high,
            when(is_gap_up, GAP).when(is_gap_down, -GAP).alias("up_down"),
            when(is_gap_up, prev_high).when(is_gap_down, prev_low).alias("gap_edge"),
        )
    )
    fill_distances = map_histories(
        flagged_bars,
        _distance_to_gap_fill,
        ["day", "low_price", "high_price", "up_down", "gap_edge"],
        {"bars": IntegerType(), "days": IntegerType()},
    )
    is_filled = col("bars") > 0
    return fill_distances.filter(col("up_down").isNotNull()).select(
        *STOCK_DAY,
        "up_down",
        "gap_edge",
        when(is_filled, date_add("trade_date", "days")).alias("closed_on"),
        when(is_filled, col("bars")).alias("bars_to_close"),
    )
