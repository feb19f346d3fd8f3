"""Backtest trading signals by measuring forward returns."""

from collections.abc import Sequence
from itertools import combinations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from wickline.functions.signals import GOLDEN_CROSS, gap_meets_threshold, percent_gap
from wickline.operators.averages import compute_daily_averages
from wickline.operators.calendar import with_open_ordinal
from wickline.operators.crosses import kd_crosses, with_kd_signal
from wickline.operators.histories import lead_by_stock, lag_by_stock
from wickline.operators.latest import get_daily_histories, traded
from wickline.operators.screens import COMPARE_TYPES
from wickline.sources.schemas import MA_PERIODS

HORIZONS = (5, 20, 60)
SWEEP_PERCENTAGES = (1, 2, 3, 5, 10)
SWEEP_HORIZON = 5


def backtest_crosses(
    daily_bars: DataFrame, calendar: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Aggregate forward returns after KD crosses by year, cross type and horizon in trading days.

    The future close comes from a range frame over trading-day ordinals, which avoids a self-join.
    """
    close = when(col("close_price") > 0, col("close_price"))
    ordinal_window = Window.partitionBy("stock_code").orderBy("open_ordinal")

    def build_outcome(horizon: int) -> Column:
        horizon_window = ordinal_window.rangeBetween(horizon, horizon)
        future_close = F.max(when(col("is_open"), close)).over(horizon_window)
        return struct(
            lit(horizon).alias("horizon"), (future_close / close).alias("growth")
        )

    signals = with_kd_signal(get_daily_histories(daily_bars, "bar_id"))
    return (
        with_open_ordinal(signals, calendar, dates_from=daily_bars)
        .withColumn("outcomes", array(*map(build_outcome, horizons)))
        .filter(col("kd_signal").isNotNull())
        .select(
            year("trade_date").alias("cross_year"),
            col("kd_signal").alias("result"),
            inline("outcomes"),
        )
        .groupBy("cross_year", "result", "horizon")
        .agg(
            count("*").alias("crosses"),
            count("growth").alias("measured"),
            count_if(col("growth") > 1).alias("rose"),
            avg("growth").alias("mean_growth"),
        )
    )


def find_holding_periods(bars: DataFrame) -> DataFrame:
    """Find periods from a golden cross to the next death cross; the last may still be open.

    Consecutive crosses of the same type are deduplicated, keeping the first, so entries and exits
    alternate.
    """
    return (
        kd_crosses(bars)
        .filter(col("close_price") > 0)
        .withColumn("turns", ~col("result").eqNullSafe(lag_by_stock("result")))
        .filter("turns")
        .withColumns(
            {
                "exit_date": lead_by_stock("trade_date"),
                "exit_close": lead_by_stock("close_price"),
            }
        )
        .filter(col("result") == GOLDEN_CROSS)
        .select(
            "stock_code",
            col("trade_date").alias("entry_date"),
            col("close_price").alias("entry_close"),
            "exit_date",
            "exit_close",
            (col("exit_close") / col("close_price")).alias("growth"),
        )
    )


def sweep_gap_thresholds(
    daily_bars: DataFrame,
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
    horizon: int = SWEEP_HORIZON,
) -> DataFrame:
    """Aggregate forward returns of matching bars for each parameter combination of the gap rule.

    Thresholds are integer percentages, so only the integer part of a gap matters. Bars are
    aggregated once into a small histogram per pair of averages, which is then used to evaluate
    every combination.
    """
    period_pairs = list(combinations(MA_PERIODS, 2))
    max_threshold = max(percentages)
    if min(percentages) < 1:
        raise ValueError("percentages must be at least 1")
    comparisons = (
        expr(
            f"struct({a} AS short_days, {b} AS long_days, ma{a} AS value, ma{b} AS base)"
        )
        for a, b in period_pairs
    )
    gap = coalesce(percent_gap(col("value"), col("base")), lit(0.0))
    gap_bucket = greatest(least(gap, lit(max_threshold)), lit(-max_threshold)).cast(
        "int"
    )
    histogram = (
        traded(compute_daily_averages(daily_bars))
        .withColumn(
            "growth", lead_by_stock("close_price", horizon) / col("close_price")
        )
        .filter(col("growth").isNotNull())
        .select("growth", inline(array(*comparisons)))
        .groupBy("short_days", "long_days", gap_bucket.alias("band"))
        .agg(
            count("*").alias("bars"),
            count_if(col("growth") > 1).alias("rises"),
            F.sum("growth").alias("growths"),
        )
    )
    grid_rows = [
        (*pair, *rule)
        for pair in period_pairs
        for rule in product(percentages, COMPARE_TYPES)
    ]
    param_grid = daily_bars.sparkSession.createDataFrame(
        pa.table(
            list(zip(*grid_rows)),
            ["short_days", "long_days", "percentage", "compare_type"],
        ),
        "short_days int, long_days int, percentage int, compare_type string",
    )

    def sum_over_hits(column: str) -> Column:
        is_hit = gap_meets_threshold(
            col("band"), col("compare_type"), col("percentage")
        )
        return F.sum(when(is_hit, col(column)).otherwise(0))

    return (
        param_grid.join(histogram, ["short_days", "long_days"], "left")
        .groupBy(*param_grid.columns)
        .agg(
            sum_over_hits("bars").alias("hits"),
            sum_over_hits("rises").alias("rose"),
            try_divide(sum_over_hits("growths"), sum_over_hits("bars")).alias(
                "mean_growth"
            ),
        )
    )
