"""Market-wide and per-category aggregations."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    grouping,
    lag,
    max_by,
    percentile_approx,
    row_number,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wickline.functions.signals import GAP, UNCHANGED, is_advance, is_decline
from wickline.functions.times import month_start
from wickline.operators.calendar import date_order_window, join_by_date
from wickline.operators.latest import with_listing
from wickline.sources.schemas import END_OF_DAY

ALL = "all"
MIN_RETURNS = 60
VOLUME_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Accuracy for percentile_approx: the relative rank error is at most 1 / VOLUME_ACCURACY.
VOLUME_ACCURACY = 1000


def _month() -> Column:
    return month_start("trade_date").alias("month_start")


def compute_mean_closes(
    stock_data: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each stock's mean close in the date range, over all rows and over traded days."""
    in_range = col("trade_date").between(start_date, end_date)
    close = when(in_range, col("c"))
    end_of_day_id = when(col("trade_time") == END_OF_DAY, col("record_id"))
    traded_close = when(col("final_close") > 0, col("final_close"))
    # Group out-of-range rows under a null day so that their stock still appears in the result.
    return (
        stock_data.groupBy("stock_code", when(in_range, col("trade_date")).alias("day"))
        .agg(
            F.sum(close).alias("total"),
            count(close).alias("closes"),
            max_by(close, end_of_day_id).alias("final_close"),
        )
        .groupBy("stock_code")
        .agg(
            try_divide(F.sum("total"), F.sum("closes")).alias("avg_price"),
            avg(traded_close).alias("avg_traded_price"),
            count(traded_close).alias("traded_days"),
        )
    )


def compute_market_breadth(candle_classes: DataFrame) -> DataFrame:
    """Count advances, declines and gaps per date, and compute the advance-decline line."""
    up_down = col("up_down")
    ad_line = F.sum(col("advancing") - col("declining")).over(
        date_order_window("trade_date")
    )
    return (
        candle_classes.groupBy("trade_date")
        .agg(
            count("*").alias("stocks"),
            count_if(is_advance(up_down)).alias("advancing"),
            count_if(is_decline(up_down)).alias("declining"),
            count_if(up_down == UNCHANGED).alias("unchanged"),
            count_if(up_down == GAP).alias("gaps_up"),
            count_if(up_down == -GAP).alias("gaps_down"),
        )
        .withColumn("advance_decline_line", ad_line)
    )


def compute_turnover(end_of_day: DataFrame, stock_list: DataFrame) -> DataFrame:
    """Roll up monthly traded value and share volume by category, by market and overall."""
    per_stock = end_of_day.groupBy("stock_code", _month()).agg(
        F.sum(zeroifnull("t")).alias("t"), F.sum(zeroifnull("tv")).alias("tv")
    )
    levels = ["month_start", "market_type", "category"]
    value = col("traded_value")
    total = F.max(when(col("rollup_level") == 2, value)).over(
        Window.partitionBy("month_start")
    )
    return (
        with_listing(per_stock, stock_list, "market_type", "category")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            (grouping("market_type") + grouping("category"))
            .cast("int")
            .alias("rollup_level"),
            F.sum("t").alias("traded_value"),
            F.sum("tv").alias("shares"),
            count("*").alias("stocks"),
        )
        .fillna(ALL, levels[1:])
        .select("month_start", "rollup_level", *levels[1:], value, "shares", "stocks")
        .withColumn("value_share", try_divide(value, total))
    )


def find_top_movers(
    traded_bars: DataFrame, stock_list: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` stocks per month and category by month-over-month close growth."""
    by_month = Window.partitionBy("stock_code").orderBy("month_start")
    is_consecutive = lag("month_start").over(by_month) == add_months("month_start", -1)
    growth = when(is_consecutive, col("close") / lag("close").over(by_month))
    monthly_growth = (
        traded_bars.groupBy("stock_code", _month())
        .agg(max_by("close_price", "trade_date").alias("close"))
        .withColumn("growth", growth)
        .filter(col("growth").isNotNull())
    )
    category_window = Window.partitionBy("month_start", "category")
    rank_window = category_window.orderBy(desc("growth"), "stock_code")
    return (
        with_listing(monthly_growth, stock_list, "category")
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
        .select("month_start", "category", "mover_rank", "stock_code", "growth")
    )


def compute_betas(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute each stock's beta and correlation against the equal-weighted market return."""
    stock = col("log_return")
    market = col("market_return")
    market_returns = returns.groupBy(col("trade_date").alias("cal_date")).agg(
        avg(stock).alias("market_return")
    )
    cov = covar_pop(stock, market)
    return (
        join_by_date(returns, "trade_date", market_returns, "inner")
        .groupBy("stock_code")
        .agg(
            count("*").alias("observations"),
            try_divide(cov, var_pop(market)).alias("beta"),
            try_divide(cov, stddev_pop(stock) * stddev_pop(market)).alias(
                "correlation"
            ),
        )
        .filter(col("observations") >= min_returns)
    )


def quantile_columns(
    column: str, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Return one aggregate per named quantile, sharing a sketch that merges before the shuffle."""
    sketch = percentile_approx(column, list(quantiles.values()), accuracy)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]


def compute_volume_quantiles(bars: DataFrame, stock_list: DataFrame) -> DataFrame:
    """Compute approximate quantiles of positive daily volumes per month and category."""
    quantile_cols = quantile_columns("volume", VOLUME_QUANTILES, VOLUME_ACCURACY)
    return (
        with_listing(bars.filter(col("volume") > 0), stock_list, "category")
        .groupBy(_month(), "category")
        .agg(count("*").alias("bars"), *quantile_cols)
    )
