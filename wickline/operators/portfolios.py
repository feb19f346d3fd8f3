"""Risk and return metrics: drawdowns and daily equity curves for rule-based strategies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    last,
    lead,
    lit,
    product,
    struct,
    when,
)

from wickline.functions.signals import GOLDEN_CROSS, detect_line_cross
from wickline.operators.candles import is_close_in_range
from wickline.operators.crosses import with_kd_signal
from wickline.operators.histories import by_date, lead_by_stock, lag_by_stock
from wickline.session import materialize

STRATEGIES = ("kd", "ma", "hold")

# Fraction of a trade's value that remains after transaction costs.
AFTER_COSTS = 0.998


def _cumulative(agg_expr: Column, bars_ago: int = 0) -> Column:
    return agg_expr.over(by_date().rowsBetween(Window.unboundedPreceding, -bars_ago))


def find_drawdowns(bars: DataFrame, max_ratio: float) -> DataFrame:
    """Find drawdowns whose trough close is at most ``max_ratio`` times the preceding peak."""
    close = col("close_price")
    is_below_peak = col("close_price") < col("peak_close")
    trough = F.min(when(is_below_peak, struct(close, "trade_date")))
    ratio = col("trough_close") / col("peak_close")
    return (
        bars.filter(is_close_in_range())
        .withColumn("peak_close", _cumulative(F.max(close)))
        .withColumn(
            "peak_date", _cumulative(F.max(when(~is_below_peak, col("trade_date"))))
        )
        .groupBy("stock_code", "peak_date")
        .agg(
            F.max("peak_close").alias("peak_close"),
            trough["trade_date"].alias("trough_date"),
            trough["close_price"].alias("trough_close"),
            count_if(is_below_peak).cast("int").alias("bars_under"),
        )
        .withColumn(
            "recovered_on", lead("peak_date").over(by_date().orderBy("peak_date"))
        )
        .filter(ratio <= max_ratio)
        .select(
            *("stock_code", "peak_date", "peak_close", "trough_date", "trough_close"),
            (1 - ratio).alias("depth"),
            *("bars_under", "recovered_on"),
        )
    )


def _simulate_accounts(bars_with_ma: DataFrame, cost_factor: float) -> DataFrame:
    """Backtest each strategy, returning the account state at every tradable bar's close.

    Each state is valid ``until`` the stock's next tradable bar.
    """
    open_price = col("open_price")
    close_price = col("close_price")

    def should_hold(signal: str) -> Column:
        return _cumulative(last(signal, ignorenulls=True), bars_ago=1).eqNullSafe(
            GOLDEN_CROSS
        )

    def simulate_day(strategy: str) -> Column:
        is_held = col(strategy)
        was_held = lag_by_stock(strategy).eqNullSafe(True)
        start_price = when(was_held, lag_by_stock(close_price)).otherwise(open_price)
        end_price = when(is_held, close_price).otherwise(open_price)
        growth = (
            end_price
            / start_price
            * when(is_held != was_held, cost_factor).otherwise(1.0)
        )
        traded = (is_held != was_held).alias("traded")
        return struct(is_held.alias("held"), traded, growth.alias("growth"))

    def build_account(strategy: str) -> Column:
        value = _cumulative(product(f"{strategy}.growth")).alias("value")
        name = lit(strategy).alias("strategy")
        return struct(name, f"{strategy}.held", f"{strategy}.traded", value)

    accounts = array(*map(build_account, STRATEGIES))
    ma_cross = detect_line_cross(
        col("ma5"), col("ma20"), lag_by_stock("ma5"), lag_by_stock("ma20")
    )
    return (
        with_kd_signal(bars_with_ma)
        .withColumn("ma_signal", ma_cross)
        .withColumns({"kd": should_hold("kd_signal"), "ma": should_hold("ma_signal")})
        .withColumn("hold", lit(True))
        .filter((open_price > 0) & is_close_in_range())
        .withColumns({strategy: simulate_day(strategy) for strategy in STRATEGIES})
        .withColumns({"accounts": accounts, "until": lead_by_stock("trade_date")})
        .select("trade_date", "until", inline("accounts"))
    )


def compute_equity_curves(
    bars_with_ma: DataFrame, cost_factor: float = AFTER_COSTS
) -> DataFrame:
    """Compute ``trades``, stocks ``held`` and mean account ``equity`` per strategy and date.

    Each stock's account starts at 1 and its value is forward-filled between bars. Accounts are
    pre-aggregated by validity interval, so a stock needs no rows for dates on which it has no bar.
    """
    intervals = materialize(
        _simulate_accounts(bars_with_ma, cost_factor)
        .groupBy("strategy", col("trade_date").alias("since"), "until")
        .agg(
            count("*").alias("accounts"),
            count_if("traded").alias("trades"),
            count_if("held").alias("held"),
            F.sum("value").alias("value"),
        )
    )
    dates = intervals.agg(collect_set("since")).scalar()
    interval_dates = expr(
        "filter(dates, day -> day >= since AND (day < until OR until IS NULL))"
    )
    num_unopened = F.max("accounts").over(Window.partitionBy("strategy")) - col(
        "accounts"
    )
    return (
        intervals.withColumn("dates", dates)
        .withColumn("trade_date", explode(interval_dates))
        .groupBy("strategy", "trade_date")
        .agg(
            expr("sum(if(trade_date = since, trades, 0)) AS trades"),
            *(F.sum(metric).alias(metric) for metric in ("held", "accounts", "value")),
        )
        .withColumn(
            "equity", (col("value") + num_unopened) / (col("accounts") + num_unopened)
        )
        .drop("accounts", "value")
    )
