"""Backtesting jobs that evaluate signals against subsequent returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.averages import compute_daily_averages
from wickline.operators.backtests import (
    HORIZONS,
    SWEEP_HORIZON,
    SWEEP_PERCENTAGES,
    backtest_crosses,
    sweep_gap_thresholds,
    find_holding_periods,
)
from wickline.operators.portfolios import (
    AFTER_COSTS,
    find_drawdowns,
    compute_equity_curves,
)
from wickline.plans.inputs import read_bars
from wickline.sources.warehouse import Warehouse


def kd_cross_outcomes(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Measure forward returns after golden and death crosses at each trading-day horizon.

    A cross is ``measured`` only if its stock traded on both the cross date and the horizon date.
    """
    warehouse = Warehouse(spark, data_dir)
    return backtest_crosses(
        warehouse.read("daily_bars"), warehouse.read("trading_calendar"), horizons
    )


def kd_holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each stock's golden-cross entries with death-cross exits and compute the growth."""
    return find_holding_periods(read_bars(Warehouse(spark, data_dir)))


def ma_gap_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
    horizon: int = SWEEP_HORIZON,
) -> DataFrame:
    """Sweep the moving-average gap parameters and compare returns ``horizon`` bars later."""
    return sweep_gap_thresholds(
        Warehouse(spark, data_dir).read("daily_bars"), percentages, horizon
    )


def strategy_backtest(
    spark: SparkSession, data_dir: str, *, after_costs: float = AFTER_COSTS
) -> DataFrame:
    """Backtest oscillator (kd) and moving-average (ma) crossover strategies against buy-and-hold.

    Each stock starts with a balance of 1 per strategy. Positions are entered at the first open
    after a golden cross and exited at the first open after a death cross. Each trade multiplies the
    balance by ``after_costs``. ``equity`` is the mean balance, valued at each stock's latest close.
    """
    bars = compute_daily_averages(Warehouse(spark, data_dir).read("daily_bars"))
    return compute_equity_curves(bars, after_costs)


def drawdown_episodes(
    spark: SparkSession, data_dir: str, *, max_ratio: float = 0.9
) -> DataFrame:
    """Find drawdowns where a stock's close falls to at most ``max_ratio`` of its running peak.

    An episode ends on ``recovered_on``, when the close regains its peak. The trough is the lowest
    close, with ties broken by earliest date. Bars that close outside their own range are excluded.
    """
    return find_drawdowns(read_bars(Warehouse(spark, data_dir)), max_ratio)
