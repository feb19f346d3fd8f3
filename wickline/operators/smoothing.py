"""Exponential smoothing, a recurrence that window functions cannot express."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DoubleType

from wickline.operators.histories import trailing_window, map_histories
from wickline.operators.latest import STOCK_DAY
from wickline.sources.schemas import MA_PERIODS

OSCILLATOR_BARS = 9
OSCILLATOR_WEIGHT = 1 / 3
OSCILLATOR_MIDDLE = 50.0


def _smooth(age: np.ndarray, values: np.ndarray, alphas: np.ndarray, start: np.ndarray):
    """Return one smoothed series per alpha, vectorising each step across the batch's stocks."""
    smoothed = np.empty((len(values), len(alphas)))
    first_indices, *later_steps = np.split(
        np.argsort(age, kind="stable"), np.cumsum(np.bincount(age))[:-1]
    )
    smoothed[first_indices] = (
        start[first_indices, None] + alphas * (values - start)[first_indices, None]
    )
    for indices in later_steps:
        previous = smoothed[indices - 1]
        smoothed[indices] = previous + alphas * (values[indices, None] - previous)
    return smoothed.T


def compute_emas(
    traded_bars: DataFrame, periods: Sequence[int] = MA_PERIODS
) -> DataFrame:
    """Compute ``emaN`` for each bar, seeded with the first close and using alpha = 2/(N+1)."""
    alphas = 2 / (np.array(periods) + 1)
    return map_histories(
        traded_bars.select(*STOCK_DAY, "close_price"),
        lambda age, close: _smooth(age, close, alphas, start=close),
        ["close_price"],
        {f"ema{period}": DoubleType() for period in periods},
    ).drop("close_price")


def _compute_kd_lines(age: np.ndarray, rsv: np.ndarray) -> list[np.ndarray]:
    alphas = np.array([OSCILLATOR_WEIGHT])
    start = np.full(len(rsv), OSCILLATOR_MIDDLE)
    [k] = _smooth(age, rsv, alphas, start)
    [d] = _smooth(age, k, alphas, start)
    return [k, d]


def stochastic_oscillator(
    valid_bars: DataFrame, period: int = OSCILLATOR_BARS
) -> DataFrame:
    """Compute each bar's raw stochastic value (``rsv``) and the K and D lines that smooth it.

    ``rsv`` is the position of the close within the recent high-low range, as a percentage.
    """
    lowest = col("lowest")
    highest = col("highest")
    rsv = try_divide(100 * (col("close_price") - lowest), highest - lowest)
    daily_rsv = valid_bars.withColumns(
        {
            "lowest": F.min("low_price").over(trailing_window(period)),
            "highest": F.max("high_price").over(trailing_window(period)),
        }
    ).select(*STOCK_DAY, coalesce(rsv, lit(OSCILLATOR_MIDDLE)).alias("rsv"))
    output_types = {"k_value": DoubleType(), "d_value": DoubleType()}
    return map_histories(daily_rsv, _compute_kd_lines, ["rsv"], output_types)
