"""Detect crossovers of the stochastic oscillator's K and D lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, min_by

from wickline.functions.signals import detect_oscillator_cross
from wickline.operators.histories import lag_by_stock
from wickline.operators.latest import STOCK_DAY


def with_kd_signal(bars: DataFrame) -> DataFrame:
    """Add ``kd_signal`` to deduplicated bars: the crossover type since the prior bar, or null."""
    k, d, prev_k, prev_d = map(col, ("k_value", "d_value", "_k_before", "_d_before"))
    return (
        bars.withColumns({"_k_before": lag_by_stock(k), "_d_before": lag_by_stock(d)})
        .withColumn("kd_signal", detect_oscillator_cross(k, d, prev_k, prev_d))
        .drop(prev_k, prev_d)
    )


def kd_crosses(bars: DataFrame) -> DataFrame:
    """Filter deduplicated bars to those with a crossover, adding its type as ``result``."""
    signals = with_kd_signal(bars).withColumnRenamed("kd_signal", "result")
    return signals.filter(col("result").isNotNull())


def filter_in_order_rows(
    incoming_bars: DataFrame, last_accepted: DataFrame | None = None
) -> DataFrame:
    """Keep the rows dated later than every previously received row for the same stock.

    Only the first row per date can qualify, so rows are deduplicated before the per-stock window.
    ``last_accepted`` holds each stock's latest in-order row from previous batches.
    """
    deduplicated = incoming_bars.groupBy(*STOCK_DAY).agg(
        *(
            min_by(name, "bar_id").alias(name)
            for name in ("bar_id", "k_value", "d_value")
        )
    )
    arrival_window = Window.partitionBy("stock_code").orderBy("bar_id")
    preceding = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    candidates = deduplicated.withColumn("reached", F.max("trade_date").over(preceding))
    if last_accepted is not None:
        high_watermarks = last_accepted.select(
            "stock_code", col("trade_date").alias("reached_before")
        )
        candidates = candidates.join(high_watermarks, "stock_code", "left").withColumn(
            "reached", greatest("reached", "reached_before")
        )
    return candidates.filter("reached IS NULL OR trade_date > reached").select(
        *deduplicated.columns
    )
