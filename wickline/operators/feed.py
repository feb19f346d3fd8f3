"""Daily monitoring metrics for the live feed, computed without parsing payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from wickline.functions.times import seconds, seconds_between
from wickline.operators.calendar import date_order_window, join_by_date
from wickline.operators.latest import STOCK_DAY
from wickline.operators.market import quantile_columns
from wickline.sources.polls import add_trade_date, deduplicate_polls

# HyperLogLog sketches use 2**14 buckets, for a standard error of 0.8 percent.
SKETCH_BITS = 14

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of a delay quantile is at most 1 / DELAY_ACCURACY of the day's poll count.
DELAY_ACCURACY = 5000


def exceeds_landing_delay(limit_seconds: int) -> Column:
    """Check whether a poll's ingestion delay exceeds ``limit_seconds``."""
    return col("landed_at") - col("polled_at") > seconds(limit_seconds)


def estimate_distinct_counts(polls: DataFrame) -> DataFrame:
    """Estimate distinct stock and response counts per date. Only HLL sketches are shuffled."""
    response_hash = when(col("payload").isNotNull(), xxhash64("stock_code", "payload"))
    cumulative_sketch = hll_union_agg("codes").over(date_order_window("trade_date"))
    return (
        add_trade_date(polls)
        .groupBy("trade_date")
        .agg(
            count("*").alias("landed_rows"),
            hll_sketch_agg(xxhash64("stock_code"), SKETCH_BITS).alias("codes"),
            hll_sketch_agg(response_hash, SKETCH_BITS).alias("payloads"),
        )
        .select(
            "trade_date",
            "landed_rows",
            hll_sketch_estimate("codes").alias("stocks"),
            hll_sketch_estimate("payloads").alias("responses"),
            hll_sketch_estimate(cumulative_sketch).alias("stocks_to_date"),
        )
    )


def find_heavy_hitters(polls: DataFrame, min_percent: float) -> DataFrame:
    """Find the stocks with at least ``min_percent`` of each date's rows, using exact counts."""
    stock_counts = (
        add_trade_date(polls).groupBy(*STOCK_DAY).agg(count("*").alias("landed_rows"))
    )
    daily_totals = stock_counts.groupBy(col("trade_date").alias("cal_date")).agg(
        F.sum("landed_rows").alias("day_rows")
    )
    counts_with_totals = join_by_date(stock_counts, "trade_date", daily_totals, "inner")
    return counts_with_totals.filter(
        col("landed_rows") * 100 >= col("day_rows") * min_percent
    )


def summarize_landing_delays(polls: DataFrame) -> DataFrame:
    """Compute the quantiles and maximum of the ingestion delay per date, in seconds."""
    delay = seconds_between(col("polled_at"), col("landed_at")).cast("double")
    return (
        deduplicate_polls(
            add_trade_date(polls).withColumn("delay", delay), "trade_date", "delay"
        )
        .groupBy("trade_date")
        .agg(
            count("*").alias("polls"),
            *quantile_columns("delay", DELAY_QUANTILES, DELAY_ACCURACY),
            F.max("delay").alias("max_delay"),
        )
    )
