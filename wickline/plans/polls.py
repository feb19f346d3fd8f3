"""Batch jobs over the landed polls of the live feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.operators.feed import (
    estimate_distinct_counts,
    find_heavy_hitters,
    summarize_landing_delays,
)
from wickline.operators.quotes import (
    daily_candles,
    summarize_poll_admission,
    collapse_unchanged_quotes,
)
from wickline.sources.polls import QUOTE_FIELDS, deduplicate_polls, parse_polls
from wickline.sources.warehouse import Warehouse


def quote_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed poll into a typed quote or a rejection reason.

    Returns one row per deduplicated poll. ``status`` is ok, unreadable, no_quote or bad_size.
    """
    parsed = parse_polls(Warehouse(spark, data_dir).documents("quote_polls"))
    columns = ("stock_code", "polled_at", "trade_date", "status", *QUOTE_FIELDS, "d")
    return deduplicate_polls(parsed, *columns)


def quote_change_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all polls in event-time order and return each stock's quote changes.

    Each quote is valid from ``valid_from`` until ``valid_to`` and spans ``polls`` polls.
    Late-arriving polls are ordered by poll time, not arrival time.
    """
    return collapse_unchanged_quotes(
        Warehouse(spark, data_dir).documents("quote_polls")
    ).select(
        "poll_id",
        "stock_code",
        "trade_time",
        "z",
        "v",
        "valid_from",
        "valid_to",
        "polls",
    )


def poll_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls accepted or rejected per day by the trading-day and watchlist filters."""
    store = Warehouse(spark, data_dir)
    return summarize_poll_admission(
        *map(store.read, ("quote_polls", "watchlist", "trading_calendar"))
    )


def quotes_to_daily_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Build one candle per stock and trading day from the live quotes.

    Each candle comes from the day's last traded quote. Publishes ``daily_candles`` partitioned by
    day, overwriting the partitions in ``days`` or, by default, every day that has candles.
    """
    store = Warehouse(spark, data_dir, output_dir)
    candles = daily_candles(
        store.documents("quote_polls"), store.read("trading_calendar")
    )
    if days is not None:
        candles = candles.filter(col("trade_date").isin(*days))
    with store.publish() as changes:
        return changes.replace_partitions(
            "daily_candles", candles, col("trade_date"), days or ()
        )


def distinct_quotes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distinct counts of polled stocks and responses.

    The difference between ``landed_rows`` and ``responses`` measures redundant polling.
    """
    return estimate_distinct_counts(Warehouse(spark, data_dir).read("quote_polls"))


def busiest_stocks(
    spark: SparkSession, data_dir: str, *, percent: float = 2.0
) -> DataFrame:
    """Find the stocks that account for at least ``percent`` percent of a day's landed polls."""
    heavy_hitters = find_heavy_hitters(
        Warehouse(spark, data_dir).read("quote_polls"), percent
    )
    return heavy_hitters.select("trade_date", "stock_code", "landed_rows", "day_rows")


def landing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of poll landing delay, to help choose streaming watermarks."""
    return summarize_landing_delays(Warehouse(spark, data_dir).read("quote_polls"))
