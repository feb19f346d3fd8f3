"""Transform parsed polls into quote records and daily candles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullifzero, when

from wickline.functions.text import normalize_stock_code
from wickline.operators.calendar import (
    join_by_date,
    get_calendar_days,
    filter_open_days,
)
from wickline.operators.latest import STOCK, STOCK_DAY, get_latest_per_key
from wickline.operators.sequences import run_length_encode
from wickline.operators.skew import POSITION, skew_join, with_position
from wickline.sources.polls import (
    QUOTE_FIELDS,
    add_trade_date,
    deduplicate_polls,
    get_traded_quotes,
    get_valid_quotes,
)

# Orders polls by event time. The poll ID alone only reflects ingestion order.
POLL_ORDER = ("polled_at", "poll_id")

SHARES_PER_LOT = 1000
ADMITTED = "admitted"


def get_watchlist_codes(watchlist: DataFrame) -> DataFrame:
    """Return the distinct normalized stock codes on the watchlist."""
    return watchlist.select(
        normalize_stock_code("stock_code").alias("stock_code")
    ).distinct()


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame, id_col: str) -> DataFrame:
    """Keep rows whose stock code is on the watchlist. Codes in ``df`` must be normalized."""
    return skew_join(df, get_watchlist_codes(watchlist), STOCK, id_col, "left_semi")


def is_in_stocks(stocks: str | Sequence[str] | None) -> Column:
    """Return a predicate matching the user-supplied stock codes. None matches all stocks."""
    if stocks is None:
        return lit(True)
    codes = [stocks] if isinstance(stocks, str) else stocks
    return col("stock_code").isin([normalize_stock_code(lit(code)) for code in codes])


def filter_open_day_polls(polls: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep polls taken on trading days."""
    return filter_open_days(add_trade_date(polls), calendar)


def summarize_poll_admission(
    polls: DataFrame, watchlist: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count polls and stocks per date and ``verdict`` (admitted, or the rejection reason)."""
    poll_counts = (
        deduplicate_polls(add_trade_date(polls), *STOCK_DAY).groupBy(*STOCK_DAY).count()
    )
    status = (
        when(col("is_open").isNull(), "unknown_day")
        .when(~col("is_open"), "closed_day")
        .when(col("watched").isNull(), "not_watched")
        .otherwise(ADMITTED)
    )
    return (
        join_by_date(poll_counts, "trade_date", get_calendar_days(calendar), "left")
        .join(
            get_watchlist_codes(watchlist).withColumn("watched", lit(True)),
            "stock_code",
            "left",
        )
        .groupBy("trade_date", status.alias("verdict"))
        .agg(F.sum("count").alias("polls"), count("*").alias("stocks"))
    )


def as_quote_records(quotes: DataFrame) -> DataFrame:
    """Map live quotes to the quote table's columns, with ``c`` set to the previous close.

    The feed does not provide traded value, so ``t`` is set to 0.
    """
    return quotes.withColumns({"t": lit(0.0), "c": col("y")})


def _deduplicate_quotes(quotes: DataFrame, along: WindowSpec | None) -> DataFrame:
    return deduplicate_polls(quotes, *quotes.drop("poll_id").columns, along=along)


def collapse_unchanged_quotes(polls: DataFrame) -> DataFrame:
    """Collapse consecutive identical quotes per stock into validity intervals with poll counts."""
    columns = [*STOCK_DAY, "polled_at", *QUOTE_FIELDS]
    value_cols = ["trade_date", *QUOTE_FIELDS]
    quotes = get_valid_quotes(with_position(polls)).select(
        "poll_id", *columns, POSITION
    )
    return run_length_encode(
        quotes, STOCK, POLL_ORDER, value_cols, once=_deduplicate_quotes
    ).withColumnsRenamed(
        {"polled_at": "valid_from", "run_next": "valid_to", "run_length": "polls"}
    )


def build_intraday_candles(polls: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a daily candle snapshot from each traded quote on a trading day, keeping duplicates."""
    return get_traded_quotes(filter_open_day_polls(polls, calendar)).select(
        *STOCK_DAY,
        *POLL_ORDER,
        nullifzero("o").alias("open_price"),
        nullifzero("h").alias("high_price"),
        nullifzero("l").alias("low_price"),
        col("z").alias("close_price"),
        (col("v") * SHARES_PER_LOT).alias("volume"),
    )


def daily_candles(polls: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the latest candle and the number of traded ``quotes`` per stock and trading day."""
    candles = build_intraday_candles(polls, calendar).distinct()
    return get_latest_per_key(candles, STOCK_DAY, POLL_ORDER, quotes=count("*")).drop(
        *POLL_ORDER
    )
