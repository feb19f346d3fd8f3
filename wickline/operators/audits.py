"""Data quality checks and cross-table reconciliation for the stored tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
    year,
)

from wickline.functions.evaluation import matching_rule_names
from wickline.functions.signals import PRICE_COLUMNS
from wickline.functions.times import month_start
from wickline.operators.calendar import (
    date_order_window,
    is_open_row,
    open_days,
    build_date_spine,
    with_open_flag,
    with_open_ordinal,
)
from wickline.operators.histories import lead_by_stock, lag_by_stock
from wickline.operators.latest import STOCK_DAY
from wickline.operators.quotes import POLL_ORDER
from wickline.operators.skew import transform_with_skew_split, skew_join
from wickline.sources.polls import deduplicate_polls

# Two prices match if they differ by less than half a cent.
PRICE_TOLERANCE = 0.005


def _prices_match(left: Column, right: Column) -> Column:
    return F.abs(left - right) < PRICE_TOLERANCE


def _count_rows_per_stock_day(daily_bars: DataFrame) -> DataFrame:
    return daily_bars.groupBy(*STOCK_DAY).agg(
        count("*").alias("stored_rows"), F.max("bar_id").alias("current_bar_id")
    )


def find_duplicate_days(daily_bars: DataFrame) -> DataFrame:
    """Return duplicate (stock, date) keys with their row count and current bar ID."""
    return _count_rows_per_stock_day(daily_bars).filter(col("stored_rows") > 1)


def with_bar_findings(
    daily_bars: DataFrame, calendar: DataFrame, stock_list: DataFrame
) -> DataFrame:
    """Add ``findings``, the names of all data quality rules that a stored row violates."""
    open_price, high, low, close = map(col, PRICE_COLUMNS)
    volume = col("volume")
    rules = {
        "superseded": col("bar_id") < col("current_bar_id"),
        "null_value": (open_price + high + low + close + volume).isNull(),
        "no_price": least(*PRICE_COLUMNS) <= 0,
        "bad_range": (high < greatest(*PRICE_COLUMNS)) | (low > least(*PRICE_COLUMNS)),
        "negative_volume": volume < 0,
        "not_open_day": ~col("is_open"),
        "unlisted_stock": col("unlisted"),
    }
    listed_stocks = stock_list.select(
        "stock_code", lit(True).alias("listed")
    ).distinct()
    flagged_days = (
        _count_rows_per_stock_day(daily_bars)
        .join(listed_stocks, "stock_code", "left")
        .withColumn("unlisted", col("listed").isNull())
        .filter("stored_rows > 1 OR unlisted")
    )
    return (
        skew_join(daily_bars, flagged_days, STOCK_DAY, "bar_id", "left")
        .transform(with_open_flag, calendar)
        .select(*daily_bars.columns, matching_rule_names(rules).alias("findings"))
    )


def find_missing_spans(daily_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each stock's first and last row.

    Gaps are detected from the ordinals of adjacent rows, which avoids a stock-by-date cross join.
    Rows on non-trading days matter only at the start and end of a stock's history.
    """
    ordinal = col("open_ordinal")
    trading_days = open_days(calendar)
    stock_days = transform_with_skew_split(
        daily_bars,
        "bar_id",
        hot=lambda df: df.select(*STOCK_DAY).distinct(),
        ordinary=lambda df: df.select(*STOCK_DAY),
    )
    return (
        with_open_ordinal(stock_days, calendar, dates_from=daily_bars)
        .withColumn(
            "at_end", lag_by_stock(ordinal).isNull() | lead_by_stock(ordinal).isNull()
        )
        .filter("is_open OR at_end")
        .select(
            "stock_code",
            (lag_by_stock(ordinal) + 1).alias("first_missed"),
            (ordinal - col("is_open").cast("int")).alias("last_missed"),
        )
        .withColumn("missing_days", col("last_missed") - col("first_missed") + 1)
        .filter(col("missing_days") > 0)
        .join(
            broadcast(trading_days.toDF("start_date", "first_missed")), "first_missed"
        )
        .join(broadcast(trading_days.toDF("end_date", "last_missed")), "last_missed")
        .select("stock_code", "start_date", "end_date", "missing_days")
    )


def audit_calendar(calendar: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Return one row per date and ``finding``, with the number of ``stocks`` with bars that day."""
    calendar_summary = calendar.groupBy("cal_date").agg(
        count("*").alias("listings"),
        bool_or(col("day_of_stock").isNull()).alias("has_null"),
        F.max(when(is_open_row(), col("day_of_stock"))).cast("bigint").alias("number"),
    )
    stock_counts = daily_bars.groupBy(col("trade_date").alias("cal_date")).agg(
        count_distinct("stock_code").alias("stocks")
    )
    day_number = col("number")
    has_bars = col("stocks").isNotNull()
    prior_window = date_order_window("cal_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_number = last(day_number, ignorenulls=True).over(
        prior_window.partitionBy(year("cal_date"))
    )
    has_earlier_bars = bool_or(has_bars).over(prior_window)
    has_later_bars = bool_or(has_bars).over(prior_window.orderBy(desc("cal_date")))
    rules = {
        "missing": col("listings").isNull(),
        "repeated": col("listings") > 1,
        "null_number": col("has_null"),
        "number_jump": day_number != coalesce(previous_number, lit(0)) + 1,
        "closed_with_bars": day_number.isNull() & has_bars,
        "open_without_bars": day_number.isNotNull()
        & ~has_bars
        & has_earlier_bars
        & has_later_bars,
    }
    return (
        build_date_spine(calendar)
        .withColumn("spanned", lit(True))
        .join(calendar_summary, "cal_date", "left")
        .join(stock_counts, "cal_date", "full")
        .withColumn("findings", matching_rule_names(rules))
        .filter("spanned")
        .select("cal_date", explode("findings").alias("finding"), "stocks")
        .fillna({"stocks": 0})
    )


def reconcile_closes(end_of_day: DataFrame, bars: DataFrame) -> DataFrame:
    """Count matching, mismatched, quote-only and bar-only daily closes per stock and month."""
    has_quote = col("record_id").isNotNull()
    has_bar = col("bar_id").isNotNull()
    quote_close = col("c")
    bar_close = col("close_price")
    is_match = coalesce(
        _prices_match(quote_close, bar_close), quote_close.eqNullSafe(bar_close)
    )
    return (
        end_of_day.join(bars, STOCK_DAY, "full")
        .groupBy("stock_code", month_start("trade_date").alias("month_start"))
        .agg(
            count_if(has_quote & has_bar & is_match).alias("equal_days"),
            count_if(has_quote & has_bar & ~is_match).alias("different_days"),
            count_if(~has_bar).alias("quote_only_days"),
            count_if(~has_quote).alias("bar_only_days"),
        )
    )


def reconcile_live_quotes(traded_quotes: DataFrame, official: DataFrame) -> DataFrame:
    """Return the last live price and count of quotes outside the official range per stock and date.

    Quotes are pre-aggregated by price, so a hot stock contributes only distinct prices to the join.
    """
    price_counts = (
        deduplicate_polls(traded_quotes, *STOCK_DAY, "polled_at", "z")
        .groupBy(*STOCK_DAY, "z")
        .agg(count("*").alias("seen"), F.max(struct(*POLL_ORDER)).alias("last_seen"))
    )
    is_out_of_range = ~col("z").between(col("l"), col("h"))
    return (
        price_counts.join(official.filter(col("c") != 0), STOCK_DAY, "left")
        .groupBy(*STOCK_DAY)
        .agg(
            F.sum("seen").alias("quotes"),
            max_by("z", "last_seen").alias("last_price"),
            F.max("c").alias("official_close"),
            F.sum(col("seen") * is_out_of_range.cast("int")).alias("outside_range"),
        )
    )


def restore_change_signs(end_of_day: DataFrame) -> DataFrame:
    """Return each traded day's signed price change as ``signed_d``, if the closes confirm it."""
    change = col("c") - col("previous_close")
    magnitude = F.abs("d")
    signed = when(
        _prices_match(F.abs(change), magnitude),
        when(change < 0, -magnitude).otherwise(magnitude),
    )
    return (
        end_of_day.filter(col("c") > 0)
        .withColumn("previous_close", lag_by_stock("c"))
        .select("record_id", *STOCK_DAY, "previous_close", signed.alias("signed_d"))
    )
