"""Select the latest row per key from tables that retain duplicates and corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, max_by, struct, when

from wickline.operators.skew import transform_with_skew_split
from wickline.sources.history import FETCH_ORDER, filter_accepted_rows
from wickline.sources.schemas import END_OF_DAY

STOCK = ["stock_code"]
STOCK_DAY = ["stock_code", "trade_date"]

UNKNOWN = "unknown"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by a tie-free ordering, plus named aggregates over all its rows.

    Uses an aggregation instead of a window, so rows are partially aggregated before the shuffle.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, *aggregates)
    ]
    grouped = df.groupBy(*keys)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if len(order_by) == 1:
        # Per-column max_by allows hash aggregation of numeric columns and pruning of unused ones.
        latest_exprs = (
            F.expr(f"max_by({column}, {order_by[0]}) AS {column}")
            for column in value_columns
        )
        return grouped.agg(*latest_exprs, *agg_exprs)
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_last")
    return grouped.agg(latest_row, *agg_exprs).select(*keys, "_last.*", *aggregates)


def filter_by_stocks(df: DataFrame, stocks: DataFrame | None) -> DataFrame:
    """Keep the rows whose stock code appears in ``stocks``, or all rows if ``stocks`` is None."""
    return (
        df
        if stocks is None
        else df.join(stocks.select(STOCK).distinct(), STOCK, "semi")
    )


def is_last_of_day(id_column: str) -> Column:
    """Check if a row has the highest id for its stock and date. Pre-aggregate hot keys first."""
    next_date = lead("trade_date").over(
        Window.partitionBy(*STOCK).orderBy("trade_date", id_column)
    )
    return ~col("trade_date").eqNullSafe(next_date)


def get_daily_histories(
    df: DataFrame, id_column: str, stocks: DataFrame | None = None
) -> DataFrame:
    """Return the highest-id row per stock and date, partitioned by stock and sorted by date.

    Hot keys are pre-aggregated before the shuffle. Other stocks have few duplicates, so they are
    shuffled only once, into the order that downstream windows need. The result has at most one row
    per stock and date, which bounds those windows' partitions. ``stocks`` filters by stock code.
    """
    balanced = transform_with_skew_split(
        df,
        id_column,
        lambda hot_rows: get_latest_per_key(hot_rows, STOCK_DAY, [id_column]),
    )
    flagged = filter_by_stocks(balanced, stocks).withColumn(
        "_current", is_last_of_day(id_column)
    )
    return flagged.filter("_current").drop("_current")


def current_bars(daily_bars: DataFrame) -> DataFrame:
    """Return the last loaded bar per stock and date, partitioned by those join keys."""
    return get_latest_per_key(daily_bars, STOCK_DAY, ["bar_id"])


def traded(bars: DataFrame) -> DataFrame:
    """Keep the bars with a positive close price."""
    return bars.filter(col("close_price") > 0)


def _filter_end_of_day(stock_data: DataFrame) -> DataFrame:
    return stock_data.filter(col("trade_time") == END_OF_DAY)


def get_end_of_day_quotes(stock_data: DataFrame) -> DataFrame:
    """Return the last stored end-of-day row per stock and date, partitioned by those join keys."""
    return get_latest_per_key(_filter_end_of_day(stock_data), STOCK_DAY, ["record_id"])


def get_end_of_day_histories(stock_data: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_end_of_day_quotes`, partitioned by stock and sorted by date."""
    return get_daily_histories(_filter_end_of_day(stock_data), "record_id")


def official_rows(parsed_history: DataFrame) -> DataFrame:
    """Return the most recently fetched valid history row per stock and date."""
    return get_latest_per_key(
        filter_accepted_rows(parsed_history), STOCK_DAY, FETCH_ORDER
    )


def current_listings(stock_list: DataFrame) -> DataFrame:
    """Return the most recently inserted stock master entry for each stock."""
    return get_latest_per_key(stock_list, STOCK, ["entry_id"])


def with_listing(
    df: DataFrame, stock_list: DataFrame, *attributes: str, blank: str | None = UNKNOWN
) -> DataFrame:
    """Add each stock's string attributes, filling missing, null or empty values with ``blank``."""
    listings = current_listings(stock_list).select("stock_code", *attributes)
    return df.join(listings, "stock_code", "left").withColumns(
        {name: when(col(name) != "", col(name)).otherwise(blank) for name in attributes}
    )
