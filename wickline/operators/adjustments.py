"""Infer dividends and splits from prices and back-adjust the price history.

On the ex-date of a corporate action, the exchange reports the change against an adjusted base price
instead of the previous close, so base / previous close is the exact adjustment factor. However,
closes can be revised, in which case the base equals another version of the close. A base therefore
counts as adjusted only if it is clearly outside the range of known versions and the open confirms
it. If no change is reported, the open is used as the base, and only gaps unlikely to result from
normal trading count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    product,
    when,
)

from wickline.functions.signals import PRICE_COLUMNS
from wickline.operators.calendar import infer_calendar, with_open_ordinal
from wickline.operators.candles import is_close_in_range
from wickline.operators.histories import lag_by_stock
from wickline.operators.latest import STOCK_DAY, get_latest_per_key, traded
from wickline.operators.merges import as_bars
from wickline.session import materialize
from wickline.sources.history import FETCH_ORDER

DIVIDEND = "dividend"
SPLIT = "split"
REVERSE_SPLIT = "reverse_split"

# The daily price limit is 10%. A factor at or below this value is a split, and one at or above its
# inverse is a reverse split. A smaller price drop is a cash dividend.
SPLIT_FACTOR = 0.8

# On a day marked as not comparable, open / previous close at or below this value is a dividend.
MARKED_DAY_FACTOR = 0.98

# Minimum relative distance beyond all versions of the previous close for a base to be adjusted.
MIN_STATED_STEP = 0.005

_OFFICIAL_BAR_ID = 2**63 - 1


def with_close_bounds(candles: DataFrame, keeps_versions: bool = True) -> DataFrame:
    """Add ``least_close`` and ``greatest_close``, which bound a date's closes after deduplication.

    Set ``keeps_versions`` for tables that retain every loaded version. A late fetch, by contrast,
    may contain only the revised close.
    """
    close = when(col("close_price") > 0, col("close_price"))
    return candles.withColumns(
        {
            "least_close": close,
            "greatest_close": close,
            "all_known": (close > 0) & keeps_versions,
        }
    )


def _get_latest_version(candles: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    bounds = {
        "least_close": F.min("least_close"),
        "greatest_close": F.max("greatest_close"),
    }
    return get_latest_per_key(
        candles, STOCK_DAY, order_by, **bounds, all_known=bool_or("all_known")
    )


def build_candidate_candles(
    daily_bars: DataFrame, fetched_rows: DataFrame
) -> DataFrame:
    """Union stored bars with traded official rows, which get the maximum possible ``bar_id``."""
    stored = with_close_bounds(
        daily_bars.select("bar_id", *STOCK_DAY, *PRICE_COLUMNS, "volume")
    )
    versions = as_bars(fetched_rows, "signed_d", *FETCH_ORDER)
    fetched = with_close_bounds(versions, keeps_versions=False)
    official = traded(
        _get_latest_version(fetched, FETCH_ORDER).drop(*FETCH_ORDER)
    ).withColumns(
        {"bar_id": lit(_OFFICIAL_BAR_ID), "is_marked": col("signed_d").isNull()}
    )
    return stored.unionByName(official, allowMissingColumns=True)


def infer_corporate_actions(candidates: DataFrame) -> DataFrame:
    """Return each stock's daily traded candles with ``action``, ``action_factor`` and ``evidence``.

    ``share_factor`` is the part of the factor caused by a change in share count. No action is
    inferred across a missing session or from a close outside its high-low range, because the true
    previous close is then unknown.
    """
    previous_close, ordinal, factor = map(
        col, ("previous_close", "open_ordinal", "action_factor")
    )
    valid_close = when(is_close_in_range(), col("close_price"))
    is_consecutive = ordinal - lag_by_stock(ordinal) <= 1
    valid_open = expr(
        "if(open_price BETWEEN low_price AND high_price, open_price, NULL)"
    )
    base = col("close_price") - col("signed_d")
    # An unobserved version of the close could be anywhere in that day's high-low range.
    lower_bound = lag_by_stock(
        expr("if(all_known, least_close, least(least_close, low_price))")
    )
    upper_bound = lag_by_stock(
        expr("if(all_known, greatest_close, greatest(greatest_close, high_price))")
    )
    nearest_close = least(greatest(base, lower_bound), upper_bound)
    is_adjusted = F.abs(base - nearest_close) >= MIN_STATED_STEP * nearest_close
    open_confirms_base = F.abs(valid_open - base) < F.abs(valid_open - nearest_close)
    stated_factor = when(
        (base > 0) & is_adjusted & open_confirms_base, base / previous_close
    )
    gap_ratio = valid_open / previous_close
    drop_threshold = when(col("is_marked"), MARKED_DAY_FACTOR).otherwise(SPLIT_FACTOR)
    gap_factor = when(
        (gap_ratio <= drop_threshold) | (gap_ratio >= 1 / SPLIT_FACTOR), gap_ratio
    )
    inferred_factor = when(
        is_close_in_range(), when(base.isNull(), gap_factor).otherwise(stated_factor)
    )
    action = (
        when(factor <= SPLIT_FACTOR, SPLIT)
        .when(factor < 1, DIVIDEND)
        .when(factor >= 1 / SPLIT_FACTOR, REVERSE_SPLIT)
    )
    evidence = when(base.isNull(), "opening_jump").otherwise("stated_change")
    candles = materialize(traded(_get_latest_version(candidates, ("bar_id",))))
    sessions = materialize(infer_calendar(candles))
    dates = sessions.select(col("cal_date").alias("trade_date"))
    return (
        with_open_ordinal(candles, sessions, dates_from=dates)
        .withColumn("previous_close", when(is_consecutive, lag_by_stock(valid_close)))
        .withColumn("action_factor", inferred_factor)
        .withColumns(
            {
                "action": action,
                "action_factor": when(action.isNotNull(), factor),
                "share_factor": when(action != DIVIDEND, factor),
                "evidence": when(action.isNotNull(), evidence),
            }
        )
    )


def back_adjust_prices(actions: DataFrame) -> DataFrame:
    """Adjust each candle for all later corporate actions, leaving the latest prices unchanged.

    Volumes are adjusted only for changes in share count, not for dividends.
    """
    future_window = (
        Window.partitionBy("stock_code")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return actions.withColumns(
        {
            "price_factor": coalesce(
                product("action_factor").over(future_window), lit(1.0)
            ),
            "share_factor": coalesce(
                product("share_factor").over(future_window), lit(1.0)
            ),
        }
    ).select(
        *STOCK_DAY,
        *((col(price) * col("price_factor")).alias(price) for price in PRICE_COLUMNS),
        (col("volume") / col("share_factor")).alias("volume"),
        col("close_price").alias("traded_close"),
        "price_factor",
        "action",
    )
