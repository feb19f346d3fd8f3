"""Moving averages of the close, over calendar days or over traded days."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    size,
    struct,
    unix_date,
)

from wickline.functions.money import cents, mean_price
from wickline.functions.signals import detect_line_cross
from wickline.operators.histories import BY_DATE, lead_by_stock, lag_by_stock
from wickline.operators.latest import (
    STOCK,
    STOCK_DAY,
    is_last_of_day,
    get_latest_per_key,
)
from wickline.operators.skew import transform_with_skew_split, skew_join
from wickline.session import materialize
from wickline.sources.schemas import MA_PERIODS, MA_COLUMNS

# Number of preceding days covered by the longest moving average.
LOOK_BACK_DAYS = max(MA_PERIODS) - 1

# Window frame types: when ordered by date, RANGE counts days and ROWS counts bars.
_CALENDAR_DAYS = "RANGE"
_TRADED_DAYS = "ROWS"


def _with_moving_averages(
    df: DataFrame, frame_type: str, lengths: Sequence[int]
) -> DataFrame:
    """Compute moving averages from each row's sum (``cents``) and count (``closes``) of closes.

    Spark re-aggregates a sliding frame for every row. Subtracting two running sums costs the same
    for any window length and is exact in integer cents.
    """

    def running_sum(column: str, offset: int) -> str:
        window = f"{BY_DATE} {frame_type} BETWEEN UNBOUNDED PRECEDING AND {offset:d} PRECEDING"
        return f"coalesce(sum({column}) OVER ({window}), 0)"

    sums = {
        f"_{column}_{length}": expr(
            f"{running_sum(column, 0)} - {running_sum(column, length)}"
        )
        for column in ("cents", "closes")
        for length in lengths
    }
    averages = {f"ma{n}": mean_price(f"_cents_{n}", f"_closes_{n}") for n in lengths}
    return df.withColumns(sums).withColumns(averages).drop("cents", "closes", *sums)


def _with_average_inputs(bars: DataFrame) -> DataFrame:
    has_close = expr("int(close_price IS NOT NULL)")
    return bars.withColumns({"cents": cents("close_price"), "closes": has_close})


def with_calendar_averages(
    bars: DataFrame, lengths: Sequence[int] = MA_PERIODS
) -> DataFrame:
    """Set ``maN`` to the mean close over the N calendar days ending at each bar."""
    return _with_moving_averages(_with_average_inputs(bars), _CALENDAR_DAYS, lengths)


def with_traded_day_averages(
    bars: DataFrame, lengths: Sequence[int] = MA_PERIODS
) -> DataFrame:
    """Set ``maN`` to the mean close over the N bars ending at each current bar."""
    return _with_moving_averages(_with_average_inputs(bars), _TRADED_DAYS, lengths)


def _aggregate_daily_closes(daily_bars: DataFrame) -> DataFrame:
    totals = {name: F.sum(name) for name in ("cents", "closes")}
    return get_latest_per_key(
        _with_average_inputs(daily_bars), STOCK_DAY, ["bar_id"], **totals
    )


def compute_daily_averages(daily_bars: DataFrame) -> DataFrame:
    """Return current bars with calendar-day averages over all rows, including superseded ones."""
    inputs = transform_with_skew_split(
        daily_bars, "bar_id", hot=_aggregate_daily_closes, ordinary=_with_average_inputs
    )
    flagged = inputs.withColumn("_current", is_last_of_day("bar_id"))
    averaged = _with_moving_averages(flagged, _CALENDAR_DAYS, MA_PERIODS)
    return averaged.filter("_current").drop("_current")


def _recompute_averages_by_day(daily_bars: DataFrame) -> DataFrame:
    stock_days = _with_moving_averages(
        _aggregate_daily_closes(daily_bars), _CALENDAR_DAYS, MA_PERIODS
    )
    averages = stock_days.select(*STOCK_DAY, *MA_COLUMNS)
    return skew_join(daily_bars.drop(*MA_COLUMNS), averages, STOCK_DAY, "bar_id")


def recompute_averages(daily_bars: DataFrame) -> DataFrame:
    """Recompute the moving averages of every stored row.

    To avoid window skew, hot stocks are pre-aggregated by day and their averages are joined back.
    """
    return transform_with_skew_split(
        daily_bars,
        "bar_id",
        hot=_recompute_averages_by_day,
        ordinary=with_calendar_averages,
    )


def recompute_affected_averages(
    daily_bars: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Incrementally recompute the moving averages that ``new_rows`` may have changed.

    Only rows within ``LOOK_BACK_DAYS`` of a new row are used.
    """
    # New dates in the same bucket affect one contiguous span, so each stock has very few spans.
    date_bucket = floor(unix_date("trade_date") / LOOK_BACK_DAYS)
    span = struct(
        F.min("trade_date").alias("first"),
        (F.max("trade_date") + LOOK_BACK_DAYS).alias("last"),
    )
    affected_spans = (
        new_rows.groupBy("stock_code", date_bucket)
        .agg(span.alias("span"))
        .groupBy("stock_code")
        .agg(collect_list("span").alias("spans"))
    )

    def in_span(days_before: int) -> Column:
        return expr(
            f"exists(spans, s -> trade_date BETWEEN s.first - {days_before} AND s.last)"
        )

    input_bars = materialize(
        skew_join(daily_bars, affected_spans, STOCK, "bar_id")
        .filter(in_span(days_before=LOOK_BACK_DAYS))
        .select(
            "bar_id",
            *STOCK_DAY,
            "close_price",
            in_span(days_before=0).alias("affected"),
        )
    )
    return (
        recompute_averages(input_bars)
        .filter("affected")
        .select("bar_id", *STOCK_DAY, *MA_COLUMNS)
    )


def get_effective_averages(
    daily_bars: DataFrame, start_date: date | None = None
) -> DataFrame:
    """Return daily averages with the date of the ``next_bar``.

    If ``start_date`` is given, keep only the averages in effect on or after that date.
    """
    averages = compute_daily_averages(daily_bars).withColumn(
        "next_bar", lead_by_stock("trade_date")
    )
    if start_date is None:
        return averages
    return averages.filter(col("next_bar").isNull() | (col("next_bar") >= start_date))


def get_latest_averages_before(
    effective_averages: DataFrame, as_of_dates: Collection[date]
) -> DataFrame:
    """Return each stock's latest averages strictly before each of ``as_of_dates``.

    Each bar is returned once, with all the dates it applies to in ``days``.
    """
    applicable_dates = F.filter(
        lit(sorted(as_of_dates)).cast("array<date>"),
        lambda day: (day > col("trade_date")) & (day <= coalesce("next_bar", day)),
    )
    averages = effective_averages.withColumn("days", applicable_dates).drop(
        "trade_date", "next_bar"
    )
    return averages.filter(size("days") > 0)


def find_ma_crosses(averages: DataFrame, fast: str, slow: str) -> DataFrame:
    """Return the days with a moving average crossover, with the cross type in ``result``."""
    cross = detect_line_cross(
        col(fast), col(slow), lag_by_stock(fast), lag_by_stock(slow)
    )
    signals = averages.select(*STOCK_DAY, cross.alias("result"), fast, slow)
    return signals.filter(col("result").isNotNull())
