"""Stock screens that check whether one metric is a given percentage above or below another."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    bool_or,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    lit,
    lower,
    sequence,
)

from wickline.functions.signals import (
    ABOVE,
    BELOW,
    PRICE_COLUMNS,
    gap_meets_threshold,
    percent_gap,
)
from wickline.operators.averages import (
    LOOK_BACK_DAYS,
    compute_daily_averages,
    recompute_averages,
)
from wickline.operators.calendar import join_by_date, open_days, expand_open_day_ranges
from wickline.operators.skew import skew_join
from wickline.session import materialize
from wickline.sources.schemas import MA_COLUMNS

SCREEN_COLUMNS = (*PRICE_COLUMNS, "volume", *MA_COLUMNS, "k_value", "d_value")
COMPARE_TYPES = (ABOVE, BELOW)
_COLUMN_NAME_ARGUMENTS = ("ma1_col", "ma2_col")


def resolve_screen_column(name: str) -> str:
    """Validate a screen column name case-insensitively and return it in lowercase."""
    if name.lower() not in SCREEN_COLUMNS:
        raise ValueError(
            f"unknown column {name!r}; choose from {', '.join(SCREEN_COLUMNS)}"
        )
    return name.lower()


def has_valid_screen_columns() -> Column:
    """Return a predicate that checks both of a screen's columns are in ``SCREEN_COLUMNS``."""
    is_value_valid, is_base_valid = (
        lower(name).isin(*SCREEN_COLUMNS) for name in _COLUMN_NAME_ARGUMENTS
    )
    return is_value_valid & is_base_valid


def _prepare_screen_inputs(
    daily_bars: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Choose the cheapest plan that provides ``columns``, recomputing any moving averages."""
    if set(columns).isdisjoint(MA_COLUMNS):
        return daily_bars
    if set(columns).issubset(MA_COLUMNS):
        return compute_daily_averages(daily_bars)
    return recompute_averages(daily_bars)


def expand_screen_days(screens: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand each screen to one row per ``trade_date`` in its window.

    The window covers ``day_count`` trading days, up to and including the screen's date.
    """
    date_ranges = screens.withColumns(
        {"include_today": lit(True), "direction": lit("forward")}
    )
    return expand_open_day_ranges(date_ranges, calendar).withColumnRenamed(
        "cal_date", "trade_date"
    )


def run_screens(
    screens: DataFrame,
    daily_bars: DataFrame,
    calendar: DataFrame,
    allow_nulls: bool = False,
) -> DataFrame:
    """Return, per ``call_id``, the stocks that match on any day in the screen's window.

    Stocks with a null metric on any of those days are excluded unless ``allow_nulls`` is set. All
    screens share one scan of the bars, pruned to the columns and dates they need.
    """
    valid_screens = screens.filter(has_valid_screen_columns()).select(
        "call_id",
        "on_date",
        "day_count",
        "percentage",
        *(
            lower(name).alias(name)
            for name in (*_COLUMN_NAME_ARGUMENTS, "compare_type")
        ),
    )
    screen_days = materialize(expand_screen_days(valid_screens, calendar))
    referenced_columns = array_union(collect_set("ma1_col"), collect_set("ma2_col"))
    columns, min_date, max_date = screen_days.agg(
        referenced_columns, F.min("trade_date"), F.max("trade_date")
    ).first()
    if not columns:
        return screen_days.select(
            "call_id", lit(None).cast("string").alias("stock_code")
        )
    column_indices = {
        name: array_position(lit(columns), col(name)) - 1
        for name in _COLUMN_NAME_ARGUMENTS
    }
    value, base = (
        get("figures", col(name).cast("int")) for name in _COLUMN_NAME_ARGUMENTS
    )
    is_match = gap_meets_threshold(
        percent_gap(value, base), col("compare_type"), col("percentage")
    )
    has_disallowed_null = lit(False) if allow_nulls else value.isNull() | base.isNull()
    bars_in_range = daily_bars.filter(
        col("trade_date").between(min_date - timedelta(LOOK_BACK_DAYS), max_date)
    )
    return (
        _prepare_screen_inputs(bars_in_range, columns)
        .select("stock_code", "trade_date", array(*columns).alias("figures"))
        .transform(
            skew_join,
            screen_days.withColumns(column_indices),
            ["trade_date"],
            "stock_code",
        )
        .filter(has_disallowed_null | is_match)
        .groupBy("call_id", "stock_code")
        .agg(bool_or(has_disallowed_null).alias("lacking"))
        .filter(~col("lacking"))
        .drop("lacking")
    )


def compute_screen_history(
    daily_bars: DataFrame,
    calendar: DataFrame,
    value_column: str,
    base_column: str,
    day_count: int,
    percentage: float,
) -> DataFrame:
    """Evaluate one screen in both directions on every trading day, counting its ``hit_days``.

    Only days with a match or a null metric affect the result. Each is exploded to the trading days
    whose window includes it, so a stock needs no bar on the screen date itself.
    """
    if day_count < 1:
        raise ValueError("day_count must be at least 1")
    columns = [resolve_screen_column(value_column), resolve_screen_column(base_column)]
    value, base = map(col, columns)
    conditions = {
        compare_type: gap_meets_threshold(
            percent_gap(value, base), lit(compare_type), lit(percentage)
        )
        for compare_type in COMPARE_TYPES
    } | {"lacking": value.isNull() | base.isNull()}
    trading_days = open_days(calendar)
    ordinal = col("open_ordinal")
    return (
        join_by_date(
            _prepare_screen_inputs(daily_bars, columns),
            "trade_date",
            trading_days,
            "inner",
        )
        .groupBy("stock_code", ordinal)
        .agg(
            *(bool_or(condition).alias(name) for name, condition in conditions.items())
        )
        .filter(greatest(*conditions))
        .withColumn(
            "open_ordinal", explode(sequence(ordinal, ordinal + (day_count - 1)))
        )
        .groupBy("stock_code", ordinal)
        .agg(*(count_if(name).cast("int").alias(name) for name in conditions))
        .filter(col("lacking") == 0)
        .join(
            broadcast(trading_days.withColumnRenamed("cal_date", "on_date")),
            "open_ordinal",
        )
        .unpivot(
            ["on_date", "stock_code"], list(COMPARE_TYPES), "compare_type", "hit_days"
        )
        .filter(col("hit_days") > 0)
    )
