"""Detect published candle classes and crossover signals that were restated by later loads.

A date's signals depend on its own bar and the previous one. The previous bar's date changes only
when a late-arriving bar fills a gap. Instead of replaying every load over all bars, each date is
replayed against its few predecessors, and only if a later load touched it or one of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    element_at,
    explode,
    get,
    lag,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from wickline.functions.signals import (
    PRICE_COLUMNS,
    candle_class,
    detect_oscillator_cross,
)
from wickline.operators.latest import STOCK_DAY
from wickline.operators.skew import skew_join
from wickline.session import materialize

_KD_COLUMNS = ("k_value", "d_value")


def _with_predecessors(day: Column, place: Column) -> Column:
    """Return ``day`` and every immediate predecessor it has had since its first load.

    ``place`` is the zero-based index of ``day`` in the stock's ``days`` array.
    """

    def add_predecessor(acc: Column, candidate: Column) -> Column:
        tail_load = element_at(acc, -1).first_load
        was_predecessor = (tail_load > day.first_load) & (
            candidate.first_load < tail_load
        )
        return when(was_predecessor, array_append(acc, candidate)).otherwise(acc)

    day_and_prev = array_compact(array(day, get("days", place - 1)))
    prev_arrived_late = element_at(day_and_prev, -1).first_load > day.first_load
    dependencies = aggregate(
        reverse(F.slice("days", 1, place)), day_and_prev, add_predecessor
    )
    return when(prev_arrived_late, dependencies).otherwise(day_and_prev)


def _build_signal_dependencies(daily_bars: DataFrame) -> DataFrame:
    """Map each potentially restated ``signal_date`` to every ``trade_date`` it has depended on."""
    load_times = (
        F.min("loaded_at").alias("first_load"),
        F.max("loaded_at").alias("last_load"),
    )
    days = sort_array(collect_list(struct("trade_date", "first_load", "last_load")))
    return (
        daily_bars.groupBy(*STOCK_DAY)
        .agg(*load_times)
        .groupBy("stock_code")
        .agg(days.alias("days"))
        .select(
            "stock_code", explode(transform("days", _with_predecessors)).alias("days")
        )
        .filter("array_max(days.last_load) > days[0].first_load")
        .selectExpr(
            "stock_code",
            "days[0].trade_date AS signal_date",
            "explode(days.trade_date) AS trade_date",
        )
    )


def find_restatements(daily_bars: DataFrame) -> DataFrame:
    """Return old and new values for each published candle class or crossover a load changed."""
    version = struct("trade_date", "bar_id", *PRICE_COLUMNS, *_KD_COLUMNS)
    is_signal_date = col("trade_date") == col("signal_date")
    by_load = Window.partitionBy("stock_code", "signal_date").orderBy("loaded_at")
    cross = detect_oscillator_cross(
        *(col(bar)[line] for bar in ("own", "before") for line in _KD_COLUMNS)
    )
    return (
        skew_join(
            daily_bars,
            materialize(_build_signal_dependencies(daily_bars)),
            STOCK_DAY,
            "bar_id",
        )
        .groupBy("stock_code", "signal_date", "loaded_at")
        .agg(
            F.max(when(is_signal_date, version)).alias("own"),
            F.max(when(~is_signal_date, version)).alias("before"),
        )
        .withColumns({bar: F.max(bar).over(by_load) for bar in ("own", "before")})
        .filter("own IS NOT NULL")
        .select("*", *(f"own.{price}" for price in PRICE_COLUMNS))
        .withColumns({"new_up_down": candle_class("before"), "new_signal": cross})
        .withColumns(
            {f"old_{s}": lag(f"new_{s}").over(by_load) for s in ("up_down", "signal")}
        )
        .filter("old_up_down IS NOT NULL")
        .filter("old_up_down != new_up_down OR old_signal IS DISTINCT FROM new_signal")
        .withColumnRenamed("signal_date", "trade_date")
        .select(
            *STOCK_DAY,
            "loaded_at",
            "old_up_down",
            "new_up_down",
            "old_signal",
            "new_signal",
        )
    )
