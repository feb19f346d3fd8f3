"""Batch jobs that process the calls in ``procedure_calls``, one job per routine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wickline.operators.calendar import expand_open_day_ranges
from wickline.operators.calls import get_routine_calls, find_argument_errors
from wickline.operators.candles import classify_candles
from wickline.operators.crosses import kd_crosses
from wickline.operators.indicators import VOLUME_WINDOW
from wickline.operators.latest import STOCK_DAY
from wickline.operators.ranges import mean_close_in_ranges, join_on_date_range
from wickline.operators.screens import expand_screen_days, run_screens
from wickline.operators.skew import skew_join
from wickline.operators.volume import (
    classify_requested_volumes,
    with_volume_class,
    with_volume_in_spans,
)
from wickline.plans.inputs import read_bars
from wickline.plans.routines import register_screen_functions
from wickline.reporting import report
from wickline.session import checkpoint, materialize
from wickline.sources.warehouse import Warehouse


def _read_validated_calls(warehouse: Warehouse, routine: str) -> DataFrame:
    calls = warehouse.read("procedure_calls").filter(col("proc_name") == routine)
    calendar = warehouse.read("trading_calendar")
    report(
        f"{routine} calls",
        find_argument_errors(calls, calendar).groupBy("problem").count(),
    )
    return get_routine_calls(calls, routine)


def data_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored quotes for each call's stock and inclusive date range."""
    warehouse = Warehouse(spark, data_dir)
    calls = get_routine_calls(warehouse.read("procedure_calls"), "data_by_date_range")
    quotes = warehouse.read("stock_data")
    return join_on_date_range(calls, quotes, "record_id").select(
        "call_id", *quotes.columns
    )


def avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average stored close for each call's stock and date range.

    Includes duplicates and zeros. The average is null if the range has no closes.
    """
    warehouse = Warehouse(spark, data_dir)
    calls = get_routine_calls(warehouse.read("procedure_calls"), "avg_price")
    return mean_close_in_ranges(calls, warehouse.read("stock_data"))


def find_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the N nearest trading days before or after each call's date, across years.

    The direction "forward" returns earlier dates and "backward" returns later ones. A date that
    appears twice in the calendar counts once but returns both rows.
    """
    warehouse = Warehouse(spark, data_dir)
    calendar = warehouse.read("trading_calendar")
    days = expand_open_day_ranges(
        _read_validated_calls(warehouse, "find_date"), calendar
    )
    return days.join(calendar, "cal_date").select(
        "call_id", "step_no", "cal_date", "day_of_stock"
    )


def candlestick_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the candle for each call's stock and date, omitting calls with no matching bar."""
    warehouse = Warehouse(spark, data_dir)
    calls = get_routine_calls(warehouse.read("procedure_calls"), "candlestick")
    classes = classify_candles(read_bars(warehouse, calls))
    requests = calls.withColumnRenamed("on_date", "trade_date")
    return skew_join(requests, classes, STOCK_DAY, "call_id").select(
        "call_id", *classes.columns
    )


def ma_gap_screen(
    spark: SparkSession, data_dir: str, *, allow_nulls: bool = False
) -> DataFrame:
    """For each call, find stocks where one column is a given percentage above or below another.

    One match within the last ``day_count`` trading days is enough. Stocks missing either value on
    any of those days are excluded unless ``allow_nulls`` is set. Moving averages are recomputed.
    """
    warehouse = Warehouse(spark, data_dir)
    bars = warehouse.read("daily_bars")
    calendar = warehouse.read("trading_calendar")
    return run_screens(
        _read_validated_calls(warehouse, "ma_gap_screen"), bars, calendar, allow_nulls
    )


def screen_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each matched stock's volume on its screen's days, relative to its last 20 bars.

    A day without a bar is neither heavy nor light. Also registers the SQL functions ``find_date``,
    ``ma_gap_screen`` and ``volume_type`` in the session for drill-down queries.
    """
    warehouse = Warehouse(spark, data_dir)
    register_screen_functions(warehouse)
    screens = get_routine_calls(warehouse.read("procedure_calls"), "ma_gap_screen")
    calendar = warehouse.read("trading_calendar")
    thresholds = warehouse.read("volume_thresholds")
    date_ranges = (
        expand_screen_days(screens, calendar)
        .groupBy("call_id")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count("*").cast("int").alias("days"),
        )
    )
    matches = run_screens(screens, warehouse.read("daily_bars"), calendar)
    classified = with_volume_class(
        read_bars(warehouse), calendar, thresholds, VOLUME_WINDOW
    )
    return with_volume_in_spans(
        materialize(matches.join(materialize(date_ranges), "call_id")), classified
    )


def kd_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KD oscillator crosses for each call's stock and date range.

    A cross on the first day of the range is detected using the last bar before the range.
    """
    warehouse = Warehouse(spark, data_dir)
    calls = get_routine_calls(warehouse.read("procedure_calls"), "kd_cross")
    crosses = checkpoint(
        kd_crosses(read_bars(warehouse, calls)).select(*STOCK_DAY, "result")
    )
    return join_on_date_range(calls, crosses, "trade_date").select(
        "call_id", *crosses.columns
    )


def volume_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the volume for each call's stock and date, relative to the stock's last N bars.

    Classes range from -2 (very light) to 2 (very heavy). Returns 99 for a day without trading and
    0 for a missing bar or threshold row.
    """
    warehouse = Warehouse(spark, data_dir)
    calls = _read_validated_calls(warehouse, "volume_type")
    calendar = warehouse.read("trading_calendar")
    thresholds = warehouse.read("volume_thresholds")
    return classify_requested_volumes(
        calls, read_bars(warehouse, calls), calendar, thresholds
    )


def call_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors for each invalid call to help diagnose empty results."""
    warehouse = Warehouse(spark, data_dir)
    return find_argument_errors(
        warehouse.read("procedure_calls"), warehouse.read("trading_calendar")
    )
