"""Ad hoc lookups from Python or SQL. Each matches its batch job's result for a single call."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from wickline.functions.text import normalize_stock_code
from wickline.operators.calendar import DIRECTIONS, expand_open_day_ranges
from wickline.operators.candles import classify_candles
from wickline.operators.crosses import kd_crosses
from wickline.operators.latest import STOCK_DAY, current_bars
from wickline.operators.quotes import is_in_stocks
from wickline.operators.screens import COMPARE_TYPES, resolve_screen_column, run_screens
from wickline.operators.volume import classify_requested_volumes
from wickline.plans.routines import register_screen_functions, register_stock_functions
from wickline.sources.warehouse import Warehouse


def register_sql_functions(spark: SparkSession, data_dir: str) -> None:
    """Register the lookups as session SQL functions over the current snapshot of ``data_dir``."""
    warehouse = Warehouse(spark, data_dir)
    register_stock_functions(warehouse)
    register_screen_functions(warehouse)


def _build_single_call(
    spark: SparkSession, **arguments: Column | date | float | str
) -> DataFrame:
    columns = (lit(value).alias(name) for name, value in arguments.items())
    return spark.range(0, 1, 1, 1).select(col("id").alias("call_id"), *columns)


def _read_stock_bars(warehouse: Warehouse, stock: str, end_date: date) -> DataFrame:
    bars = warehouse.read("daily_bars")
    return current_bars(
        bars.filter(is_in_stocks(stock) & (col("trade_date") <= end_date))
    )


def stock_quotes(
    spark: SparkSession, data_dir: str, stock: str, start_date: date, end_date: date
) -> DataFrame:
    """Read one stock's stored quotes within an inclusive date range."""
    quotes = Warehouse(spark, data_dir).read("stock_data")
    return quotes.filter(
        is_in_stocks(stock) & col("trade_date").between(start_date, end_date)
    )


def stock_avg_price(
    spark: SparkSession, data_dir: str, stock: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one stock's average stored close within a date range, or null if it has no closes."""
    quotes = stock_quotes(spark, data_dir, stock, start_date, end_date)
    return quotes.agg(avg("c").alias("avg_price"))


def stock_candlestick(
    spark: SparkSession, data_dir: str, stock: str, on_date: date
) -> DataFrame:
    """Classify one stock's candle on the given date."""
    bars = _read_stock_bars(Warehouse(spark, data_dir), stock, on_date)
    return classify_candles(bars).filter(col("trade_date") == on_date)


def stock_kd_crosses(
    spark: SparkSession, data_dir: str, stock: str, start_date: date, end_date: date
) -> DataFrame:
    """List one stock's KD oscillator crosses within a date range, in date order."""
    crosses = kd_crosses(_read_stock_bars(Warehouse(spark, data_dir), stock, end_date))
    crosses_in_range = crosses.filter(col("trade_date") >= start_date)
    return crosses_in_range.select(*STOCK_DAY, "result").orderBy("trade_date")


def stock_volume_type(
    spark: SparkSession, data_dir: str, stock: str, day_count: int, on_date: date
) -> DataFrame:
    """Classify one stock's volume on the given date, relative to its last ``day_count`` bars."""
    warehouse = Warehouse(spark, data_dir)
    return classify_requested_volumes(
        _build_single_call(
            spark,
            stock_code=normalize_stock_code(lit(stock)),
            on_date=on_date,
            day_count=day_count,
        ),
        _read_stock_bars(warehouse, stock, on_date),
        warehouse.read("trading_calendar"),
        warehouse.read("volume_thresholds").filter(col("compare_with") == day_count),
    ).select("volume_type")


def nearest_trading_days(
    spark: SparkSession,
    data_dir: str,
    on_date: date,
    day_count: int,
    direction: str,
    include_today: bool = False,
) -> DataFrame:
    """List the trading days before ("forward") or after ("backward") a date, nearest first."""
    if direction.lower() not in DIRECTIONS:
        raise ValueError(
            f"direction must be one of {', '.join(DIRECTIONS)}, not {direction!r}"
        )
    calendar = Warehouse(spark, data_dir).read("trading_calendar")
    call = _build_single_call(
        spark,
        on_date=on_date,
        day_count=day_count,
        include_today=include_today,
        direction=direction,
    )
    days = expand_open_day_ranges(call, calendar).join(calendar, "cal_date")
    return days.select("step_no", "cal_date", "day_of_stock").orderBy("step_no")


def screen_stocks(
    spark: SparkSession,
    data_dir: str,
    value_column: str,
    base_column: str,
    on_date: date,
    day_count: int,
    percentage: float,
    compare_type: str,
    allow_nulls: bool = False,
) -> DataFrame:
    """List stocks where one column was a given percentage above or below another on a recent day."""
    if compare_type.lower() not in COMPARE_TYPES:
        raise ValueError(f"compare_type must be one of {', '.join(COMPARE_TYPES)}")
    warehouse = Warehouse(spark, data_dir)
    screen = _build_single_call(
        spark,
        on_date=on_date,
        day_count=day_count,
        ma1_col=resolve_screen_column(value_column),
        ma2_col=resolve_screen_column(base_column),
        percentage=percentage,
        compare_type=compare_type,
    )
    bars = warehouse.read("daily_bars")
    calendar = warehouse.read("trading_calendar")
    return run_screens(screen, bars, calendar, allow_nulls).select("stock_code")
