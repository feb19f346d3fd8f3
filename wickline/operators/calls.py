"""Extract and validate the arguments of analysis routine calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lower

from wickline.functions.evaluation import matching_rule_names
from wickline.functions.text import normalize_stock_code
from wickline.operators.calendar import DIRECTIONS, with_open_flag
from wickline.operators.screens import COMPARE_TYPES, has_valid_screen_columns

_RANGE_ARGUMENTS = ("stock_code", "start_date", "end_date")
ARGUMENTS = {
    "data_by_date_range": _RANGE_ARGUMENTS,
    "avg_price": _RANGE_ARGUMENTS,
    "kd_cross": _RANGE_ARGUMENTS,
    "candlestick": ("stock_code", "on_date"),
    "volume_type": ("stock_code", "on_date", "day_count"),
    "find_date": ("on_date", "day_count", "include_today", "direction"),
    "ma_gap_screen": (
        "on_date",
        "day_count",
        "ma1_col",
        "ma2_col",
        "percentage",
        "compare_type",
    ),
}
OPTIONAL_ARGUMENTS = {"include_today"}


def get_routine_calls(procedure_calls: DataFrame, routine: str) -> DataFrame:
    """Return the ``call_id`` and arguments of a routine's calls, with normalized stock codes."""
    return (
        procedure_calls.filter(col("proc_name") == routine)
        .withColumn("stock_code", normalize_stock_code("stock_code"))
        .select("call_id", *ARGUMENTS[routine])
    )


def _accepts_argument(argument: str) -> Column:
    return col("proc_name").isin(
        [name for name, params in ARGUMENTS.items() if argument in params]
    )


def find_argument_errors(procedure_calls: DataFrame, calendar: DataFrame) -> DataFrame:
    """Validate arguments and return one row per call and violated rule, named in ``problem``."""
    required_args = sorted(set().union(*ARGUMENTS.values()) - OPTIONAL_ARGUMENTS)
    is_non_trading_day = col("on_date").isNotNull() & ~col("is_open")
    rules = {
        "unknown_routine": ~col("proc_name").isin(*ARGUMENTS),
        "missing_argument": greatest(
            *(_accepts_argument(name) & col(name).isNull() for name in required_args)
        ),
        "reversed_range": _accepts_argument("end_date")
        & (col("end_date") < col("start_date")),
        "day_count_below_1": _accepts_argument("day_count") & (col("day_count") < 1),
        "invalid_direction": _accepts_argument("direction")
        & ~lower("direction").isin(*DIRECTIONS),
        "unknown_column": _accepts_argument("ma1_col") & ~has_valid_screen_columns(),
        "unknown_type": _accepts_argument("compare_type")
        & ~lower("compare_type").isin(*COMPARE_TYPES),
        "not_a_trading_day": (col("proc_name") == "volume_type") & is_non_trading_day,
    }
    return with_open_flag(procedure_calls, calendar, "on_date").select(
        "call_id", "proc_name", explode(matching_rule_names(rules)).alias("problem")
    )
