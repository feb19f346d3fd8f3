"""Analysis routines as SQL UDFs. Each matches its batch job's result for the given arguments.

They are plain SQL over views, so Spark inlines them and pushes the stock code predicate down to
the scan.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, map_from_arrays

from wickline.functions.signals import ABOVE, BELOW, volume_class_sql
from wickline.operators.averages import recompute_averages
from wickline.operators.calendar import with_open_flag
from wickline.operators.candles import classify_candles
from wickline.operators.crosses import kd_crosses
from wickline.operators.latest import STOCK_DAY
from wickline.operators.screens import SCREEN_COLUMNS
from wickline.operators.volume import THRESHOLD_COLUMNS, get_volume_thresholds
from wickline.plans.inputs import read_bars
from wickline.sources.warehouse import Warehouse

_STOCK_PREDICATE = "stock_code = upper(trim(code))"
_RANGE_PREDICATE = f"{_STOCK_PREDICATE} AND trade_date BETWEEN start_date AND end_date"
_RANGE_PARAMETERS = "code STRING, start_date DATE, end_date DATE"

_STOCK_FUNCTIONS = (
    f"""avg_price({_RANGE_PARAMETERS}) RETURNS DOUBLE
        RETURN SELECT avg(c) FROM wickline_quotes WHERE {_RANGE_PREDICATE}""",
    f"""data_by_date_range({_RANGE_PARAMETERS}) RETURNS TABLE
        RETURN SELECT * FROM wickline_quotes WHERE {_RANGE_PREDICATE}""",
    f"""candlestick_all(code STRING) RETURNS TABLE
        RETURN SELECT * FROM wickline_candles WHERE {_STOCK_PREDICATE}""",
    f"""candlestick_one_day(code STRING, on_date DATE) RETURNS TABLE
        RETURN SELECT * FROM wickline_candles WHERE {_STOCK_PREDICATE} AND trade_date = on_date""",
    f"""kd_cross({_RANGE_PARAMETERS}) RETURNS TABLE
        RETURN SELECT * FROM wickline_crosses WHERE {_RANGE_PREDICATE}""",
)


def _nearest_open_days_sql(distance: str, include_today: str) -> str:
    """Build SQL selecting calendar rows of the ``day_count`` nearest open dates by signed distance."""
    return f"""
        SELECT step_no, cal_date, day_of_stock
        FROM (
            SELECT *, dense_rank() OVER (ORDER BY distance) AS step_no
            FROM (SELECT *, {distance} AS distance FROM wickline_open_days)
            WHERE distance > 0 OR distance = 0 AND {include_today}
        )
        WHERE step_no <= day_count"""


_DAYS_BACK = "datediff(on_date, cal_date)"
_THRESHOLDS_TYPE = (
    f"STRUCT<{', '.join(f'{name}: DOUBLE' for name in THRESHOLD_COLUMNS)}>"
)
_DIRECTION_SIGN = (
    "CASE lower(direction) WHEN 'forward' THEN 1 WHEN 'backward' THEN -1 END"
)

_SCREEN_FUNCTIONS = (
    f"""find_date(on_date DATE, day_count INT, include_today BOOLEAN, direction STRING)
        RETURNS TABLE
        RETURN {_nearest_open_days_sql(f"{_DIRECTION_SIGN} * {_DAYS_BACK}", "include_today")}""",
    f"""ma_gap_screen(ma1_col STRING, ma2_col STRING, on_date DATE, day_count INT,
                      percentage DOUBLE, compare_type STRING)
        RETURNS TABLE
        RETURN SELECT stock_code
        FROM (
            SELECT stock_code, value + base IS NULL AS lacking,
                   CASE lower(compare_type) WHEN '{ABOVE}' THEN 1 WHEN '{BELOW}' THEN -1 END
                       * try_divide(value - base, abs(base)) * 100 >= percentage AS hit
            FROM (
                SELECT stock_code, figures[lower(ma1_col)] AS value, figures[lower(ma2_col)] AS base
                FROM wickline_figures JOIN ({_nearest_open_days_sql(_DAYS_BACK, "true")}) ON trade_date = cal_date
            )
        )
        GROUP BY stock_code
        HAVING bool_or(hit) AND NOT bool_or(lacking)""",
    f"""wickline_volume_class(is_open BOOLEAN, volume_rank BIGINT, day_count INT, shares {_THRESHOLDS_TYPE})
        RETURNS INT
        RETURN {volume_class_sql("volume_rank", "day_count")}""",
    f"""volume_type(code STRING, day_count INT, on_date DATE) RETURNS INT
        RETURN wickline_volume_class(
            (SELECT count(*) > 0 FROM wickline_open_days WHERE cal_date = on_date),
            (
                SELECT sum(int(volume >= own OR own IS NULL))
                FROM (
                    SELECT volume, row_number() OVER back AS age,
                           first(volume) OVER back AS own, first(trade_date) OVER back AS newest
                    FROM wickline_bars WHERE {_STOCK_PREDICATE} AND trade_date <= on_date
                    WINDOW back AS (PARTITION BY stock_code ORDER BY trade_date DESC)
                )
                WHERE age <= day_count AND newest = on_date
            ),
            day_count,
            (SELECT first(shares) FROM wickline_thresholds WHERE compare_with = day_count)
        )""",
)


def _register_functions(
    spark: SparkSession, functions: Iterable[str], **views: DataFrame
) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(f"wickline_{name}")
    for definition in functions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_screen_functions(store: Warehouse) -> None:
    """Register ``find_date``, ``ma_gap_screen`` and ``volume_type`` in the store's session."""
    calendar = store.read("trading_calendar")
    metrics_map = map_from_arrays(lit(list(SCREEN_COLUMNS)), array(*SCREEN_COLUMNS))
    _register_functions(
        store.spark,
        _SCREEN_FUNCTIONS,
        open_days=with_open_flag(calendar, calendar, "cal_date")
        .filter("is_open")
        .drop("is_open"),
        figures=recompute_averages(store.read("daily_bars")).withColumn(
            "figures", metrics_map
        ),
        bars=read_bars(store),
        thresholds=get_volume_thresholds(store.read("volume_thresholds")).toDF(
            "compare_with", "shares"
        ),
    )


def register_stock_functions(store: Warehouse) -> None:
    """Register the per-stock quote, candle and KD cross functions in the store's session."""
    bars = read_bars(store)
    _register_functions(
        store.spark,
        _STOCK_FUNCTIONS,
        quotes=store.read("stock_data"),
        candles=classify_candles(bars),
        crosses=kd_crosses(bars).select(*STOCK_DAY, "result"),
    )
