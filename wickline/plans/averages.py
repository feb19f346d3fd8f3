"""Moving average jobs and the signals derived from them."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, transform

from wickline.functions.text import normalize_stock_code
from wickline.functions.times import month_start, timestamp_ntz_literal
from wickline.operators.averages import (
    find_ma_crosses,
    compute_daily_averages,
    recompute_affected_averages,
    recompute_averages,
    with_traded_day_averages,
)
from wickline.operators.latest import STOCK_DAY
from wickline.operators.merges import upserted
from wickline.operators.quotes import is_in_stocks
from wickline.operators.screens import compute_screen_history
from wickline.operators.smoothing import compute_emas
from wickline.plans.inputs import read_traded_bars
from wickline.reporting import report_counts
from wickline.session import checkpoint
from wickline.sources.schemas import MA_COLUMNS
from wickline.sources.warehouse import Warehouse

# Default start time for the first incremental refresh of an output directory.
FIRST_REFRESH_SINCE = datetime(2024, 12, 13)

STOCK_BUCKETS = 32

_AVERAGE_ROW_COLUMNS = ("bar_id", *STOCK_DAY, *MA_COLUMNS)


def _stock_bucket(stock_code: Column) -> Column:
    """Return the stock's bucket, using the shuffle hash so each task writes to few buckets."""
    return pmod(F.hash(stock_code), STOCK_BUCKETS)


def ma_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stocks: str | Sequence[str] | None = None,
) -> DataFrame:
    """Recompute the six moving averages for some or all stocks and store them with the bars.

    ``maN`` is the stock's mean close over the N calendar days ending on the row's date, including
    duplicates and zeros. Publishes ``daily_bars`` partitioned by stock bucket, rewriting only the
    selected stocks' buckets and preserving all other values. Returns the refreshed averages.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    is_selected = is_in_stocks(stocks)
    bucket = _stock_bucket(col("stock_code"))
    bucket_ids = []
    metadata = warehouse.facts("daily_bars")
    with warehouse.publish() as publication:
        if stocks is None:
            publication.clear("daily_bars")
            updated = recompute_averages(warehouse.read("daily_bars"))
        else:
            codes = lit([stocks] if isinstance(stocks, str) else list(stocks))
            buckets = transform(
                codes, lambda code: _stock_bucket(normalize_stock_code(code))
            )
            bucket_ids = spark.range(1).select(buckets).first()[0]
            bars = warehouse.read_where("daily_bars", bucket, bucket_ids)
            updated = recompute_averages(bars.filter(is_selected)).unionByName(
                bars.filter(~is_selected)
            )
        written = publication.replace_partitions(
            "daily_bars", updated, bucket, bucket_ids, **metadata
        )
    return written.filter(is_selected).select(*_AVERAGE_ROW_COLUMNS)


def ma_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the moving averages affected by newly loaded bars.

    Processes rows loaded at or after ``since``. By default, processes all unprocessed rows from the
    saved start time onward, regardless of file arrival order. Upserts into ``moving_averages``,
    rewriting only the affected month partitions, and returns the refreshed rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    bars = warehouse.read("daily_bars")
    saved_start = warehouse.progress("ma_incremental")
    start = (
        datetime.fromisoformat(saved_start)
        if saved_start
        else since or FIRST_REFRESH_SINCE
    )
    new_bars = bars.filter(col("loaded_at") >= timestamp_ntz_literal(since or start))
    if since is None and (processed := warehouse.find("averaged_bars")) is not None:
        new_bars = new_bars.join(processed, ["bar_id", "loaded_at"], "left_anti")
    with warehouse.publish() as publication:
        new_bars = publication.append(
            "averaged_bars", new_bars.select("bar_id", "loaded_at", *STOCK_DAY)
        )
        refreshed = checkpoint(recompute_affected_averages(bars, new_bars))
        upsert_by_bar_id = partial(upserted, keys=["bar_id"])
        publication.fold_in(
            "moving_averages", refreshed, month_start("trade_date"), upsert_by_bar_id
        )
        publication.progress["ma_incremental"] = min(start, since or start).isoformat()
    report_counts("averages", refreshed=refreshed.count())
    return refreshed


def ma_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six moving averages over each stock's traded days instead of calendar days."""
    bars = read_traded_bars(Warehouse(spark, data_dir))
    return with_traded_day_averages(bars).select(*STOCK_DAY, *MA_COLUMNS)


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages over each stock's full trading history."""
    return compute_emas(read_traded_bars(Warehouse(spark, data_dir)))


def ma_cross(
    spark: SparkSession, data_dir: str, *, fast: str = "ma5", slow: str = "ma20"
) -> DataFrame:
    """Find crossovers between each stock's fast and slow calendar-day moving averages."""
    averages = compute_daily_averages(Warehouse(spark, data_dir).read("daily_bars"))
    return find_ma_crosses(averages, fast, slow)


def ma_gap_all_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    value_column: str = "ma5",
    base_column: str = "ma20",
    day_count: int = 5,
    percentage: float = 3.0,
) -> DataFrame:
    """Compute historical results of the moving-average gap screen for every trading day."""
    warehouse = Warehouse(spark, data_dir)
    bars = warehouse.read("daily_bars")
    calendar = warehouse.read("trading_calendar")
    return compute_screen_history(
        bars, calendar, value_column, base_column, day_count, percentage
    )
