"""Build the trading calendar, number its trading days and expand trading-day ranges.

DataFrames with one row per date grow by 366 rows a year, regardless of the number of stocks or
polls. They are the only ones that are globally sorted or broadcast without a size check.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    least,
    lit,
    lower,
    make_date,
    row_number,
    sequence,
    unix_date,
    weekday,
    when,
    year,
)

from wickline.operators.latest import get_latest_per_key
from wickline.sources.schemas import MARKET_CLOSED

# Holiday notice labels for the first trading day of the year and the first after Lunar New Year.
OPENING_DAY_NAMES = ("國曆新年開始交易日", "農曆春節後開始交易日")

# Date step for each direction. Note that callers pass "forward" to look back in time.
DIRECTIONS = {"forward": -1, "backward": 1}

# An inferred trading day needs at least this fraction of the peak daily row count within +/-7 days.
SESSION_SHARE = 0.25


def date_order_window(date_column: str) -> WindowSpec:
    """Return an unpartitioned window ordered by date, for DataFrames with one row per date."""
    return Window.orderBy(date_column)


def join_by_date(
    rows: DataFrame, date_column: str, date_lookup: DataFrame, how: str
) -> DataFrame:
    """Broadcast join a lookup with one row per ``cal_date`` to avoid shuffling ``rows``."""
    lookup = date_lookup.withColumnRenamed("cal_date", date_column)
    return rows.join(broadcast(lookup), date_column, how)


def is_open_row() -> Column:
    """Check whether a calendar row is marked open. A date is open if any of its rows is."""
    return coalesce(col("day_of_stock") != MARKET_CLOSED, lit(False))


def get_calendar_days(calendar: DataFrame) -> DataFrame:
    """Return one row per calendar date with an ``is_open`` flag."""
    return calendar.groupBy("cal_date").agg(bool_or(is_open_row()).alias("is_open"))


def open_days(calendar: DataFrame) -> DataFrame:
    """Return the trading days with their ``open_ordinal``, which does not reset between years."""
    ordinal = row_number().over(date_order_window("cal_date"))
    trading_days = calendar.filter(is_open_row()).select("cal_date").distinct()
    return trading_days.withColumn("open_ordinal", ordinal)


def filter_open_days(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep the rows whose ``trade_date`` is a trading day."""
    return join_by_date(
        rows, "trade_date", open_days(calendar).select("cal_date"), "left_semi"
    )


def with_open_flag(
    rows: DataFrame, calendar: DataFrame, date_column: str = "trade_date"
) -> DataFrame:
    """Add ``is_open``, defaulting to false for dates missing from the calendar."""
    flagged = join_by_date(rows, date_column, get_calendar_days(calendar), "left")
    return flagged.fillna({"is_open": False})


def _compute_open_ordinals(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Union ``dates`` with the calendar dates and add a running count of trading days."""
    all_days = get_calendar_days(calendar.unionByName(dates, allowMissingColumns=True))
    running_open_count = count_if("is_open").over(date_order_window("cal_date"))
    return all_days.withColumn("open_ordinal", running_open_count.cast("int"))


def with_open_ordinal(
    rows: DataFrame,
    calendar: DataFrame,
    date_column: str = "trade_date",
    dates_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_open`` and ``open_ordinal``, even for closed dates and those outside the calendar.

    ``dates_from`` is an optional, cheaper-to-read DataFrame containing every date in ``rows``.
    """
    source = rows if dates_from is None else dates_from
    dates = source.select(col(date_column).alias("cal_date"))
    return join_by_date(
        rows, date_column, _compute_open_ordinals(dates, calendar), "inner"
    )


def infer_calendar(activity: DataFrame) -> DataFrame:
    """Infer a trading calendar from the daily row counts in ``activity``."""
    centered_window = Window.orderBy(unix_date("cal_date")).rangeBetween(-7, 7)
    is_trading_day = col("count") >= SESSION_SHARE * F.max("count").over(
        centered_window
    )
    day_number = count_if("traded").over(
        date_order_window("cal_date").partitionBy(year("cal_date"))
    )
    return (
        activity.groupBy(col("trade_date").alias("cal_date"))
        .count()
        .withColumn("traded", is_trading_day)
        .withColumn(
            "day_of_stock",
            when(col("traded"), day_number).otherwise(MARKET_CLOSED).cast("int"),
        )
        .select("cal_date", "day_of_stock")
    )


def build_date_spine(calendar: DataFrame) -> DataFrame:
    """Generate every date from the calendar's first to its last, including missing ones."""
    date_range = calendar.agg(
        sequence(F.min("cal_date"), F.max("cal_date")).alias("dates")
    )
    return date_range.select(explode("dates").alias("cal_date"))


def build_day_index(calendar: DataFrame) -> DataFrame:
    """Build a date spine with each date's ordinal and its previous and next trading days."""
    open_date = when(col("is_open"), col("cal_date"))
    preceding = date_order_window("cal_date").rowsBetween(Window.unboundedPreceding, -1)
    following = preceding.orderBy(desc("cal_date"))
    return _compute_open_ordinals(build_date_spine(calendar), calendar).withColumns(
        {
            "previous_open": F.max(open_date).over(preceding),
            "next_open": F.min(open_date).over(following),
        }
    )


def direction_step(direction: Column) -> Column:
    """Map a case-insensitive direction to its date step, or null if it is not recognized."""
    step_map = create_map(*(lit(item) for pair in DIRECTIONS.items() for item in pair))
    return step_map[lower(direction)]


def expand_open_day_ranges(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand each range request to one row per trading day, with ``step_no`` and ``cal_date``.

    A request has ``on_date``, ``day_count``, ``include_today`` and ``direction`` columns. Ranges
    are computed from trading-day ordinals and truncated at the calendar's bounds.
    """
    trading_days = open_days(calendar)
    step = direction_step(col("direction"))
    first_ordinal = col("first_ordinal")
    include_today = coalesce("include_today", lit(False))
    offset = when(step < 0, -(col("is_open") & ~include_today).cast("int")).otherwise(
        (~(col("is_open") & include_today)).cast("int")
    )
    available_days = when(step < 0, first_ordinal).otherwise(
        trading_days.agg(count("*")).scalar() - first_ordinal + 1
    )
    valid_requests = requests.filter(step.isNotNull() & (col("day_count") >= 1))
    return (
        with_open_ordinal(valid_requests, calendar, "on_date")
        .withColumn("first_ordinal", col("open_ordinal") + offset)
        .withColumn("taken", least("day_count", available_days.cast("int")))
        .filter(col("taken") >= 1)
        .withColumn("step_no", explode(sequence(lit(1), "taken")))
        .withColumn("open_ordinal", first_ordinal + step * (col("step_no") - 1))
        .join(broadcast(trading_days), "open_ordinal")
        .select(*requests.columns, "step_no", "cal_date")
    )


def build_calendar_years(holidays: DataFrame) -> DataFrame:
    """Build a full calendar for each year in ``holidays`` from its latest non-empty notice."""
    latest_notices = get_latest_per_key(
        holidays.select("target_year", "fetched_at", "page_id"),
        ["target_year"],
        ["fetched_at", "page_id"],
    )
    year_start = make_date("target_year", lit(1), lit(1))
    year_dates = sequence(year_start, make_date("target_year", lit(12), lit(31)))
    holiday_name = col("holiday_name")
    is_open_per_notice = holiday_name.rlike("|".join(OPENING_DAY_NAMES)) | col(
        "last_session"
    )
    is_open = coalesce(is_open_per_notice, weekday("cal_date") < 5)
    day_number = count_if(is_open).over(
        Window.partitionBy("target_year").orderBy("cal_date")
    )
    return (
        latest_notices.select(
            "target_year", "page_id", explode(year_dates).alias("cal_date")
        )
        .join(holidays, ["target_year", "page_id", "cal_date"], "left")
        .select(
            "cal_date",
            when(is_open, day_number)
            .otherwise(MARKET_CLOSED)
            .cast("int")
            .alias("day_of_stock"),
            coalesce(holiday_name, lit("")).alias("other"),
        )
    )
