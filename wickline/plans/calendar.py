"""Jobs that load, index and audit the trading calendar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from wickline.operators.audits import audit_calendar
from wickline.operators.calendar import build_calendar_years, build_day_index
from wickline.reporting import report
from wickline.session import checkpoint
from wickline.sources.pages import (
    extract_holidays,
    get_notice_rejects,
    parse_notice_rows,
)
from wickline.sources.warehouse import Warehouse


def holiday_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates and names of holidays and special trading days from every holiday notice.

    Returns one row per page and date. ``last_session`` marks the last trading day before Lunar New
    Year.
    """
    notice_rows = parse_notice_rows(Warehouse(spark, data_dir).read("holiday_pages"))
    return extract_holidays(notice_rows).drop("fetched_at")


def calendar_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build calendar years from holiday notices and overwrite their stored partitions.

    Weekends and holidays are closed unless the notice lists them as trading days. Years without a
    usable notice, or not in ``years``, are unchanged. Publishes ``trading_calendar`` partitioned by
    year and the run's ``holiday_rejects``. Returns the full calendar after the load.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    pages = warehouse.read("holiday_pages")
    if years is not None:
        pages = pages.filter(col("target_year").isin(*years))
    notice_rows = checkpoint(parse_notice_rows(pages))
    year = F.year("cal_date")
    with warehouse.publish() as publication:
        written = publication.replace_partitions(
            "trading_calendar",
            build_calendar_years(extract_holidays(notice_rows)),
            year,
        )
        publication.replace("holiday_rejects", get_notice_rejects(pages, notice_rows))
    open_days = count_if(col("day_of_stock") > 0).alias("open_days")
    report("built", written.groupBy(year.alias("year")).agg(open_days).orderBy("year"))
    return warehouse.read("trading_calendar")


def trading_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index trading days across years and map each date to its previous and next trading days.

    The index turns an "N trading days later" lookup into an equi-join on ``open_ordinal``.
    """
    return build_day_index(Warehouse(spark, data_dir).read("trading_calendar"))


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored calendar for internal consistency and reconcile it with the daily bars.

    Returns one row per date and finding: missing, repeated, null_number, number_jump,
    closed_with_bars or open_without_bars.
    """
    warehouse = Warehouse(spark, data_dir)
    return audit_calendar(
        warehouse.read("trading_calendar"), warehouse.read("daily_bars")
    )
