"""Parse landed web pages: generic HTML tables, holiday notices and the index fund's holdings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    last,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from wickline.functions import markup
from wickline.functions.evaluation import evaluate_once
from wickline.functions.text import MONTH_AND_DAY, parse_notice_date
from wickline.sources.payloads import OK

# The holdings table's CSS class, and how many rows below its header count as the top holdings.
HOLDINGS_TABLE_CLASS = "cm-table__table"
TOP_HOLDINGS = 10

# The label that notices use for the last trading day before the Lunar New Year.
LAST_SESSION_NAME = "農曆春節前最後交易日"

_UNDATED = "no_date"


def parse_table_rows(pages: DataFrame) -> DataFrame:
    """Return one row per HTML table row, with ``table_no``, ``row_no`` and its text in ``cells``."""
    passthrough_columns = [column for column in pages.columns if column != "html"]
    cell_texts = transform(markup.cells(col("row")), markup.text)
    return (
        pages.select(
            *passthrough_columns,
            posexplode(markup.tables(col("html"))).alias("table_no", "table")
        )
        .select("*", posexplode(markup.rows(col("table"))).alias("row_no", "row"))
        .select(
            *passthrough_columns,
            "table_no",
            "row_no",
            evaluate_once(cell_texts).alias("cells")
        )
    )


def parse_notice_rows(holiday_pages: DataFrame) -> DataFrame:
    """Parse holiday notices into rows with ``cal_date``, ``holiday_name`` and ``status``.

    Empty names are forward-filled from the previous row, even if that row has no date.
    """
    fill_window = (
        Window.partitionBy("page_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    date_text = get("cells", 0)
    name = get("cells", 1)
    filled_name = last(when(name != "", name), ignorenulls=True).over(fill_window)
    status = (
        when(col("cal_date").isNotNull(), OK)
        .when(col("date_text").rlike(MONTH_AND_DAY), "impossible_date")
        .otherwise(_UNDATED)
    )
    return (
        parse_table_rows(holiday_pages)
        .filter(size("cells") >= 2)
        .withColumn("place", struct("table_no", "row_no"))
        .withColumns(
            {
                "date_text": date_text,
                "cal_date": parse_notice_date(date_text, col("target_year")),
                "holiday_name": coalesce(filled_name, lit("")),
            }
        )
        .withColumn("status", status)
        .drop("cells")
    )


def extract_holidays(notice_rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`parse_notice_rows` output by notice and date, keeping the last row's name.

    The closed days that follow the last session before the Lunar New Year inherit its name, so
    ``last_session`` is true only for a page's first dated row with that name. If that row's date
    is invalid, no later row is flagged instead.
    """
    session_position = when(
        col("holiday_name").contains(LAST_SESSION_NAME), col("place")
    )
    first_position = F.min("session_place").over(Window.partitionBy("page_id"))
    return (
        notice_rows.filter(col("status") != _UNDATED)
        .groupBy("page_id", "target_year", "fetched_at", "cal_date")
        .agg(
            max_by("holiday_name", "place").alias("holiday_name"),
            F.min(session_position).alias("session_place"),
        )
        .withColumn(
            "last_session", coalesce(col("session_place") == first_position, lit(False))
        )
        .filter(col("cal_date").isNotNull())
        .drop("session_place")
    )


def get_notice_rejects(holiday_pages: DataFrame, notice_rows: DataFrame) -> DataFrame:
    """Return rows without a valid date and pages without any holiday, with the rejection reason."""
    has_valid_date = col("status") == OK
    rejected_rows = notice_rows.filter(~has_valid_date).select(
        "page_id",
        "target_year",
        "table_no",
        "row_no",
        "date_text",
        col("status").alias("reason"),
    )
    rejected_pages = holiday_pages.select(
        "page_id",
        "target_year",
        when(col("html").isNull(), "no_page").otherwise("no_holidays").alias("reason"),
    ).join(notice_rows.filter(has_valid_date), "page_id", "left_anti")
    return rejected_rows.unionByName(rejected_pages, allowMissingColumns=True)


def extract_top_holdings(
    holdings_pages: DataFrame, count: int = TOP_HOLDINGS
) -> DataFrame:
    """Extract the stock codes from the first ``count`` data rows of each page's holdings table."""
    top_rows = F.slice(
        markup.rows(markup.extract_first_table(col("html"), HOLDINGS_TABLE_CLASS)),
        2,
        count,
    )
    return (
        holdings_pages.select(
            "page_id", "fetched_at", posexplode(top_rows).alias("position", "row")
        )
        .withColumn("cell", get(markup.cells(col("row")), 0))
        .filter(col("cell").isNotNull())
        .select(
            "page_id",
            "fetched_at",
            (col("position") + 1).alias("holding_rank"),
            markup.text(col("cell")).alias("stock_code"),
        )
    )
