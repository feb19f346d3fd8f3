"""Data quality checks to run before relying on an analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from wickline.operators.audits import (
    reconcile_closes,
    reconcile_live_quotes,
    find_missing_spans,
    with_bar_findings,
)
from wickline.operators.latest import (
    STOCK_DAY,
    current_bars,
    get_end_of_day_quotes,
    official_rows,
)
from wickline.operators.restatements import find_restatements
from wickline.reporting import report
from wickline.sources.history import parse_responses
from wickline.sources.polls import get_traded_quotes
from wickline.sources.warehouse import Warehouse


def bar_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the stored bars and return one row per rule violation.

    Findings are superseded, null_value, no_price, bad_range, negative_volume, not_open_day and
    unlisted_stock. Publishes rows with findings as ``quarantined_bars`` and the rest as
    ``clean_bars``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    stored_bars = warehouse.read("daily_bars")
    checked_bars = with_bar_findings(
        stored_bars, warehouse.read("trading_calendar"), warehouse.read("stock_list")
    )
    with warehouse.publish() as changes:
        invalid_bars = changes.replace(
            "quarantined_bars", checked_bars.filter(size("findings") > 0)
        )
        changes.replace(
            "clean_bars", stored_bars.join(invalid_bars, "bar_id", "left_anti")
        )
    findings = invalid_bars.select(
        "bar_id", *STOCK_DAY, explode("findings").alias("finding")
    )
    report("findings", findings.groupBy("finding").count())
    return findings


def missing_bar_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stock's history: ranges of consecutive trading days with no bar."""
    warehouse = Warehouse(spark, data_dir)
    return find_missing_spans(
        warehouse.read("daily_bars"), warehouse.read("trading_calendar")
    )


def close_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare closing prices between the quote table and the bars, by stock and month."""
    warehouse = Warehouse(spark, data_dir)
    return reconcile_closes(
        get_end_of_day_quotes(warehouse.read("stock_data")),
        current_bars(warehouse.read("daily_bars")),
    )


def live_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's live prices against the official end-of-day range and close.

    ``official_close`` and ``outside_range`` are null until a traded history row has been fetched.
    """
    warehouse = Warehouse(spark, data_dir)
    official_history = official_rows(
        parse_responses(warehouse.documents("history_responses"))
    )
    return reconcile_live_quotes(
        get_traded_quotes(warehouse.documents("quote_polls")), official_history
    )


def signal_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every published candle class or oscillator crossover changed by a later load of bars.

    A corrected bar can restate its own date and the next one, and a late-arriving bar can restate
    the next date. Reverting to an earlier value is listed as another restatement.
    """
    return find_restatements(Warehouse(spark, data_dir).read("daily_bars"))
